"""Tests that ZIP archives assembled from deflated fragments are readable by ``zipfile``."""

import io
import zipfile
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmill.sinks import deflated_zip
from sheetmill.sinks.deflated_zip import DeflatedZipWriter, deflate


@settings(database=None, deadline=None)
@given(
    members=st.lists(
        st.lists(st.binary(max_size=300), min_size=1, max_size=5), max_size=5
    ),
    wide_bytes=st.sampled_from([1, 150, deflated_zip.WIDE_BYTES]),
)
def test_members_round_trip_with_and_without_zip64(members, wide_bytes):
    stream = io.BytesIO()
    with patch.object(deflated_zip, "WIDE_BYTES", wide_bytes):
        writer = DeflatedZipWriter(stream)
        for index, (*chunks, last_chunk) in enumerate(members):
            writer.add(
                f"part/{index}",
                [*map(deflate, chunks), deflate(last_chunk, is_last=True)],
            )
        writer.finish()

    with zipfile.ZipFile(stream) as archive:
        actual = [(name, archive.read(name)) for name in archive.namelist()]
    assert actual == [
        (f"part/{index}", b"".join(chunks)) for index, chunks in enumerate(members)
    ]
