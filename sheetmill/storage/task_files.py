"""File access from Python tasks, where the Hadoop FileSystem API is unavailable."""

import io
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

READ_BUFFER_BYTES = 256 << 10

# Characters that are invalid in paths, mark hidden files, act as globs or allow path traversal.
_UNSAFE_PATH_CHARS = re.compile(r"[%+:*?\\\[\]{}\x00-\x1f]|(?<![^/])[._/]")


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def escape_path(path: str) -> str:
    """Percent-encode a data-derived name as a safe relative path. URL decoding reverses this."""
    return _UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", path)


def sanitize_path(path: str) -> str:
    """Remove empty, ``.`` and ``..`` segments from a path to prevent path traversal."""
    return "/".join(
        segment for segment in path.split("/") if segment not in ("", ".", "..")
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-qualified location, which is unescaped."""
    scheme, _, remainder = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority, _, path = remainder.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


class StorageError(Exception):
    """A storage failure. Not an OSError, because zip readers treat those as corrupt content."""


@contextmanager
def _wrap_storage_errors(location: str) -> Iterator[None]:
    try:
        yield
    except (OSError, pa.ArrowException) as error:
        raise StorageError(f"cannot read {location}: {error}") from error


class _RandomAccessReader(io.RawIOBase):
    def __init__(self, location: str):
        self._location, self._position = location, 0
        with _wrap_storage_errors(location):
            filesystem, path = _resolve_filesystem(location)
            self._file = filesystem.open_input_file(path)
            self._size = self._file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if not 0 <= position <= self._size:
            raise OSError("the offset lies outside the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        with _wrap_storage_errors(self._location):
            data = self._file.read_at(len(buffer), self._position)
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def open_file(location: str) -> io.BufferedReader:
    """Open a file for random-access reads. Storage failures raise ``StorageError``."""
    return io.BufferedReader(_RandomAccessReader(location), READ_BUFFER_BYTES)


def list_folder(location: str) -> list[fs.FileInfo]:
    """List all entries in a directory, including hidden and empty files."""
    with _wrap_storage_errors(location):
        filesystem, path = _resolve_filesystem(location)
        return filesystem.get_file_info(fs.FileSelector(path))


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success.

    A failed task never leaves a partial output file, and task attempts never interleave writes.
    """
    filesystem, path = _resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


register_pickle_by_value(__name__)
