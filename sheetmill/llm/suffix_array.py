"""Suffix array routines for counting how many token streams contain each substring."""

import numpy as np

from sheetmill.llm.batches import run_start_mask
from sheetmill.storage.task_files import register_pickle_by_value


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array of non-negative tokens, sorted to ``depth`` tokens by prefix doubling.

    Also returns each suffix's interval id. An interval is a run of suffixes that share their first
    ``depth`` tokens.
    """
    keys, prefix_length = tokens.astype(np.int64), 1
    while True:
        suffixes = np.argsort(keys)
        intervals = np.cumsum(run_start_mask(keys[suffixes]))
        if prefix_length >= depth:
            return suffixes, intervals
        step = min(prefix_length, depth - prefix_length)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[suffixes] = intervals
        keys = ranks[:-step] * (len(tokens) + 1) + ranks[step:]
        prefix_length = prefix_length + step


def count_substrings(
    tokens: np.ndarray, stream_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start offset per distinct ``length``-token substring, and its stream frequency.

    The frequency is the number of streams that contain the substring. ``stream_ids`` gives the
    stream of each token and must be in ascending order; substrings never cross a stream boundary.
    Any longer shared substring is a chain of these, so they cover exactly the same tokens.
    """
    suffixes, intervals = build_suffix_array(tokens, length)
    end_stream_ids = np.append(stream_ids, np.full(length, -1))[suffixes + length - 1]
    within_stream = stream_ids[suffixes] == end_stream_ids
    suffixes = suffixes[within_stream]
    intervals = intervals[within_stream]
    stream_count = stream_ids.max(initial=0) + 1
    pair_keys = np.sort(intervals * stream_count + stream_ids[suffixes])
    frequencies = np.bincount(pair_keys[run_start_mask(pair_keys)] // stream_count)
    is_first = run_start_mask(intervals)
    return suffixes[is_first], frequencies[intervals[is_first]]


register_pickle_by_value(__name__)
