"""Remove long repeated byte strings using suffix arrays.

A suffix array is built by two-stage sorting (Itoh and Tanaka, 1999) for each small shard produced
by ``shared_windows``.
"""

import numpy as np
from pyspark.sql import DataFrame

from tillsight.llm import arrays
from tillsight.llm.shared_windows import WindowMatcher, remove_repeats
from tillsight.llm.texts import Bytes, read_at_each_byte

_KEY_BYTES = 2**19


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once.

    Occurrences may overlap or be in the same document, but never span two documents. All of them
    are removed, unless ``keep_first`` preserves those in the document with the smallest id.

    Each row keeps its other columns and gains ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` (zero-based, end exclusive) and ``kept_bytes``, which may contain partial characters.
    Null, empty and short texts have nothing removed. Duplicate rows count as separate occurrences.
    """
    return remove_repeats(
        docs,
        WindowMatcher(length, Bytes, equal_strings),
        keep_first,
        id_column,
        text_column,
        n_bytes="remains.size",
        n_removed="remains.removed",
        spans="remains.spans",
        kept_bytes="remains.kept",
    )


def equal_strings(texts: Bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of repeated ``length``-byte strings and group ids shared by equal ones."""
    suffixes = build_suffix_array(texts.data, length)
    group_ids = np.cumsum(build_lcp_array(texts.data, suffixes, length) < length)
    fits_in_text = (arrays.count_remaining_elements(texts.bounds) >= length)[suffixes]
    suffixes = suffixes[fits_in_text]
    group_ids = group_ids[fits_in_text]
    is_repeated = np.bincount(group_ids)[group_ids] > 1
    return suffixes[is_repeated], group_ids[is_repeated]


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array ordered by the first ``depth`` bytes, zero-padding past the end.

    Only S-type suffixes (those smaller than their successors) are sorted directly. In each
    first-byte bucket they follow the L-type suffixes, whose order is induced from their successors
    by scanning the buckets.
    """
    run_offsets = arrays.find_run_offsets(data)
    run_values = data[run_offsets[:-1]]
    is_s_type = np.repeat(
        run_values < np.append(run_values[1:], 0), np.diff(run_offsets)
    )
    s_suffixes = _sort_directly(data, np.flatnonzero(is_s_type), depth)
    bucket_offsets = np.searchsorted(data[s_suffixes], np.arange(257))
    run_start = np.repeat(run_offsets[:-1], np.diff(run_offsets))

    induced = {
        byte: [np.empty(0, np.int64)]
        for byte in np.flatnonzero(np.bincount(run_values))
    }
    sorted_buckets = [np.empty(0, np.int64)]
    _induce(data, np.arange(len(data))[-1:], induced)
    for byte, chunks in induced.items():
        l_suffixes = _expand_runs(np.concatenate(chunks), run_start)
        sorted_buckets.append(
            np.concatenate(
                [
                    l_suffixes,
                    s_suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]],
                ]
            )
        )
        predecessors = sorted_buckets[-1][sorted_buckets[-1] > 0] - 1
        _induce(data, predecessors[data[predecessors] > byte], induced)
    return np.concatenate(sorted_buckets)


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, capped at ``depth``."""
    prefixes = read_at_each_byte(data, f"V{depth + 1}")
    lcp = np.zeros(len(suffixes), np.int64)
    chunk_size = max(1, _KEY_BYTES // depth)
    for start in range(1, len(suffixes), chunk_size):
        rows = (
            prefixes[suffixes[start - 1 : start + chunk_size]]
            .view(np.uint8)
            .reshape(-1, depth + 1)
        )
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, depth] = True
        lcp[start : start + chunk_size] = mismatches.argmax(axis=1)
    return lcp


def _sort_directly(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes as integers, then break ties on the full prefix."""
    sort_keys = read_at_each_byte(data, ">u8")[suffixes].astype(np.uint64)
    order = np.argsort(sort_keys)
    suffixes = suffixes[order]
    tie_offsets = arrays.find_run_offsets(sort_keys[order])
    prefixes = read_at_each_byte(data, f"V{depth}")
    for start, end in arrays.iter_chunk_ranges(tie_offsets, _KEY_BYTES // depth):
        chunk = suffixes[tie_offsets[start] : tie_offsets[end]]
        chunk[:] = chunk[np.argsort(prefixes[chunk], kind="stable")]
    return suffixes


def _induce(
    data: np.ndarray, suffixes: np.ndarray, buckets: dict[int, list[np.ndarray]]
) -> None:
    suffixes = suffixes[np.argsort(data[suffixes], kind="stable")]
    bounds = arrays.find_run_offsets(data[suffixes]).tolist()
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        buckets[data[suffixes[start]]].append(suffixes[start:end])


def _expand_runs(run_ends: np.ndarray, run_start: np.ndarray) -> np.ndarray:
    """Induce suffixes within a bucket, stepping back one byte per pass through each run of equal bytes."""
    sizes = run_ends - run_start[run_ends] + 1
    offsets_from_end = arrays.concat_ranges(0, sizes)
    return (np.repeat(run_ends, sizes) - offsets_from_end)[
        np.argsort(offsets_from_end, kind="stable")
    ]
