"""NumPy and Arrow idioms for the work inside tasks.

Ragged data is a flat array with ``bounds``: item ``i`` owns ``bounds[i]:bounds[i + 1]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit values one to one onto random-looking ones."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of items of the given sizes, laid end to end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The item that owns each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each start and size, laid end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def count_remaining_elements(bounds: np.ndarray) -> np.ndarray:
    """For each element, how many lie from it to the end of its item."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the stretches over which none of the keys changes."""
    is_edge = np.ones(len(keys[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_edge)


def iter_chunk_ranges(bounds: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items with at most ``limit`` elements, or of one larger item."""
    first = 0
    while first < len(bounds) - 1:
        last = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        )
        yield first, last
        first = last


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by a key anew, so that no key lies in two of them."""
    held = []
    for batch in filter(len, batches):
        last_group = int(find_run_offsets(batch[key].to_numpy())[-2])
        if last_group or held and held[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)
