"""Remove passages that occur in an earlier document, using prefix doubling.

Prefix doubling (Karp, Miller and Rosenberg, 1972) runs on each small shard produced by
``shared_windows``. It identifies windows by exact integer ids rather than hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.arrays import count_remaining_elements
from tillsight.llm.shared_windows import WindowMatcher, remove_repeats
from tillsight.llm.texts import Words


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of ``length`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. If ``keep_first`` is
    false, all occurrences of a repeated window are removed, including repeats within one document.

    Each row keeps its other columns and gains ``n_words``, ``n_removed``, the maximal removed
    ``spans`` (zero-based word offsets, end exclusive) and ``kept_text``, joined by single spaces.
    Null and empty texts have no words. Rows with the same id do not count as earlier than each other.
    """
    return remove_repeats(
        docs,
        WindowMatcher(length, Words, equal_windows),
        keep_first,
        id_column,
        text_column,
        n_words="remains.size",
        n_removed="remains.removed",
        spans="remains.spans",
        kept_text="cast(remains.kept AS string)",
    )


def equal_windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of repeated ``length``-word windows and group ids shared by equal ones.

    A window can repeat only if both halves do, so each level extends only the previous level's
    duplicates, stopping early if none remain. At the last level the halves overlap to give the
    exact length.
    """
    n_remaining = count_remaining_elements(words.bounds)
    starts, group_ids = _find_duplicate_windows(
        np.arange(len(n_remaining)), words.as_arrow()
    )
    current_length = 1
    while len(starts) and current_length < length:
        step = min(current_length, length - current_length)
        current_length += step
        group_id_by_start = np.full(len(n_remaining) + step, -1)
        group_id_by_start[starts] = group_ids
        second_half_ids = group_id_by_start[starts + step]
        can_extend = (second_half_ids >= 0) & (n_remaining[starts] >= current_length)
        pair_keys = (
            group_ids[can_extend] * len(n_remaining) + second_half_ids[can_extend]
        )
        starts, group_ids = _find_duplicate_windows(
            starts[can_extend], pa.array(pair_keys)
        )
    return starts, group_ids


def _find_duplicate_windows(
    starts: np.ndarray, keys: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    group_ids = keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    is_repeated = np.bincount(group_ids)[group_ids] > 1
    return starts[is_repeated], group_ids[is_repeated]
