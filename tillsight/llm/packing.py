"""Group documents into training batches with minimal padding.

Every sequence is padded to the length of its bucket. Bucket boundaries are chosen by dynamic
programming over the length histogram, and each bucket is split into batches within a token budget.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.frames import aggregate, broadcast_if_small, collect_bounded
from tillsight.functions.sql import Sql, literal, literals
from tillsight.llm.arrays import sizes_to_offsets
from tillsight.llm.documents import KEY_COLUMNS, restore_null_id, select_keyed_text
from tillsight.llm.tokens import Tokenizer
from tillsight.storage import stage

_SLICE_SEQUENCES = 1_024
_MAX_SLICE_BITS = 15
_COPIES_AT_ONCE = 4_096


def pack(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2_048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build a packing plan with one row per sequence, giving its batch and slot.

    Each document gets one end token, so null and empty texts have length 1. Documents longer than
    ``max_length`` are split into several sequences without truncation. A sequence is identified by
    the id, ``text_hash``, ``copy`` (a zero-based index among rows sharing both), ``token_start``
    and ``n_tokens``. It is assigned a ``bucket``, ``padded_length``, ``batch_id`` and ``slot``.

    Batches are filled in a seeded random order, and only a bucket's last batch may be partial.
    """
    if not (buckets >= 1 and 1 <= max_length <= token_budget):
        raise ValueError(
            "Packing needs a bucket, and a budget that holds the longest sequence."
        )
    rows = select_keyed_text(docs, id_column, text_column)
    lengths = rows.select(*KEY_COLUMNS, (tokenizer.count("text") + 1).alias("length"))
    sequences = stage(
        _split_into_sequences(_number_duplicates(lengths), max_length, seed)
    )
    histogram = aggregate(sequences, ["n_tokens"], "count(*) AS sequences")
    histogram_rows = collect_bounded(histogram, max_length, "lengths").to_pylist()
    counts = {row["n_tokens"]: row["sequences"] for row in histogram_rows}
    upper_bounds = find_optimal_buckets(counts, buckets) or [max_length]

    batch_sizes = [token_budget // bound for bound in upper_bounds]
    bucket_counts = np.zeros(len(upper_bounds), np.int64)
    np.add.at(
        bucket_counts,
        np.searchsorted(upper_bounds, list(counts)),
        np.array(list(counts.values()), int),
    )
    batch_offsets = sizes_to_offsets(-(-bucket_counts // batch_sizes)).tolist()
    bucket_expr = " + ".join(
        ["0", *(f"int(n_tokens > {bound})" for bound in upper_bounds)]
    )
    ranked = _rank_in_buckets(
        sequences.withColumn("bucket", F.expr(bucket_expr)), int(bucket_counts.sum())
    )
    return ranked.selectExpr(
        restore_null_id("id", id_column),
        "tag AS text_hash",
        "copy",
        "token_start",
        "n_tokens",
        "bucket",
        f"int({_bucket_lookup_expr(upper_bounds)}) AS padded_length",
        f"{_bucket_lookup_expr(batch_offsets)} + rank DIV {_bucket_lookup_expr(batch_sizes)} AS batch_id",
        f"int(rank % {_bucket_lookup_expr(batch_sizes)}) AS slot",
    )


def materialize_batches(
    plan: DataFrame,
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_token: int,
    pad_token: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build one row per planned ``batch_id``, with ``lengths`` and ``token_ids`` in slot order."""
    texts = select_keyed_text(docs, id_column, text_column).dropDuplicates(KEY_COLUMNS)
    tokenized = texts.select(
        F.expr(restore_null_id("id", "own_id")),
        "tag",
        tokenizer.token_ids("text").alias("tokens"),
    )
    tokens_expr = (
        f"slice(array_append(tokens, {end_token}), int(token_start) + 1, n_tokens)"
    )
    padded_expr = (
        f"concat({tokens_expr}, array_repeat({pad_token}, padded_length - n_tokens))"
    )
    plan_with_tokens = plan.withColumnRenamed(id_column, "id").join(
        tokenized, F.expr("id <=> own_id AND text_hash = tag")
    )
    sequence_expr = f"struct(slot, n_tokens, {padded_expr} AS padded)"
    batches = aggregate(
        plan_with_tokens,
        ["batch_id"],
        f"sort_array(collect_list({sequence_expr})) AS slots",
    )
    return batches.selectExpr(
        "batch_id", "slots.n_tokens AS lengths", "slots.padded AS token_ids"
    )


def find_optimal_buckets(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the ascending upper bounds of at most ``buckets`` buckets that minimise padding.

    The optimal start of the last bucket never decreases as more lengths are covered, so each
    additional bucket is solved by divide and conquer. Ties are broken in favour of lower values.
    """
    lengths = sorted(histogram)
    prefix_counts = sizes_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    costs = prefix_counts * np.array([0, *lengths])
    split_table = [np.zeros(len(prefix_counts), np.int64)]
    for _ in range(1, min(buckets, len(lengths))):
        prev_costs = costs
        costs = np.zeros_like(costs)
        splits = np.zeros_like(split_table[0])
        pending_ranges = [(1, len(lengths), 0, len(lengths) - 1)]
        while pending_ranges:
            first, last, low, high = pending_ranges.pop()
            if first <= last:
                end = (first + last) // 2
                candidates = slice(low, min(high + 1, end))
                totals = (
                    prev_costs[candidates]
                    + (prefix_counts[end] - prefix_counts[candidates])
                    * lengths[end - 1]
                )
                costs[end], splits[end] = totals.min(), low + totals.argmin()
                pending_ranges.append((first, end - 1, low, splits[end]))
                pending_ranges.append((end + 1, last, splits[end], high))
        split_table.append(splits)
    upper_bounds, end = [], len(lengths)
    while end:
        upper_bounds.append(lengths[end - 1])
        end = split_table.pop()[end]
    return upper_bounds[::-1]


def _number_duplicates(lengths: DataFrame) -> DataFrame:
    """Number duplicate rows by counting and re-exploding them, spreading hot keys across tasks."""
    counts = aggregate(lengths, [*KEY_COLUMNS, "length"], "count(*) AS copies")
    chunks = counts.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_AT_ONCE})) AS lot"
    )
    copy_indices = f"sequence(lot, least(lot + {_COPIES_AT_ONCE}, copies) - 1)"
    return chunks.repartition(*KEY_COLUMNS, "lot").selectExpr(
        *KEY_COLUMNS, "length", f"explode({copy_indices}) AS copy"
    )


def _split_into_sequences(
    documents: DataFrame, max_length: int, seed: int
) -> DataFrame:
    starts = documents.selectExpr(
        "*", f"explode(sequence(0, length - 1, {max_length})) AS start"
    )
    return starts.selectExpr(
        *KEY_COLUMNS,
        "copy",
        "start AS token_start",
        f"int(least(length - start, {max_length})) AS n_tokens",
        f"shiftrightunsigned(xxhash64({literal(seed)}, id, tag, copy, start), 1) AS turn",
    )


def _rank_in_buckets(sequences: DataFrame, total: int) -> DataFrame:
    """Rank each bucket's sequences from 0 by ``turn``, without moving a bucket to one partition.

    Sequences are numbered within range slices of the sort key, then offset by the cumulative size
    of the preceding slices.
    """
    slice_bits = min((total // _SLICE_SEQUENCES).bit_length(), _MAX_SLICE_BITS)
    sliced = sequences.withColumn(
        "slice", F.expr(f"shiftright(turn, {63 - slice_bits})")
    )
    offsets = aggregate(sliced, ["bucket", "slice"], "count(*) AS size").selectExpr(
        "bucket",
        "slice",
        "sum(size) OVER (PARTITION BY bucket ORDER BY slice) - size AS before",
    )
    window = "PARTITION BY bucket, slice ORDER BY turn, id, tag, copy, token_start"
    numbered = sliced.withColumn("place", F.expr(f"row_number() OVER ({window})"))
    with_offsets = numbered.join(
        broadcast_if_small(stage(offsets)), ["bucket", "slice"]
    )
    return with_offsets.withColumn("rank", F.expr("before + place - 1"))


def _bucket_lookup_expr(values: list[int]) -> Sql:
    return f"array({literals(values)})[bucket]"
