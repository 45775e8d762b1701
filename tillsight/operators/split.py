"""Deterministic stratified train/test split of labelled rows."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.frames import MAX_BROADCAST_ROWS, aggregate, with_columns
from tillsight.functions.sql import literal, quoted
from tillsight.operators.ranking import with_rank
from tillsight.storage import checkpoint

TEST_FRACTION = 0.2
SEED = 42

_BUCKET_BITS = 14


def stratified_split(
    df: DataFrame,
    key: str,
    label_col: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for exactly ``ceil(test_fraction * n)`` rows, stratified by class.

    Each row gets a seeded hash of its unique integer ``key``; distinct keys never collide. The test
    rows are those with the lowest hashes in each class. Row counts per hash-range bucket locate the
    cutoff hash, so only its bucket needs sorting. All per-class state stays in DataFrames, and the
    result is independent of partitioning and row order.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must be between 0 and 1, not {test_fraction}."
        )
    class_expr = f"string({quoted(label_col)})"
    hash_expr = f"xxhash64({literal(seed)}, bigint({quoted(key)}))"
    hashed_df = df.selectExpr(
        f"{class_expr} AS _class",
        f"{hash_expr} AS draw",
        f"shiftright({hash_expr}, {64 - _BUCKET_BITS}) AS slice",
    )
    counts_df = aggregate(hashed_df, ["_class", "slice"], "count(*) AS rows")
    offset_expr = "sum(rows) OVER (PARTITION BY _class ORDER BY slice) - rows"
    buckets_df = checkpoint(counts_df.selectExpr("*", f"{offset_expr} AS before"))
    row_count, class_count = buckets_df.selectExpr(
        "coalesce(sum(rows), 0)", "count_if(before = 0)"
    ).first()
    join_hint = "broadcast" if class_count <= MAX_BROADCAST_ROWS else "merge"

    quotas_df = _allocate_test_quotas(
        buckets_df, row_count, math.ceil(row_count * Fraction(str(test_fraction)))
    )
    cutoff_buckets_df = buckets_df.join(quotas_df.hint(join_hint), "_class")
    cutoff_buckets_df = cutoff_buckets_df.filter(
        "before < places AND places <= before + rows"
    )
    cutoffs_df = checkpoint(
        hashed_df.join(cutoff_buckets_df.hint(join_hint), ["_class", "slice"])
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY _class ORDER BY draw) AS place"
        )
        .filter("before + place = places")
        .selectExpr("_class", "draw AS _cutoff")
    )
    joined_df = df.join(
        cutoffs_df.hint(join_hint), F.expr(f"{class_expr} = _class"), "left"
    )
    split_df = with_columns(
        joined_df, {"is_test": f"coalesce({hash_expr} <= _cutoff, false)"}
    )
    return split_df.drop("_class", "_cutoff")


def _allocate_test_quotas(
    buckets_df: DataFrame, row_count: int, test_count: int
) -> DataFrame:
    """Allocate test rows to classes by the largest remainder method, breaking ties by label."""
    numerator = f"cast(sum(rows) AS DECIMAL(18)) * {literal(test_count)}"
    denominator = literal(max(row_count, 1))
    base_quotas_df = aggregate(
        buckets_df,
        ["_class"],
        f"{numerator} DIV {denominator} AS whole",
        f"{numerator} % {denominator} AS remainder",
    )
    ranked_df = with_rank(base_quotas_df, [F.desc("remainder"), "_class"], "turn")
    unallocated_count = ranked_df.selectExpr(
        f"{literal(test_count)} - sum(whole)"
    ).scalar()
    quota = F.col("whole") + (F.col("turn") <= unallocated_count).cast("int")
    return ranked_df.select("_class", quota.alias("places"))
