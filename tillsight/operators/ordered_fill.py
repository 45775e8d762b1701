"""Distributed forward and backward fill of missing values, such as dates, across a whole table.

An unpartitioned window would put every row in one task. Instead, the unique order key is split into
blocks of consecutive integers, which bounds the block size regardless of key distribution. Each
block is filled independently, starting from its carry-in value. Computing the carry-in values is
the same problem on a table with one row per block, so it is solved recursively until that table
fits in a single block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillsight.frames import aggregate, with_columns
from tillsight.functions.sql import Sql, quoted
from tillsight.storage import checkpoint

BLOCK_BITS = 12

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def forward_backward_fill(
    df: DataFrame, columns: Sequence[str], order_key: str, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Forward-fill nulls, and backward-fill leading nulls from the first non-null value.

    ``order_key`` names a unique integer column. An all-null column stays null.
    """
    if not columns:
        return df
    values = [quoted(name) for name in columns]
    key = f"bigint({quoted(order_key)})"
    fill_exprs = {
        name: f"coalesce({value}, {_previous_non_null_in_block(value, key)}, _carried_{i})"
        for i, (name, value) in enumerate(zip(columns, values, strict=True))
    }
    with_carry = _add_block_carry_values(df, key, values, values, block_bits)
    return with_columns(with_carry, fill_exprs).selectExpr(*map(quoted, df.columns))


def _add_block_carry_values(
    df: DataFrame,
    key: Sql,
    first_exprs: Sequence[Sql],
    last_exprs: Sequence[Sql],
    block_bits: int,
) -> DataFrame:
    """Add each row's ``_block`` ID and that block's carry-in values, ``_carried_<i>``.

    ``first_exprs`` and ``last_exprs`` give the first and last non-null values of the range each row
    represents: the row itself, or a whole block in recursive calls.
    """
    indices = range(len(first_exprs))
    with_block_id = df.selectExpr("*", f"shiftright({key}, {block_bits}) AS _block")
    boundaries = checkpoint(
        aggregate(
            with_block_id,
            ["_block AS _key"],
            *(
                f"{_pick_non_null('min_by', first_exprs[i], key)} AS _first_{i}"
                for i in indices
            ),
            *(
                f"{_pick_non_null('max_by', last_exprs[i], key)} AS _last_{i}"
                for i in indices
            ),
        )
    )
    if boundaries.count() <= 2**block_bits:
        carry_exprs = [
            f"coalesce(last(_last_{i}, true) OVER (ORDER BY _key {_PRECEDING_ROWS_FRAME}), "
            f"first(_first_{i}, true) OVER (ORDER BY _key {_ALL_ROWS_FRAME}))"
            for i in indices
        ]
    else:
        first_exprs, last_exprs = [f"_first_{i}" for i in indices], [
            f"_last_{i}" for i in indices
        ]
        boundaries = _add_block_carry_values(
            boundaries, "_key", first_exprs, last_exprs, block_bits
        )
        carry_exprs = [
            f"coalesce({_previous_non_null_in_block(last_exprs[i], '_key')}, _carried_{i})"
            for i in indices
        ]
    carry_values = boundaries.selectExpr(
        "_key AS _block", *(f"{carry_exprs[i]} AS _carried_{i}" for i in indices)
    )
    return with_block_id.join(carry_values, "_block", "left")


def _pick_non_null(agg_func: str, value: Sql, key: Sql) -> Sql:
    return f"{agg_func}({value}, if({value} IS NULL, NULL, {key}))"


def _previous_non_null_in_block(value: Sql, key: Sql) -> Sql:
    return f"last({value}, true) OVER (PARTITION BY _block ORDER BY {key} {_PRECEDING_ROWS_FRAME})"
