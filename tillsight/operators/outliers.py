"""Outlier capping using interquartile range (IQR) fences."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.frames import aggregate, create_local_df, stack_expr, with_columns
from tillsight.functions.numbers import clipped
from tillsight.functions.sql import literal
from tillsight.operators.columns import numeric_expr
from tillsight.operators.order_statistics import column_quantiles

# Distance from the quartiles to the fences, in multiples of the IQR.
IQR_MULTIPLIER = 1.5
# Value of the audit table's ``decision`` column.
CAPPING_DECISION = "Capped using IQR limits"


@dataclass(frozen=True)
class Fences:
    """A column's quartiles and outlier limits; all None for a column without values."""

    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(
        cls, q1: float | None, q3: float | None, factor: float = IQR_MULTIPLIER
    ) -> "Fences":
        """Create fences at ``q1 - factor * IQR`` and ``q3 + factor * IQR``."""
        if q1 is None or q3 is None:
            return cls()
        margin = factor * (q3 - q1)
        return cls(q1, q3, q1 - margin, q3 + margin)


def fit_iqr_fences(
    df: DataFrame,
    columns: Sequence[str],
    factor: float = IQR_MULTIPLIER,
    rank_error: float = 0.0,
) -> dict[str, Fences]:
    """Compute each column's IQR fences, using exact quartiles unless ``rank_error`` is set."""
    quartiles = column_quantiles(df, columns, [0.25, 0.75], rank_error)
    return {name: Fences.around(*quartiles[name], factor) for name in columns}


def clip(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Clip values to their fences, as doubles. No rows are dropped and nulls are preserved."""
    return with_columns(
        df,
        {
            name: clipped(
                numeric_expr(df, name), literal(limits.lower), literal(limits.upper)
            )
            for name, limits in fences.items()
        },
    )


def cap_outliers(
    df: DataFrame, columns: Sequence[str], factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Clip each column to the IQR fences computed from its exact quartiles."""
    return clip(df, fit_iqr_fences(df, columns, factor))


def capping_report(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Report each column's fences, outlier count and capped mean. ``df`` must be uncapped."""
    column_fences = create_local_df(
        df.sparkSession,
        [
            (i, name, f.q1, f.q3, f.lower, f.upper)
            for i, (name, f) in enumerate(fences.items())
        ],
        "position int, column_name string, q1 double, q3 double, "
        "lower_limit double, upper_limit double",
    )
    rows = [
        (str(i), numeric_expr(df, name), literal(limits.lower), literal(limits.upper))
        for i, (name, limits) in enumerate(fences.items())
    ]
    capping_stats = aggregate(
        df.selectExpr(
            stack_expr(
                rows, position="int", value="double", low="double", high="double"
            )
        ),
        ["position"],
        "count(value) AS value_count",
        "count_if(value < low OR value > high) AS values_capped",
        f"avg({clipped('value', 'low', 'high')}) AS capped_mean",
    )
    return column_fences.join(
        F.broadcast(capping_stats), "position", "left"
    ).selectExpr(
        "column_name",
        "coalesce(value_count, 0) AS value_count",
        "q1",
        "q3",
        "lower_limit",
        "upper_limit",
        "coalesce(values_capped, 0) AS values_capped",
        "capped_mean",
    )


def outlier_notes(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Build the capping audit table, with each column's limits and outlier count."""
    return capping_report(df, fences).selectExpr(
        "column_name",
        "lower_limit",
        "upper_limit",
        "values_capped",
        f"{literal(CAPPING_DECISION)} AS decision",
    )
