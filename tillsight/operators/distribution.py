"""Equal-width histograms and kernel density estimates for a numeric column."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillsight.frames import aggregate, create_local_df, sort_small
from tillsight.functions.numbers import is_finite
from tillsight.functions.sql import Sql, literal, quoted
from tillsight.operators.columns import has_column_type

BINS = 10
DENSITY_POINTS = 200


@dataclass(frozen=True)
class Bins:
    """Equal-width bins. Edges are exact fractions, so a boundary value falls in the upper bin."""

    edges: tuple[Fraction, ...]
    whole_numbers: bool

    def number_of(self, value: Sql) -> Sql:
        """Return SQL for a finite value's 0-based bin index. The last bin is right-inclusive."""
        if not self.edges:
            return "int(NULL)"
        edge_indicators = (
            f"int({value} >= {literal(self._first_at(edge))})"
            for edge in self.edges[:-1]
        )
        return f"{' + '.join(edge_indicators)} - 1"

    def _first_at(self, edge: Fraction) -> int | float:
        """Round an edge up to the nearest value representable in the column's type."""
        if self.whole_numbers:
            return math.ceil(edge)
        nearest = float(edge)
        return nearest if nearest >= edge else math.nextafter(nearest, math.inf)


def fit_bins(df: DataFrame, column: str, bins: int = BINS) -> Bins:
    """Fit bins to the range of finite values, padding a constant column by 0.5 on each side."""
    is_integral = has_column_type(df, column, (IntegralType,))
    min_value, max_value = (
        _select_finite_values(df, column).selectExpr("min(value)", "max(value)").first()
    )
    if min_value is None:
        return Bins((), is_integral)
    margin = Fraction(1, 2) if min_value == max_value else 0
    low = Fraction(min_value) - margin
    high = Fraction(max_value) + margin
    return Bins(
        tuple(low + (high - low) * i / bins for i in range(bins + 1)), is_integral
    )


def histogram(df: DataFrame, column: str, bins: int = BINS) -> DataFrame:
    """Count rows per equal-width bin, including empty bins. Return no rows if none is finite."""
    fitted_bins = fit_bins(df, column, bins)
    edges = [float(edge) for edge in fitted_bins.edges]
    bins_df = create_local_df(
        df.sparkSession,
        zip(range(bins), edges, edges[1:], strict=False),
        "bin int, lower_edge double, upper_edge double",
    )
    counts_df = aggregate(
        _select_finite_values(df, column),
        [f"{fitted_bins.number_of('value')} AS bin"],
        "count(*) AS row_count",
    )
    return sort_small(
        bins_df.join(F.broadcast(counts_df), "bin", "left").fillna(0), "bin"
    )


def density_curve(
    df: DataFrame, column: str, num_points: int = DENSITY_POINTS, bins: int = BINS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on an evenly spaced grid from min to max.

    The bandwidth follows Scott's rule. ``scaled_count`` is the density scaled to overlay a
    histogram of ``bins`` bins. The kernel is evaluated once per distinct value, not once per row.
    The result is empty unless the column has at least two distinct finite values.
    """
    values_df = _select_finite_values(df, column).selectExpr("double(value) AS value")
    count, low, high, stddev = values_df.selectExpr(
        "count(*)", "min(value)", "max(value)", "stddev_samp(value)"
    ).first()
    if low == high:
        schema = f"point_no int, {quoted(column)} double, density double, scaled_count double"
        return create_local_df(df.sparkSession, [], schema)
    bandwidth = stddev * count**-0.2
    grid_value = (
        f"({literal(low)} + point_no * {literal(high - low)} / {num_points - 1})"
    )
    z = f"(({grid_value} - value) / {literal(bandwidth)})"
    norm_factor = count * bandwidth * math.sqrt(2 * math.pi)
    kernels_df = aggregate(values_df, ["value"], "count(*) AS weight").selectExpr(
        "value", "weight", f"explode(sequence(0, {num_points - 1})) AS point_no"
    )
    density_expr = (
        f"sum(weight * exp(-{z} * {z} / 2)) / {literal(norm_factor)} AS density"
    )
    return sort_small(
        aggregate(kernels_df, ["point_no"], density_expr), "point_no"
    ).selectExpr(
        "point_no",
        f"{grid_value} AS {quoted(column)}",
        "density",
        f"density * {literal(count * (high - low) / bins)} AS scaled_count",
    )


def _select_finite_values(df: DataFrame, column: str) -> DataFrame:
    cast_type = "bigint" if has_column_type(df, column, (IntegralType,)) else "double"
    return df.selectExpr(f"{cast_type}({quoted(column)}) AS value").filter(
        is_finite("value")
    )
