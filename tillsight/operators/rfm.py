"""Recency, frequency and monetary value (RFM) per customer, and RFM-based marketing actions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillsight.frames import aggregate, with_columns, with_costly_columns
from tillsight.functions.dates import STANDARD_FORMATS
from tillsight.functions.numbers import round_to_two_places
from tillsight.functions.sql import Sql, literal, quoted
from tillsight.operators.columns import (
    NUMERIC,
    drop_missing,
    has_column_type,
    numeric_expr,
    timestamp_expr,
)
from tillsight.operators.order_statistics import column_quantiles
from tillsight.operators.roles import Binding
from tillsight.storage import checkpoint

FEATURES = ("recency", "frequency", "monetary")
MEASURES = (*FEATURES, "average_purchase_value")


def add_total_amount(
    df: DataFrame, total: str | None, quantity: str | None, price: str | None
) -> DataFrame:
    """Add ``total_amount``: the total column if the table has one, else quantity times price."""
    factors = [quantity, price] if total is None else [total]
    if None in factors:
        raise ValueError(
            f"Amounts need a total, or a quantity and a price, among {df.columns}."
        )
    amount = f"nanvl({' * '.join(numeric_expr(df, name) for name in factors)}, NULL)"
    needs_parsing = not all(has_column_type(df, name, NUMERIC) for name in factors)
    return (with_costly_columns if needs_parsing else with_columns)(
        df, {"total_amount": amount}
    )


def valid_purchases(
    df: DataFrame, roles: Binding, date_formats: Sequence[str] = STANDARD_FORMATS
) -> DataFrame:
    """Filter to rows with a customer and a positive amount; returns are dropped, not netted.

    Adds ``total_amount`` and, if ``roles`` has a date column, ``purchased_at``, which is null where
    the date cannot be parsed. Supports streaming.
    """
    if roles["customer"] is None:
        raise ValueError(
            f"None of {df.columns} looks like a customer column; please name it."
        )
    with_amount = add_total_amount(
        drop_missing(df, [roles["customer"]]),
        roles["total"],
        roles["quantity"],
        roles["price"],
    )
    purchases = with_amount.filter("total_amount > 0")
    if roles["date"] is None:
        return purchases
    return with_columns(
        purchases, {"purchased_at": timestamp_expr(df, roles["date"], date_formats)}
    )


def purchase_totals(purchases: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the latest purchase time, dated purchase count and total spend per key.

    All three are partially aggregated before the shuffle, so even a heavily skewed customer
    produces only one row per task. Supports streaming.
    """
    return aggregate(
        purchases,
        [quoted(key) for key in keys],
        "max(purchased_at) AS last_purchase_at",
        "count(purchased_at) AS frequency",
        "sum(total_amount) AS monetary",
    )


def rfm_from_totals(totals: DataFrame, customer: str) -> DataFrame:
    """Compute RFM from materialised ``purchase_totals``, which are scanned twice.

    Recency counts whole 24-hour periods up to the snapshot time, one day after the latest purchase
    across all customers.
    """
    (latest_purchase_at,) = totals.selectExpr("string(max(last_purchase_at))").first()
    snapshot = f"cast({literal(latest_purchase_at)} AS TIMESTAMP_NTZ) + INTERVAL 1 DAY"
    features = totals.selectExpr(
        quoted(customer),
        f"({snapshot} - last_purchase_at) DIV INTERVAL 1 DAY AS recency",
        "frequency",
        "monetary",
    )
    return add_average_purchase_value(features)


def rfm(purchases: DataFrame, customer: str) -> DataFrame:
    """Compute RFM per customer. Without a dated purchase, frequency is 0 and recency is null."""
    return rfm_from_totals(checkpoint(purchase_totals(purchases, customer)), customer)


def rfm_undated(purchases: DataFrame, customer: str) -> DataFrame:
    """Compute RFM per customer without dates: frequency counts every purchase and recency is 0."""
    features = aggregate(
        purchases,
        [quoted(customer)],
        "0L AS recency",
        "count(*) AS frequency",
        "sum(total_amount) AS monetary",
    )
    return add_average_purchase_value(features)


def add_average_purchase_value(customers: DataFrame) -> DataFrame:
    """Add the average spend per purchase, which is null when frequency is 0."""
    return customers.selectExpr(
        "*", "try_divide(monetary, frequency) AS average_purchase_value"
    )


def marketing_actions(customers: DataFrame) -> DataFrame:
    """Assign the first matching marketing action to each customer with a non-null recency.

    A feature is high when it is above its median. Spend is rounded to cents before comparison.
    """
    with_recency = drop_missing(customers, ["recency"])
    feature_exprs = {
        "recency": "recency",
        "frequency": "frequency",
        "monetary": round_to_two_places("monetary"),
    }
    medians = column_quantiles(
        with_columns(with_recency, feature_exprs), FEATURES, [0.5]
    )

    def is_above_median(feature: str) -> Sql:
        return f"{feature_exprs[feature]} > {literal(medians[feature][0])}"

    is_lapsed, is_frequent, is_high_value = map(is_above_median, FEATURES)
    action = f"""CASE
        WHEN NOT {is_lapsed} AND {is_frequent} AND {is_high_value} THEN 'reward'
        WHEN {is_lapsed} AND NOT {is_frequent} THEN 'win_back'
        WHEN NOT {is_high_value} AND {is_frequent} THEN 'upsell'
        WHEN NOT {is_lapsed} AND NOT {is_frequent} THEN 'onboard'
        ELSE 'none' END"""
    return with_columns(with_recency, {"action": action})
