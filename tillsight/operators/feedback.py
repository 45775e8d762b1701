"""Sentiment of labelled customer posts by day, by customer and alongside product revenue.

Every row of ``posts`` must have a normalised ``label``, as produced by ``labelled_documents``.
"""

from pyspark.sql import DataFrame

from tillsight.frames import aggregate
from tillsight.functions.sql import Sql, literal, quoted
from tillsight.operators.columns import drop_missing

POSITIVE = "positive"
NEGATIVE = "negative"

_IS_NEGATIVE = f"label = {literal(NEGATIVE)}"


def daily_sentiment(posts: DataFrame, time_col: str) -> DataFrame:
    """Compute the count and share of negative posts for each day with posts. Supports streaming."""
    day_expr = f"date({quoted(time_col)}) AS post_day"
    return _compute_negative_share(drop_missing(posts, [time_col]), day_expr, "posts")


def product_revenue_and_sentiment(
    revenue: DataFrame, posts: DataFrame, product_col: str
) -> DataFrame:
    """Full outer join each product's ``revenue`` with its share of negative posts."""
    sentiment_df = _compute_negative_share(
        drop_missing(posts, [product_col]), quoted(product_col), "judged_posts"
    )
    joined_df = revenue.join(sentiment_df, product_col, "full")
    return joined_df.fillna(0, ["revenue", "judged_posts", "negative_posts"])


def unhappy_customers(
    posts: DataFrame, customer_col: str, time_col: str, order_col: str
) -> DataFrame:
    """Return customers whose latest post is negative, with its time and their negative post count.

    Timestamp ties are broken by the highest ``order_col`` value.
    """
    latest_expr = f"max(struct({quoted(time_col)} AS time, {quoted(order_col)}, {_IS_NEGATIVE} AS is_negative))"
    sentiment_df = aggregate(
        drop_missing(posts, [customer_col, time_col]),
        [quoted(customer_col)],
        f"{latest_expr} AS latest",
        f"count_if({_IS_NEGATIVE}) AS negative_posts",
    )
    return sentiment_df.filter("latest.is_negative").selectExpr(
        quoted(customer_col), "latest.time AS last_post_at", "negative_posts"
    )


def _compute_negative_share(posts: DataFrame, key: Sql, total_col: str) -> DataFrame:
    counts_df = aggregate(
        posts,
        [key],
        f"count(*) AS {total_col}",
        f"count_if({_IS_NEGATIVE}) AS negative_posts",
    )
    return counts_df.selectExpr("*", f"negative_posts / {total_col} AS negative_share")
