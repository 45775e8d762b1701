"""Streaming and incremental queries. Reuse the same ``work_dir`` to resume a run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.columns import drop_missing
from tillsight.operators.duplicates import distinct_rows
from tillsight.operators.feedback import daily_sentiment
from tillsight.operators.revenue import monthly_category_revenue
from tillsight.operators.rfm import purchase_totals, rfm_from_totals
from tillsight.operators.text import labelled_documents
from tillsight.queries.customers import invoice_purchases
from tillsight.queries.sales import with_order_time
from tillsight.queries.sentiment import IS_TRAINING_REVIEW
from tillsight.queries.text import parse_labelled_lines, stop_words
from tillsight.sources.tables import read_table, table_path
from tillsight.storage import new_temp_path
from tillsight.streaming.alerts import AlertModel
from tillsight.streaming.deliveries import CustomerTotals
from tillsight.streaming.runner import (
    run_append_stream,
    run_foreach_batch,
    run_upsert_stream,
    read_as_stream,
)


def upsert_customer_rfm(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each batch of invoice lines into the stored customer totals and return the totals."""
    totals = CustomerTotals(
        spark, work_dir or new_temp_path(spark, "totals"), "customer_id"
    )
    totals.merge_all(
        invoice_purchases(read_table(spark, sf_dir, "invoice_lines")), "batch_no"
    )
    return totals.read()


def stream_customer_rfm(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's RFM metrics from a stream of invoice lines.

    The latest purchase timestamp is stored and recency is derived at read time, so a new purchase
    updates only that customer's row instead of every row.
    """
    work_dir = work_dir or new_temp_path(spark, "stream")
    columns = ("customer_id", "invoice_date", "quantity", "unit_price")
    purchases = invoice_purchases(
        _read_table_stream(spark, sf_dir, "invoice_lines", columns, work_dir)
    )
    totals = run_upsert_stream(
        purchase_totals(purchases, "customer_id"), ["customer_id"], work_dir
    )
    return rfm_from_totals(totals, "customer_id")


def stream_monthly_category_revenue(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue by month and category from a stream of order lines, including late data."""
    work_dir = work_dir or new_temp_path(spark, "stream")
    columns = ("order_date", "category", "sales_amount")
    orders = with_order_time(
        _read_table_stream(spark, sf_dir, "retail_orders", columns, work_dir)
    )
    monthly_revenue = monthly_category_revenue(orders, *columns)
    return run_upsert_stream(monthly_revenue, ["order_month", "category"], work_dir)


def stream_daily_sentiment(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily share of negative posts from a stream of labelled posts."""
    work_dir = work_dir or new_temp_path(spark, "stream")
    columns = ("posted_at", "post_text", "sentiment")
    posts = _read_table_stream(spark, sf_dir, "feedback_posts", columns, work_dir)
    daily_stats = daily_sentiment(
        labelled_documents(posts, "post_text", "sentiment"), "posted_at"
    )
    return run_upsert_stream(daily_stats, ["post_day"], work_dir)


def stream_drop_duplicates(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate a stream of till receipts, regardless of how late a duplicate arrives."""
    work_dir = work_dir or new_temp_path(spark, "stream")
    receipts = _read_table_stream(spark, sf_dir, "till_receipts", ("*",), work_dir)
    return run_append_stream(distinct_rows(receipts), work_dir)


def stream_negative_feedback_alerts(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming post classified as negative by a model trained on reviews."""
    work_dir = work_dir or new_temp_path(spark, "stream")
    model_dir = f"{work_dir}/model"
    if not AlertModel.is_saved(spark, model_dir):
        reviews = parse_labelled_lines(spark, sf_dir).filter(IS_TRAINING_REVIEW)
        lexicon = read_table(spark, sf_dir, "noun_lexicon")
        AlertModel.fit(
            reviews,
            "line_id",
            "review_text",
            "sentiment",
            stop_words(spark, sf_dir),
            lexicon,
        ).save(model_dir)
    columns = ("post_id", "posted_at", "product_name", "post_text")
    posts = drop_missing(
        _read_table_stream(spark, sf_dir, "feedback_posts", columns, work_dir),
        ["post_text"],
    )
    build_alerts = partial(
        AlertModel.load(spark, model_dir).alerts, key="post_id", text="post_text"
    )
    return run_foreach_batch(posts, build_alerts, work_dir)


def _read_table_stream(
    spark: SparkSession,
    sf_dir: str,
    table_name: str,
    columns: tuple[str, ...],
    work_dir: str,
) -> DataFrame:
    """Read the selected columns of a table as a stream, using the declared schema."""
    schema = read_table(spark, sf_dir, table_name).selectExpr(*columns).schema
    return read_as_stream(spark, table_path(sf_dir, table_name), schema, work_dir)
