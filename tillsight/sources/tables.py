"""The retailer's Parquet tables, each stored as ``<name>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "invoice_lines": (
        "invoice_no string, stock_code string, description string, quantity bigint, "
        "invoice_date string, unit_price double, customer_id bigint, country string, batch_no int"
    ),
    "retail_orders": (
        "row_id bigint, order_ref string, order_date string, ship_date string, "
        "customer_ref string, segment string, gender string, age bigint, product_name string, "
        "category string, quantity bigint, unit_price double, discount_percentage double, "
        "tax_rate double, sales_amount double"
    ),
    "till_receipts": (
        "receipt_id bigint, client_code string, shop string, qty bigint, price double, "
        "total_paid string"
    ),
    "member_records": (
        "row_ord bigint, member_ref string, full_name string, gender string, age bigint, "
        "city string, signup_date string, last_visit_time string, delivery_time string, "
        "total_spend string, promo_code string, lifetime_points bigint, rating double, "
        "complaints bigint, newsletter boolean, fax string, notes string"
    ),
    "export_records": "record_id bigint, file_name string, record_no int, raw_bytes binary",
    "review_lines": "line_id bigint, file_name string, line_text string",
    "feedback_posts": (
        "post_id bigint, posted_at timestamp_ntz, channel string, customer_id bigint, "
        "product_name string, post_text string, sentiment string"
    ),
    "branch_orders": (
        "row_id bigint, order_ref string, order_date string, ship_date string, "
        "billing_date string, updated_time string, delivery_time string, lead_time bigint, "
        "customer_ref string, joined_date string, gender string, age bigint, product_name string, "
        "category string, sales_amount double"
    ),
    "legacy_invoices": (
        "invoice_no string, stock_code string, quantity bigint, invoice_date string, "
        "unit_price double, customer_id bigint, paid_date string, void_date string"
    ),
    "stop_words": "word string",
    "noun_lexicon": "form string, lemma string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for reports on the data as stored."""
    return spark.read.parquet(table_path(data_dir, name))
