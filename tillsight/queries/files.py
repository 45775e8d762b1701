"""CSV ingestion and export queries."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.frames import (
    conform_to_schema,
    run_concurrently,
    repartition_for_parallelism,
)
from tillsight.operators.columns import normalize_column_names
from tillsight.sources.csv_input import CsvDelivery
from tillsight.sources.csv_output import read_written_csv, write_csv, write_report
from tillsight.sources.tables import read_table
from tillsight.storage import new_temp_path

# Types are inferred from the data. Results are conformed to this schema, with nulls for any column
# whose inferred type does not match.
EXPORT_SCHEMA = (
    "record_id bigint, order_ref string, order_date string, client string, sex string, age bigint, "
    "item_name string, qty bigint, unit___price string, total_amount double, gift_wrap boolean, "
    "remarks string"
)


def read_shop_export(spark: SparkSession, sf_dir: str) -> CsvDelivery:
    """Load the web shop's CSV export from the table of raw records."""
    return CsvDelivery.from_records(read_table(spark, sf_dir, "export_records"))


def read_csv_lenient(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the typed export with normalized column names and write a rejected records report."""
    export = read_shop_export(spark, sf_dir).stored()
    output_path = output_dir or new_temp_path(spark, "csv")
    export_df, _ = run_concurrently(
        spark,
        lambda: export.table("record_id"),
        lambda: write_report(
            spark, {"rejected_records": export.rejected()}, output_path
        ),
    )
    return conform_to_schema(normalize_column_names(export_df), EXPORT_SCHEMA)


def infer_csv_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the normalized name, inferred type and null count of each column in the export."""
    return read_shop_export(spark, sf_dir).schema_report()


def validate_csv_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every export record that would fail a strict read, so all can be fixed at once."""
    return read_shop_export(spark, sf_dir).problems()


def write_csv_round_trip(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the customer posts as CSV and return the rows read back from the written files."""
    posts = read_table(spark, sf_dir, "feedback_posts")
    output_path = f"{output_dir or new_temp_path(spark, 'csv')}/feedback_posts"
    write_csv(repartition_for_parallelism(posts, "post_id"), output_path)
    return read_written_csv(spark, output_path, posts.schema)
