"""Write results as CSV: one folder per table, containing UTF-8 files that each have a header."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.frames import run_concurrently
from tillsight.sources.csv_input import DIALECT
from tillsight.storage import safe_overwrite_writer

# A list holds the column blocks of a table that is too wide for one file.
Tables = dict[str, DataFrame | list[DataFrame]]

_FORMAT = {
    **DIALECT,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV, overwriting previous output. Nulls and empty strings both become empty fields."""
    if df.columns:
        safe_overwrite_writer(df, folder).options(**_FORMAT, emptyValue="").csv(folder)
    else:
        safe_overwrite_writer(df.limit(0).selectExpr("''"), folder).text(folder)


def write_column_blocks(blocks: list[DataFrame], folder: str) -> None:
    """Write column blocks to ``part-1``, ``part-2`` and so on, overwriting previous output."""
    empty_df = blocks[0].sparkSession.range(0).selectExpr("id", "'' AS line")
    truncate_writer = safe_overwrite_writer(empty_df, folder).option(
        "partitionOverwriteMode", "static"
    )
    truncate_writer.partitionBy("id").text(folder)
    for block_no, block in enumerate(blocks, start=1):
        write_csv(block, f"{folder}/part-{block_no}")


def read_written_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read ``write_csv`` output. The round trip is lossless, except empty strings become null."""
    return spark.read.options(**_FORMAT, multiLine=True, mode="FAILFAST").csv(
        folder, schema
    )


def write_report(spark: SparkSession, tables: Tables, output_dir: str) -> Tables:
    """Write each table to its own named folder, overwriting previous output; return the tables."""

    def write_table(name: str) -> None:
        writer = write_column_blocks if isinstance(tables[name], list) else write_csv
        writer(tables[name], f"{output_dir}/{name}")

    run_concurrently(spark, *(partial(write_table, name) for name in tables))
    return tables


def run_and_write_analyses(
    spark: SparkSession, output_dir: str, *analyses: Callable[[], Tables]
) -> Tables:
    """Run independent analyses concurrently, writing each one's tables as soon as it finishes."""

    def run_analysis(analysis: Callable[[], Tables]) -> Tables:
        return write_report(spark, analysis(), output_dir)

    results = run_concurrently(
        spark, *(partial(run_analysis, analysis) for analysis in analyses)
    )
    return {name: table for tables in results for name, table in tables.items()}
