"""The command line: one subcommand for each whole job."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillsight.operators.segments import CLUSTERS
from tillsight.plans.cleaning import clean_table
from tillsight.plans.exploration import explore_sales
from tillsight.plans.segmentation import segment_customers
from tillsight.plans.sentiment import classify_sentiment
from tillsight.session import session_builder, tune_shuffle_partitions
from tillsight.sources.csv_output import Tables, read_written_csv
from tillsight.sources.inputs import CATALOG_PREFIX, open_input
from tillsight.sources.stop_words import collect_stop_words

# The small tables that are also printed when a job ends.
_PRINTED_TABLES = (
    "overview",
    "numeric_statistics",
    "date_formats",
    "skipped_analyses",
    "rfm_summary",
    "cluster_profile",
    "imputation_notes",
    "outlier_notes",
    "cleaning_summary",
    "class_distribution",
    "model_comparison",
    "error_examples",
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments describe, and print its main findings."""
    options = vars(build_parser().parse_args(arguments))
    spark = session_builder().getOrCreate()
    job = options.pop("job")
    source = options.pop("input")
    output_dir = options.pop("output_dir")
    if not source.startswith(CATALOG_PREFIX):
        tune_shuffle_partitions(spark, source)
    tables = job(spark, source, output_dir, **_resolve_job_options(spark, options))
    for name in filter(tables.__contains__, _PRINTED_TABLES):
        print(name)
        read_written_csv(spark, f"{output_dir}/{name}", tables[name].schema).show(
            50, truncate=60
        )
    print(f"All tables are in {output_dir}")


def build_parser() -> argparse.ArgumentParser:
    """The parser. Options that are not given are left out, so the jobs' own defaults apply."""
    parser = argparse.ArgumentParser(
        prog="tillsight", description="Retail analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(job: Callable[..., Tables], summary: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=summary, argument_default=argparse.SUPPRESS
        )
        added.set_defaults(job=job)
        added.add_argument(
            "--input", required=True, help="CSV or Parquet path, or table:NAME"
        )
        added.add_argument(
            "--output-dir", required=True, help="folder for the result tables"
        )
        return added

    explore = command(explore_sales, "profile order lines and break down their revenue")
    segment = command(
        segment_customers, "cluster customers by recency, frequency and spend"
    )
    clean = command(clean_table, "clean a flat table and write an audit trail")
    classify = command(classify_sentiment, "fit and compare two sentiment models")

    for job in (explore, segment):
        job.add_argument(
            "--role",
            dest="roles",
            action="append",
            type=_role,
            metavar="ROLE=COLUMN",
            help="name a role's column; leave COLUMN empty to switch the role off",
        )
    for job in (explore, segment, clean):
        job.add_argument(
            "--date-format",
            dest="date_formats",
            action="append",
            metavar="PATTERN",
            help="Spark datetime pattern such as dd/MM/yyyy; may be repeated",
        )
    for job in (explore, clean, classify):
        job.add_argument(
            "--order", metavar="COLUMN", help="unique integer column that orders rows"
        )
    segment.add_argument(
        "--clusters", type=int, help=f"number of segments (default {CLUSTERS})"
    )
    clean.add_argument(
        "--exclude", nargs="+", metavar="COLUMN", help="columns to leave unchanged"
    )
    clean.add_argument(
        "--detect-dates", action="store_true", help="find each column's date format"
    )
    classify.add_argument(
        "--text-column", help="not needed for .txt files of labelled lines"
    )
    classify.add_argument(
        "--label-column", help="not needed for .txt files of labelled lines"
    )
    classify.add_argument(
        "--limit", type=int, help="use only the first documents, for a trial"
    )
    classify.add_argument(
        "--stop-words", metavar="TABLE", help="table with a column 'word'"
    )
    classify.add_argument(
        "--lexicon", metavar="TABLE", help="table with 'form' and 'lemma'"
    )
    classify.add_argument(
        "--max-model-bytes", type=int, help="room for a model's weights"
    )
    return parser


def _role(argument: str) -> tuple[str, str | None]:
    role, separator, column = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected ROLE=COLUMN")
    return role, column or None


def _resolve_job_options(spark: SparkSession, options: dict) -> dict:
    """Turn the options that name tables or pairs into what the jobs take."""
    converters = {
        "roles": dict,
        "stop_words": lambda source: collect_stop_words(open_input(spark, source).data),
        "lexicon": lambda source: open_input(spark, source).data,
    }
    return options | {
        name: converters[name](options[name]) for name in converters.keys() & options
    }
