"""Load job input from CSV, Parquet, a catalog table or a DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from tillsight.frames import broadcast_if_small, require_columns
from tillsight.functions.sql import quoted
from tillsight.operators.columns import has_column_type
from tillsight.operators.ranking import first_rows, with_rank
from tillsight.sources.csv_input import CsvDelivery
from tillsight.storage import checkpoint, delete_staged, stage

CATALOG_PREFIX = "table:"
PREVIEW_ROWS = 5
# The order column added to inputs that do not have one.
ROW_ORDER = "_row_order"

_ROW_INDEX_BITS = 36

Location = str | DataFrame | CsvDelivery


@dataclass(frozen=True)
class Input:
    """A DataFrame with an optional unique integer order column and read diagnostics (``notes``).

    CSV inputs also carry the original ``header`` and the staged ``copy`` of the parsed records.
    """

    rows: DataFrame
    order: str | None = None
    notes: dict[str, DataFrame] = field(default_factory=dict)
    is_parquet_scan: bool = False
    header: Sequence[str] = ()
    copy: DataFrame | None = None

    @property
    def data(self) -> DataFrame:
        """The rows without the order column, which is only positional metadata."""
        return self.rows if self.order is None else self.rows.drop(self.order)

    def preview(self) -> DataFrame:
        """Return the first ``PREVIEW_ROWS`` rows."""
        if self.order is None:
            return self.rows.limit(PREVIEW_ROWS)
        preview_df = first_rows(self.rows, self.order, PREVIEW_ROWS)
        return (
            preview_df.orderBy(quoted(self.order)).limit(PREVIEW_ROWS).drop(self.order)
        )

    def ordered(self) -> "Input":
        """Return this input with an order column, deriving one from storage order if needed."""
        if self.order is not None:
            return self
        if self.is_parquet_scan:
            return Input(_add_row_order(self.rows), ROW_ORDER)
        numbered = self.rows.selectExpr(
            f"monotonically_increasing_id() AS {ROW_ORDER}", "*"
        )
        staged_df = stage(numbered)
        return Input(staged_df, ROW_ORDER, copy=staged_df)

    def close(self) -> dict[str, DataFrame]:
        """Delete any staged copy this input owns and return ``notes``. Do not read ``rows`` after."""
        if self.copy is None:
            return self.notes
        notes = {name: checkpoint(df) for name, df in self.notes.items()}
        delete_staged(self.copy)
        return notes


def open_input(
    spark: SparkSession, source: Location, order_column: str | None = None
) -> Input:
    """Open a DataFrame, a ``CsvDelivery``, ``table:NAME``, or a path to Parquet or CSV files.

    CSV is read leniently, in file order unless ``order_column`` is given; its ``notes`` hold the
    diagnostic tables ``rejected_records`` and ``differing_headers``.
    """
    if isinstance(source, DataFrame):
        job_input = Input(source)
    elif isinstance(source, CsvDelivery):
        job_input = _open_csv(source.stored(), is_own=not source.is_stored)
    elif source.startswith(CATALOG_PREFIX):
        job_input = Input(spark.table(source.removeprefix(CATALOG_PREFIX)))
    elif has_extension(spark, source, "parquet"):
        job_input = Input(spark.read.parquet(source), is_parquet_scan=True)
    else:
        job_input = _open_csv(CsvDelivery.from_files(spark, source), is_own=True)
    if order_column is None:
        return job_input
    require_columns(job_input.data, [order_column])
    if not has_column_type(job_input.data, order_column, (IntegralType,)):
        raise ValueError(f"The order column {order_column!r} must hold integers.")
    return replace(job_input, rows=job_input.data, order=order_column)


def has_extension(spark: SparkSession, path: str, extension: str) -> bool:
    """Return whether all files at a path have the extension, allowing a compression suffix."""
    if path.startswith(CATALOG_PREFIX):
        return False
    names = [
        file.rpartition("/")[2].lower() for file in spark.read.text(path).inputFiles()
    ]
    return bool(names) and all(extension in name.split(".")[1:][-2:] for name in names)


def _open_csv(staged: CsvDelivery, is_own: bool) -> Input:
    notes = {
        "rejected_records": staged.rejected(),
        "differing_headers": staged.differing_headers(),
    }
    owned_copy = staged.records if is_own else None
    return Input(
        staged.table(ROW_ORDER), ROW_ORDER, notes, header=staged.header, copy=owned_copy
    )


def _add_row_order(scan: DataFrame) -> DataFrame:
    """Add an order column to a Parquet scan, based on file path and row index within the file."""
    rows = scan.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    files = with_rank(rows.selectExpr("_file").distinct(), ["_file"], "_file_no")
    return rows.join(broadcast_if_small(files), "_file").selectExpr(
        f"shiftleft(_file_no, {_ROW_INDEX_BITS}) + _row AS {ROW_ORDER}",
        *map(quoted, scan.columns),
    )
