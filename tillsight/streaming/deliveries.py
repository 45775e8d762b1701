"""Customer purchase totals, updated incrementally from batches of transaction lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.functions.sql import literal, literals, quoted
from tillsight.operators.rfm import purchase_totals, rfm_from_totals
from tillsight.storage import delete_staged, stage
from tillsight.streaming.keyed_table import KeyedTable


class CustomerTotals:
    """Persisted totals per customer: last purchase, dated purchase count, spend and last batch.

    Merges are idempotent by batch number: batches already applied are skipped, so an interrupted
    run is safe to restart. Merge order does not affect the result.
    """

    def __init__(
        self, spark: SparkSession, path: str, customer: str, key_type: str = "bigint"
    ):
        schema = StructType.fromDDL(
            f"{quoted(customer)} {key_type}, last_purchase_at timestamp_ntz, frequency bigint, "
            "monetary double, last_batch_no int"
        )
        self._customer = customer
        self._table = KeyedTable(spark, path, schema, [customer])

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read()

    def rfm(self) -> DataFrame:
        """Return recency, frequency and monetary value for the batches merged so far."""
        return rfm_from_totals(self.read(), self._customer)

    def merge(self, purchases: DataFrame, batch_no: int) -> None:
        """Merge one batch of valid purchases, unless it has already been applied."""
        if batch_no not in self._table.applied:
            totals = stage(purchase_totals(purchases, self._customer))
            self._merge_totals(totals, batch_no)
            delete_staged(totals)

    def merge_all(self, purchases: DataFrame, batch_col: str) -> None:
        """Merge all new batches in ascending order of ``batch_col``.

        The input is scanned once for all new batches, and each merge reads only its own totals.
        """
        if applied_batches := sorted(self._table.applied):
            purchases = purchases.filter(
                f"{quoted(batch_col)} NOT IN ({literals(applied_batches)})"
            )
        totals = stage(
            purchase_totals(purchases, batch_col, self._customer),
            partition_by=batch_col,
        )
        batch_numbers = (
            totals.selectExpr(quoted(batch_col)).distinct().orderBy(quoted(batch_col))
        )
        for (batch_no,) in batch_numbers.toLocalIterator():
            batch_df = totals.filter(f"{quoted(batch_col)} = {literal(batch_no)}").drop(
                batch_col
            )
            self._merge_totals(batch_df, batch_no)
        delete_staged(totals)

    def _merge_totals(self, totals: DataFrame, batch_no: int) -> None:
        existing_df = self._table.read(only=totals)
        joined_df = totals.alias("new").join(
            existing_df.alias("old"), self._customer, "left"
        )
        merged_df = joined_df.selectExpr(
            quoted(self._customer),
            "greatest(new.last_purchase_at, old.last_purchase_at) AS last_purchase_at",
            "new.frequency + coalesce(old.frequency, 0) AS frequency",
            "new.monetary + coalesce(old.monetary, 0) AS monetary",
            f"greatest(int({literal(batch_no)}), old.last_batch_no) AS last_batch_no",
        )
        self._table.upsert(merged_df, batch_no)
