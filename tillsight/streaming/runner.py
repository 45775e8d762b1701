"""Run checkpointed streaming queries over all available data.

Each run stores everything under its ``work_dir``: offsets and state in ``checkpoint``, output in
``result``. Rerunning with the same directory resumes where the previous run finished or failed. No
watermark is set, so late data is never dropped.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillsight.storage import (
    interim_tables,
    is_folder,
    is_local,
    is_write_complete,
    list_folder,
    delete_staged,
    write_whole,
)
from tillsight.streaming.keyed_table import KeyedTable

INCREMENTS = 3
# A checkpoint's state partition count is fixed, and a cluster may start with only two cores.
MIN_STATE_PARTITIONS = 200

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_ROWS_PER_FILE = 20_000
# Limits the work lost on failure; a larger backlog is spread over more micro-batches.
_MAX_FILES_PER_CORE = 16

# State is never evicted, so keep it on disk and upload only the changelog after each micro-batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_as_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    work_dir: str,
    increments: int = INCREMENTS,
) -> DataFrame:
    """Read a Parquet table as a stream, targeting ``increments`` micro-batches.

    A directory is streamed in place, and files added later are picked up by the next run.
    Micro-batches consist of whole files, so a single-file table is first split into smaller files.
    """
    cores = spark.sparkContext.defaultParallelism
    if not is_folder(spark, path):
        split_dir = f"{work_dir}/pieces"
        if not is_write_complete(spark, split_dir):
            source_df = spark.read.schema(schema).parquet(path)
            rows_per_batch = math.ceil(source_df.count() / increments)
            rows_per_file = min(
                rows_per_batch, max(rows_per_batch // cores + 1, _MIN_ROWS_PER_FILE)
            )
            write_whole(source_df, split_dir, maxRecordsPerFile=rows_per_file)
        path = split_dir
    num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    max_files = min(max(round(num_files / increments), 1), _MAX_FILES_PER_CORE * cores)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
    )


def run_upsert_stream(
    totals: DataFrame,
    keys: list[str],
    work_dir: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run a streaming aggregation, upsert each micro-batch's updates and return the full table."""
    table = KeyedTable(totals.sparkSession, f"{work_dir}/result", totals.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.applied:
            # Spark commits a micro-batch's state only if its rows are evaluated, even on replay.
            batch_df.write.format("noop").mode("overwrite").save()
        table.upsert(batch_df, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert_batch)
    _run_query(totals.sparkSession, writer, work_dir, state_partitions)
    return table.read()


def run_append_stream(
    rows: DataFrame, work_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Append a stream to Parquet with exactly-once semantics and return all rows written so far."""
    output_dir = f"{work_dir}/result"
    writer = rows.writeStream.format("parquet").option("path", output_dir)
    _run_query(rows.sparkSession, writer, work_dir, state_partitions)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def run_foreach_batch(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame], work_dir: str
) -> DataFrame:
    """Apply a batch transformation to each micro-batch and return all results written so far.

    Each micro-batch has its own output directory, overwritten on replay to avoid duplicates.
    Tables staged by the transformation are deleted after each micro-batch.
    """
    spark = rows.sparkSession
    output_dir = f"{work_dir}/result"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with interim_tables() as staged_tables:
            write_whole(transform(batch_df), f"{output_dir}/increment={batch_id}")
        delete_staged(*staged_tables)

    _run_query(spark, rows.writeStream.foreachBatch(write_batch), work_dir)
    if not list_folder(spark, output_dir):
        return transform(spark.read.schema(rows.schema).parquet())
    return spark.read.option("recursiveFileLookup", True).parquet(output_dir)


def default_state_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count if set, otherwise one partition per core.

    On a cluster, the fallback is at least ``MIN_STATE_PARTITIONS``.
    """
    min_partitions = 1 if is_local(spark) else MIN_STATE_PARTITIONS
    configured_partitions = spark.conf.get(_SHUFFLE_PARTITIONS, None)
    return int(
        configured_partitions
        or max(spark.sparkContext.defaultParallelism, min_partitions)
    )


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    work_dir: str,
    partitions: int | None = None,
) -> None:
    writer = writer.option("checkpointLocation", f"{work_dir}/checkpoint")
    with _apply_state_settings(spark, partitions or default_state_partitions(spark)):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_settings(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count and defaults for unset state store options.

    A query copies the session config at startup, so it is safe to restore once the query starts.
    """
    previous_conf = {
        key: spark.conf.get(key, None)
        for key in (*_STATE_SETTINGS, _SHUFFLE_PARTITIONS)
    }
    for key, default in _STATE_SETTINGS.items():
        spark.conf.set(key, previous_conf[key] or default)
    spark.conf.set(_SHUFFLE_PARTITIONS, partitions)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
