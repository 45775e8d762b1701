"""Checkpointing, staging and file utilities for any Hadoop-compatible file system.

Intermediate results survive executor loss because they are stored under the folder configured
in ``spark.checkpoint.dir``.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_interim_tables: ContextVar[list[DataFrame]] = ContextVar("interim_tables")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode may fall back to a temporary one."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = f"file://{tempfile.mkdtemp(prefix='tillsight-')}"
            _remove_on_exit(spark, checkpoint_dir)
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse by consumers that read all of its columns."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialise a DataFrame as Parquet so consumers can use column and partition pruning.

    Its shuffle files are cleaned up immediately. The staged copy is deleted by ``delete_staged``
    or when the application exits.
    """
    spark = df.sparkSession
    folder = new_temp_path(spark, "stage")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(folder, partitionBy=partition_by)
    _remove_on_exit(spark, folder)
    staged_df = spark.read.schema(df.schema).parquet(folder)
    _staged_folders[staged_df] = folder
    _interim_tables.get([]).append(staged_df)
    return staged_df


def delete_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by ``stage``. They must not be read again."""
    for df in staged_dfs:
        if folder := _staged_folders.pop(df, None):
            file_system, path = _resolve_hadoop_path(df.sparkSession, folder)
            file_system.delete(path, True)


@contextmanager
def interim_tables() -> Iterator[list[DataFrame]]:
    """Track the DataFrames this thread stages inside the block, for a later ``delete_staged``."""
    staged_dfs: list[DataFrame] = []
    token = _interim_tables.set(staged_dfs)
    try:
        yield staged_dfs
    finally:
        _interim_tables.reset(token)


def read_file_head(spark: SparkSession, uri: str, size: int) -> bytes:
    """Read the first ``size`` decompressed bytes of a file listed by ``DataFrame.inputFiles``."""
    file_system, path = _resolve_hadoop_path(spark, unquote(uri))
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    )
    codec = codecs.getCodec(path)
    stream = file_system.open(path)
    try:
        stream = stream if codec is None else codec.createInputStream(stream)
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file listed by ``DataFrame.inputFiles``."""
    file_system, path = _resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether an existing path is a folder rather than a file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def safe_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Fails if the folder holds anything but previous output."""
    file_system, path = _resolve_hadoop_path(df.sparkSession, folder)
    if file_system.exists(path):
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
        _, output_glob = _resolve_hadoop_path(
            df.sparkSession, f"{escaped_folder}/{{part-*,_*}}"
        )
        if len(file_system.listStatus(path)) > len(file_system.globStatus(output_glob)):
            raise FileExistsError(
                f"{folder} holds more than an earlier result; not replacing it."
            )
    return df.write.mode("overwrite")


def write_whole(df: DataFrame, folder: str, **options: int | str) -> None:
    """Write Parquet over any previous attempt, with a success marker for ``is_write_complete``."""
    marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    safe_overwrite_writer(df, folder).options(**marker_options, **options).parquet(
        folder
    )


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the ``_SUCCESS`` marker left by a completed ``write_whole``."""
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return file_system.exists(marker)


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_note(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file atomically via a rename. Fails if the file already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{location.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        file_system.delete(temp_path, False)
        raise FileExistsError(f"Another writer has made {location}.")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def _remove_on_exit(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
