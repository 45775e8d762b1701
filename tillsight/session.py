"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM won't JIT-compile larger methods, so Spark should split its code for very wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 256 * 2**20


def session_builder(app_name: str = "tillsight") -> SparkSession.Builder:
    """Return a builder with ``SETTINGS`` applied. Master and memory are left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def tune_shuffle_partitions(spark: SparkSession, path: str) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        (input_bytes,) = (
            spark.read.format("binaryFile").load(path).selectExpr("sum(length)").first()
        )
        partitions = (input_bytes or 0) // _INPUT_BYTES_PER_PARTITION
        spark.conf.set(
            _SHUFFLE_PARTITIONS, max(partitions, spark.sparkContext.defaultParallelism)
        )
