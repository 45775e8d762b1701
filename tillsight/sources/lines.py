"""Read text files as lines numbered in file order."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.frames import aggregate, broadcast_if_small
from tillsight.storage import checkpoint, stage


def read_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read a file, folder or glob as ``line_id``, ``file_name``, ``line_no`` and undecoded ``line``.

    ``line_id`` counts from 1 across all files in path order; ``line_no`` counts from 0 at each
    file's first non-blank line. Spark reads splits in arbitrary order but each one sequentially,
    so a line's number is its position in its split plus the line counts of all preceding splits.
    Only the per-split summary is sorted, and it is no larger than the split list Spark plans with.
    """
    lines = stage(
        spark.read.text(path, lineSep=separator).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )
    )
    splits = aggregate(
        lines,
        ["file_name", "split"],
        "count(*) AS size",
        "max(serial) AS last",
        r"min(serial) FILTER (WHERE line NOT IN ('', '\r')) AS first_filled",
    )
    offsets = checkpoint(
        splits.selectExpr(
            "*", "sum(size) OVER (ORDER BY file_name, split) - last AS shift"
        )
        .selectExpr(
            "*", "min(first_filled + shift) OVER (PARTITION BY file_name) AS first_id"
        )
        .drop("size", "last", "first_filled")
    )
    return lines.join(broadcast_if_small(offsets), ["file_name", "split"]).selectExpr(
        "serial + shift AS line_id",
        "file_name",
        "serial + shift - first_id AS line_no",
        "line",
    )
