"""A table backed by plain Parquet that supports upserts by key."""

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tillsight.frames import aggregate, broadcast_if_small
from tillsight.functions.sql import literal, quoted
from tillsight.storage import is_write_complete, list_folder, write_whole

VERSIONS_PER_SNAPSHOT = 10

_FOLDER_NAME = re.compile(r"v(\d+)_(snapshot|changes)_(-?\d+)")


class _Version(NamedTuple):
    number: int
    kind: str
    change_id: int

    @property
    def folder_name(self) -> str:
        return f"v{self.number:010d}_{self.kind}_{self.change_id}"


class KeyedTable:
    """A single-writer, merge-on-read table that stores each version in a new, immutable directory.

    An upsert writes only the changed rows, and reads return the latest row per key. Periodic full
    snapshots limit the number of versions a read must merge. A version is committed only once it
    is fully written, so a failed write leaves the table unchanged. Data older than the latest
    snapshot is never read again, but its directory names record which changes were applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        versions_per_snapshot: int = VERSIONS_PER_SNAPSHOT,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._keys = list(keys)
        self._versions_per_snapshot = versions_per_snapshot
        matches = filter(None, map(_FOLDER_NAME.fullmatch, list_folder(spark, folder)))
        candidates = [
            _Version(int(match[1]), match[2], int(match[3])) for match in matches
        ]
        # Version n + 1 implies that n committed, so skip the check if n had only one write attempt.
        attempts = Counter(version.number for version in candidates)
        known_committed = {
            n for n, count in attempts.items() if count == 1 and n + 1 in attempts
        }
        self._versions = [
            version
            for version in candidates
            if version.number in known_committed
            or is_write_complete(spark, self._path(version))
        ]

    @property
    def applied(self) -> set[int]:
        """The IDs of the changes committed to the table."""
        return {version.change_id for version in self._versions}

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key.

        If a stored table is passed as ``only``, filter to its keys before merging versions.
        """
        live_versions = self._live_versions()
        df = self._stored_rows(live_versions)
        if only is not None:
            keys_df = broadcast_if_small(only.selectExpr(*map(quoted, self._keys)))
            df = df.join(keys_df, self._keys, "left_semi")
        return (self._newest(df) if len(live_versions) > 1 else df).drop("_version")

    def upsert(self, rows: DataFrame, change_id: int) -> None:
        """Upsert ``rows``, which must be unique by key, unless the change was already applied."""
        if change_id in self.applied:
            return
        live_versions = self._live_versions()
        is_snapshot = len(live_versions) >= self._versions_per_snapshot
        number = live_versions[-1].number + 1 if live_versions else 0
        version = _Version(number, "snapshot" if is_snapshot else "changes", change_id)
        rows = rows.selectExpr(
            *map(quoted, self._schema.names), f"{literal(number)} AS _version"
        )
        if is_snapshot:
            rows = self._newest(rows.union(self._stored_rows(live_versions)))
        write_whole(rows, self._path(version))
        self._versions.append(version)

    def _path(self, version: _Version) -> str:
        return f"{self._folder}/{version.folder_name}"

    def _live_versions(self) -> list[_Version]:
        snapshot_indices = (
            i for i, v in enumerate(self._versions) if v.kind == "snapshot"
        )
        return self._versions[max(snapshot_indices, default=0) :]

    def _stored_rows(self, versions: Sequence[_Version]) -> DataFrame:
        schema = StructType([*self._schema, StructField("_version", LongType())])
        return self._spark.read.schema(schema).parquet(*map(self._path, versions))

    def _newest(self, rows: DataFrame) -> DataFrame:
        value_cols = [quoted(name) for name in rows.columns if name not in self._keys]
        latest_df = aggregate(
            rows,
            [quoted(key) for key in self._keys],
            *(f"max_by({column}, _version) AS {column}" for column in value_cols),
        )
        return latest_df.selectExpr(*map(quoted, rows.columns))
