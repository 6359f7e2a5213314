"""A versioned, partitioned Parquet table with atomic commits.

Each update writes its rows to a new directory, then commits a small manifest listing the current
directories of every partition. Readers see the previous version until the commit, so an interrupted
update is safe to retry. No data is ever deleted. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, DATE
from shelfcast.sources.filesystem import Location, read_parquet

# Months wrap around after ten years, so out-of-range values cannot inflate the partition count.
PARTITION_BY_BLOCK = f"pmod({BLOCK}, 120)"
PARTITION_BY_CALENDAR_MONTH = f"pmod(year({DATE}), 10) * 100 + month({DATE})"

PIECES_PER_FOLD = 16

_PARTITION_COLUMN = "part"
_MANIFEST_NAME = re.compile(r"[0-9]+\.json")


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table.

    Attributes:
        version: Version number, starting at 1; 0 means the table has not been written yet.
        schema: Table schema as a DDL string.
        partition_by: SQL expression that assigns each row to a partition.
        folders: Mapping from each partition to the write directories that contain its rows.
        last_batch: The highest batch ID committed so far.
    """

    version: int = 0
    schema: str = ""
    partition_by: str = ""
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_batch: int = -1

    def pieces(self) -> list[tuple[str, str]]:
        """Return this version's data segments as ``(partition, write_dir)`` pairs."""
        return [
            (partition, write_dir)
            for partition, dirs in self.folders.items()
            for write_dir in dirs
        ]


class VersionedTable:
    """The table under ``path``, partitioned by a SQL expression that gives a non-null integer.

    With ``rebalance``, rows are shuffled by partition before a write, which merges small partitions
    and splits large ones over several tasks. Without it every task writes the rows that it has.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str = "0",
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.partition_by = partition_by
        self.rebalance = rebalance
        self._data = Location(spark, path) / "data"
        self._manifests = Location(spark, path) / "manifests"
        self._seen_version = 0

    def manifest(self) -> Manifest:
        """Return the latest committed manifest."""
        if not self._seen_version:
            names = filter(_MANIFEST_NAME.fullmatch, self._manifests.names())
            self._seen_version = max(
                (int(name.split(".")[0]) for name in names), default=0
            )
        while self._manifest_file(self._seen_version + 1).exists():
            self._seen_version += 1
        if not self._seen_version:
            return Manifest()
        manifest = Manifest(
            **json.loads(self._manifest_file(self._seen_version).read_text())
        )
        if manifest.partition_by != self.partition_by:
            raise ValueError(
                f"{self._data.path} is partitioned by {manifest.partition_by}"
            )
        return manifest

    def exists(self) -> bool:
        return self.manifest().version > 0

    def has_applied(self, batch: int | None) -> bool:
        """Return whether this batch ID has already been committed.

        Only the latest batch is ever replayed. An older ID means the writer has lost its
        checkpoint; this raises ``ValueError``, since silently skipping the batch could lose data.
        """
        last_batch = self.manifest().last_batch
        if batch is not None and batch < last_batch:
            raise ValueError(
                f"{self._data.path} is at batch {last_batch}, but got batch {batch}"
            )
        return batch == last_batch

    def read(
        self,
        partitions: Collection[str] | None = None,
        manifest: Manifest | None = None,
    ) -> DataFrame:
        """Read the whole table or the given partitions, at the latest version by default."""
        manifest = manifest or self.manifest()
        if not manifest.version:
            raise FileNotFoundError(
                f"no table has been published in {self._manifests.path}"
            )
        return read_parquet(
            self.spark, *self._paths(manifest, partitions), schema=manifest.schema
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            str(row[0]) for row in df.selectExpr(self.partition_by).distinct().collect()
        }

    def overwrite(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self._publish(df, batch, lambda partition, write_dir: False)

    def replace(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``."""
        self._publish(
            df, None, lambda partition, write_dir: partition not in partitions
        )

    def append(
        self,
        df: DataFrame,
        batch: int | None = None,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df`` and record its batch ID in the same commit.

        Uses tiered compaction: every 16th append is compacted with the previous 15, every 256th
        with the previous 255, and so on, applying ``compact_fn`` to the merged rows. Both the
        segment count and write amplification grow logarithmically with the number of appends.
        """
        manifest, compaction_span = self.manifest(), 1
        while (
            manifest.version
            and manifest.version % (compaction_span * PIECES_PER_FOLD) == 0
        ):
            compaction_span *= PIECES_PER_FOLD

        def should_retain(partition: str, write_dir: str) -> bool:
            return _parse_version(write_dir) <= manifest.version + 1 - compaction_span

        paths_to_compact = [
            self._path(*segment)
            for segment in manifest.pieces()
            if not should_retain(*segment)
        ]
        if paths_to_compact:
            existing_df = read_parquet(
                self.spark, *paths_to_compact, schema=manifest.schema
            )
            df = compact_fn(df.unionByName(existing_df))
        self._publish(df, batch, should_retain)

    def superseded_paths(self) -> list[str]:
        """List directories the current version no longer references, for retention cleanup."""
        manifest = self.manifest()
        stored_paths = {
            self._path(partition, write_dir)
            for write_dir in self._data.names()
            if _parse_version(write_dir) <= manifest.version
            for partition in self._partitions_in(write_dir)
        }
        return sorted(stored_paths - set(self._paths(manifest)))

    def _publish(
        self,
        df: DataFrame,
        batch: int | None,
        should_retain: Callable[[str, str], bool],
    ) -> None:
        previous = self.manifest()
        version = previous.version + 1
        write_dir = f"{version:010d}-{uuid.uuid4().hex}"
        output_df = df.withColumn(_PARTITION_COLUMN, F.expr(self.partition_by))
        if self.rebalance and not self.partition_by.isdigit():
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            (self._data / write_dir).path
        )

        segments = [segment for segment in previous.pieces() if should_retain(*segment)]
        segments += [
            (partition, write_dir) for partition in self._partitions_in(write_dir)
        ]
        dirs_by_partition: dict[str, list[str]] = {}
        for partition, dir_name in segments:
            dirs_by_partition.setdefault(partition, []).append(dir_name)
        last_batch = previous.last_batch if batch is None else batch
        schema = df.schema.toNullable().toDDL()
        manifest = Manifest(
            version, schema, self.partition_by, dirs_by_partition, last_batch
        )
        self._manifest_file(version).create_text(json.dumps(asdict(manifest)))

    def _manifest_file(self, version: int) -> Location:
        return self._manifests / f"{version:010d}.json"

    def _partitions_in(self, write_dir: str) -> list[str]:
        prefix = f"{_PARTITION_COLUMN}="
        names = (self._data / write_dir).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _paths(
        self, manifest: Manifest, partitions: Collection[str] | None = None
    ) -> list[str]:
        return [
            self._path(partition, write_dir)
            for partition, write_dir in manifest.pieces()
            if partitions is None or partition in partitions
        ]

    def _path(self, partition: str, write_dir: str) -> str:
        return f"{self._data.path}/{write_dir}/{_PARTITION_COLUMN}={partition}"


def _parse_version(write_dir: str) -> int:
    return int(write_dir.split("-")[0])
