"""Updates of a stored table that cost what their new rows cost, however large the table is."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.sources.versioned import VersionedTable


@dataclass(frozen=True)
class MergedTable:
    """A table that appends each batch and combines the pieces when it is read or compacted.

    Attributes:
        combine: Reduces rows to rows of the same columns. It must give the same result however the
            rows were split and reduced before, and may only merge rows of one partition.
    """

    table: VersionedTable
    combine: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, batch: int | None = None) -> None:
        """Take in rows. A batch that is delivered again is recognised by its number and skipped."""
        if not self.table.has_applied(batch):
            self.table.append(self.combine(rows), batch, self.combine)

    def read(self) -> DataFrame:
        """The combined rows. Partitions that lie in one piece are read without a shuffle."""
        manifest = self.table.manifest()
        pieced = {key for key, writes in manifest.folders.items() if len(writes) > 1}
        whole = self.table.read(manifest.folders.keys() - pieced, manifest)
        if not pieced:
            return whole
        return whole.unionByName(self.combine(self.table.read(pieced, manifest)))

    def compact(self) -> None:
        """Rewrite the whole table in one piece, which makes reading it cheapest."""
        self.table.overwrite(self.read())


def insert_missing(
    table: VersionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    batch: int | None = None,
) -> None:
    """Append the rows, which have distinct keys, unless their key is already stored.

    No stored row changes, and inserting the same rows again adds nothing. The keys must decide
    a row's partition.
    """
    if table.has_applied(batch):
        return
    if not table.exists():
        table.append(rows, batch)
        return
    # The rows are read three times. A lost executor's share of the cache is recomputed.
    rows.persist()
    try:
        if partitions := table.partitions_of(rows):
            # In this join order a few new keys can be broadcast and the stored ones stay in place.
            stored = table.read(partitions).select(*keys)
            known = stored.join(rows.select(*keys), list(keys), "left_semi")
            table.append(
                rows.join(known, list(keys), "left_anti").select(*rows.columns), batch
            )
    finally:
        rows.unpersist()
