"""Streaming validation of uploaded sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DAY_UNITS, UPLOAD, UPLOAD_LINE
from shelfcast.functions.numeric import total
from shelfcast.operators.joins import union_batches
from shelfcast.operators.merging import insert_missing
from shelfcast.plans.uploads import LINE_IDS
from shelfcast.session import run_concurrently
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming.job import StreamJob
from shelfcast.validation import Contract, legacy_sales_contract, split_by_contract

# Ranges of about 17 million feed offsets, mapped to at most 4,096 partitions. A batch is
# deduplicated only against the partitions that its lines fall in.
_PARTITION_BY_LINE_RANGE = f"pmod(shiftright({UPLOAD_LINE}, 24), 4096)"


class UploadGateStream(StreamJob):
    """Casts and stores valid lines, and quarantines the rest with their raw values and failures.

    A redelivered line always gets the same validation result, so each table only needs to skip
    line numbers it already contains, no matter how late the duplicate arrives.
    """

    def __init__(
        self, spark: SparkSession, folder: str, contract: Contract | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.contract = contract or legacy_sales_contract()
        if self.contract.unique:
            raise ValueError(
                "lines are judged one by one, so the contract cannot have unique keys"
            )
        self.accepted = VersionedTable(
            spark, f"{folder}/accepted", _PARTITION_BY_LINE_RANGE
        )
        self.refused = VersionedTable(
            spark, f"{folder}/refused", _PARTITION_BY_LINE_RANGE
        )

    def process(self, batch_df: DataFrame, batch_id: int | None) -> None:
        passed_df, failed_df = split_by_contract(
            batch_df, self.contract, [*LINE_IDS, "received_at"]
        )
        run_concurrently(
            self.spark,
            lambda: insert_missing(
                self.accepted, passed_df.distinct(), [UPLOAD_LINE], batch_id
            ),
            lambda: insert_missing(
                self.refused, failed_df.distinct(), [UPLOAD_LINE], batch_id
            ),
        )

    def read(self) -> DataFrame:
        """Return the accepted and rejected line counts and total accepted units per upload."""
        accepted_df = self.accepted.read().select(
            UPLOAD, DAY_UNITS, F.lit(True).alias("accepted")
        )
        rejected_df = self.refused.read().select(UPLOAD, F.lit(False).alias("accepted"))
        return (
            union_batches([accepted_df, rejected_df])
            .groupBy(UPLOAD)
            .agg(
                F.count_if("accepted").alias("accepted_lines"),
                F.count_if(~F.col("accepted")).alias("refused_lines"),
                total(DAY_UNITS).alias("accepted_units"),
            )
        )
