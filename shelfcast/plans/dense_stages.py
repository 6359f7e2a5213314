"""The dense feature pipeline as three persisted stages, each reading the previous stage's output.

``repaired`` holds the repaired daily sales. ``dense`` holds their ``history`` and the training
table ``dense_features``. ``scoring`` holds the features of the pairs to predict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, DAY_UNITS, MONTH_UNITS, lag_name
from shelfcast.config import FORECAST_BLOCK, CleaningConfig, FeatureConfig
from shelfcast.functions.numeric import total
from shelfcast.operators.joins import union_batches
from shelfcast.plans.cleaning import clean_sales_keep_returns
from shelfcast.plans.dense_features import (
    TRAINING_TABLE,
    DenseHistory,
    build_scoring_features,
    run_dense_features,
)
from shelfcast.sources.sinks import read_saved_table, write_parquet
from shelfcast.sources.tables import Tables

STAGES = REPAIRED, DENSE, SCORING = ("repaired", "dense", "scoring")


@dataclass(frozen=True)
class DenseStages:
    """Pipeline stages that write to ``folder``. They can run together or in separate sessions.

    Each stage reads its upstream table from ``input_dir``, which defaults to ``folder``, and raises
    ``FileNotFoundError`` if that table is missing or incomplete.
    """

    tables: Tables
    folder: str
    config: FeatureConfig = FeatureConfig()
    cleaning: CleaningConfig = CleaningConfig()

    def repair(self) -> None:
        """Write the repaired daily sales. This is the only stage that reads the raw sales."""
        sales = clean_sales_keep_returns(
            self.tables.sales, self.tables.dimensions, self.cleaning
        )
        write_parquet(sales, f"{self.folder}/{REPAIRED}")

    def build_dense(self, input_dir: str | None = None) -> None:
        repaired = read_saved_table(
            self.tables.spark, f"{input_dir or self.folder}/{REPAIRED}"
        )
        run_dense_features(
            repaired, self.tables.dimensions, f"{self.folder}/{DENSE}", self.config
        )

    def build_scoring(
        self,
        pairs: DataFrame,
        period: int = FORECAST_BLOCK,
        input_dir: str | None = None,
    ) -> None:
        history = DenseHistory.read(
            self.tables.spark, f"{input_dir or self.folder}/{DENSE}"
        )
        features = build_scoring_features(
            pairs, history, self.tables.dimensions, period, self.config
        )
        write_parquet(features, f"{self.folder}/{SCORING}")

    def run(self, pairs: DataFrame, period: int = FORECAST_BLOCK) -> None:
        self.repair()
        self.build_dense()
        self.build_scoring(pairs, period)

    def totals(self) -> DataFrame:
        """Return row counts, units and lag 1 units by stage and block, for reconciliation."""
        lag_1_units = total(lag_name(1)).alias("lag_1_units")
        stage_measures = {
            REPAIRED: (REPAIRED, [total(DAY_UNITS).alias("units")]),
            DENSE: (
                f"{DENSE}/{TRAINING_TABLE}",
                [total(MONTH_UNITS).alias("units"), lag_1_units],
            ),
            SCORING: (SCORING, [lag_1_units]),
        }
        return union_batches(
            read_saved_table(self.tables.spark, f"{self.folder}/{path}")
            .groupBy(F.lit(stage).alias("stage"), BLOCK)
            .agg(F.count("*").alias("row_count"), *sums)
            for stage, (path, sums) in stage_measures.items()
        )
