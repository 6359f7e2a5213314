"""End-to-end job that builds a validated feature table from four CSV inputs."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import CleaningConfig, FeatureConfig, SalesBounds
from shelfcast.operators.aggregates import monthly_sales
from shelfcast.plans import cleaning
from shelfcast.plans.features import build_features_with_contract
from shelfcast.session import run_concurrently
from shelfcast.sources import tables
from shelfcast.sources.filesystem import Location, read_parquet, require_inputs
from shelfcast.sources.sinks import (
    create_staging_dir,
    publish,
    require_replaceable,
    write_parquet,
)
from shelfcast.sources.workspace import materialize, create_summary_table
from shelfcast.validation import sales_contract, split_by_contract
from shelfcast.validation.enforce import PASSED, IS_DUPLICATE, add_passed_flag

logger = logging.getLogger(__name__)

SALES_CHECK = "sales_contract"
FEATURES_CHECK = "features_contract"


class CsvInputs(NamedTuple):
    """Paths to the four CSV inputs, which have headers. Each is a file or a directory."""

    sales: str
    items: str
    categories: str
    shops: str


@dataclass(frozen=True)
class FeatureTableConfig:
    """Configuration for the feature table job.

    Attributes:
        bounds: Value bounds for sales validation. IDs are unbounded by default, as catalogs grow.
        multiline_sales: Whether the sales files contain line breaks inside quoted fields, in which
            case each file is read by a single task.
    """

    cleaning: CleaningConfig = CleaningConfig()
    bounds: SalesBounds = SalesBounds(item_id=None, shop_id=None)
    features: FeatureConfig = FeatureConfig()
    multiline_sales: bool = False


class ValidationResult(NamedTuple):
    """Result of one quality gate, evaluated on the rows that passed all earlier gates."""

    name: str
    rows_checked: int
    rows_failed: int


@dataclass(frozen=True)
class RunReport:
    """Ordered gate results and the feature table as read back (``None`` if it was not written)."""

    gates: list[ValidationResult]
    table: DataFrame | None

    @property
    def first_failure(self) -> ValidationResult | None:
        return next((gate for gate in self.gates if gate.rows_failed), None)

    def verdicts(self, spark: SparkSession) -> DataFrame:
        """Return one row per gate. ``stops_run`` marks the gate that blocked the table write."""
        blocking_gate = self.first_failure if self.table is None else None
        return create_summary_table(
            spark,
            [
                (gate_no, *gate, gate is blocking_gate)
                for gate_no, gate in enumerate(self.gates, 1)
            ],
            "gate_no int, gate string, rows_checked bigint, rows_failed bigint, stops_run boolean",
        )


def run_feature_table(
    spark: SparkSession,
    inputs: CsvInputs,
    output: str,
    config: FeatureTableConfig = FeatureTableConfig(),
    rejects_dir: str | None = None,
) -> RunReport:
    """Build the feature table and write it to ``output`` as Parquet.

    Rows that fail a gate are written to ``rejects_dir`` (default ``<output>_rejects``) and the job
    continues without them. With ``config.cleaning.strict``, every gate is still evaluated so that
    one run reports all failures, but any failing row leaves the existing output unchanged.

    Raises:
        FileNotFoundError: If an input is missing. Raised before any processing starts.
    """
    require_inputs(spark, *inputs)
    require_replaceable(spark, output)
    rejects_dir = rejects_dir or f"{str(output).rstrip('/')}_rejects"

    def write_rejects(df: DataFrame, gate_name: str) -> int:
        rejects_df = df.select(F.lit(gate_name).alias("gate"), "*")
        return write_parquet(rejects_df, f"{rejects_dir}/{gate_name}").count()

    def load_sales() -> DataFrame:
        raw = tables.SALES._replace(multiline=config.multiline_sales).read_csv(
            spark, inputs.sales
        )
        return cleaning.materialize_screened_rows(
            cleaning.screen_sales(raw, config.cleaning)
        )

    screened, dimensions = run_concurrently(
        spark, load_sales, lambda: _read_dimensions(spark, inputs)
    )
    daily, counts, _ = run_concurrently(
        spark,
        lambda: cleaning.clip_outliers(
            cleaning.filter_valid_sales(screened), config.cleaning
        ),
        lambda: cleaning.count_outcomes(screened),
        lambda: write_rejects(
            cleaning.filter_unreadable_rows(screened), cleaning.UNREADABLE
        ),
    )

    sales_split = split_by_contract(daily, sales_contract(config.bounds))
    monthly, failed_sales_count = run_concurrently(
        spark,
        lambda: materialize(monthly_sales(sales_split.passed), "monthly-sales"),
        lambda: write_rejects(sales_split.failed, SALES_CHECK),
    )
    staged = _stage_features(monthly, dimensions, config.features, output)
    passed_feature_count, failed_feature_count = run_concurrently(
        spark, staged.passed.count, lambda: write_rejects(staged.failed, FEATURES_CHECK)
    )

    gates = [
        *_build_ingest_results(counts),
        ValidationResult(SALES_CHECK, counts.kept, failed_sales_count),
        ValidationResult(
            FEATURES_CHECK,
            passed_feature_count + failed_feature_count,
            failed_feature_count,
        ),
    ]
    for gate in gates:
        logger.info("gate %s: %d rows checked, %d failed", *gate)
    if config.cleaning.strict and any(gate.rows_failed for gate in gates):
        return RunReport(gates, None)
    publish(staged.passed_folder, output)
    logger.info("wrote %d feature rows to %s", passed_feature_count, output)
    return RunReport(gates, read_parquet(spark, output, schema=staged.passed.schema))


class _StagedFeatures(NamedTuple):
    passed_folder: Location
    passed: DataFrame
    failed: DataFrame


def _stage_features(
    monthly: DataFrame,
    dimensions: tables.Dimensions,
    config: FeatureConfig,
    output: str,
) -> _StagedFeatures:
    """Compute features once and stage them next to the output, partitioned by validation result."""
    spark = monthly.sparkSession
    features_df, contract = build_features_with_contract(monthly, dimensions, config)
    flagged_df = add_passed_flag(features_df, contract)
    staging_dir = create_staging_dir(spark, output)
    flagged_df.write.mode("append").partitionBy(PASSED, IS_DUPLICATE).parquet(
        staging_dir.path
    )

    staged_df = read_parquet(spark, staging_dir.path, schema=flagged_df.schema)
    passed_df = staged_df.filter(PASSED).drop(PASSED, IS_DUPLICATE)
    passed_folder = staging_dir / f"{PASSED}=true" / f"{IS_DUPLICATE}=false"
    if not passed_folder.exists():
        passed_df.write.parquet(passed_folder.path)
    failed_df = split_by_contract(staged_df.filter(~F.col(PASSED)), contract).failed
    return _StagedFeatures(
        passed_folder, passed_df, failed_df.drop(PASSED, IS_DUPLICATE)
    )


def _read_dimensions(spark: SparkSession, inputs: CsvInputs) -> tables.Dimensions:
    """Materialize each dimension so it is parsed once and Spark knows its size for broadcasting."""

    def load_table(spec: tables.TableSpec, path: str) -> DataFrame:
        return materialize(spec.read_csv(spark, path), spec.name)

    sources = zip((tables.ITEMS, tables.CATEGORIES, tables.SHOPS), inputs[1:])
    return tables.Dimensions(
        *run_concurrently(spark, *(partial(load_table, *src) for src in sources))
    )


def _build_ingest_results(counts: cleaning.CleaningCounts) -> list[ValidationResult]:
    gates, remaining = [], counts.raw
    for column, failed_count in counts.unreadable.items():
        gates.append(ValidationResult(column, remaining, failed_count))
        remaining -= failed_count
    return gates
