"""Training features on the dense grid, and the matching scoring features for a forecast month."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    CALENDAR_COLUMNS,
    GRID_KEY,
    ITEM,
    ITEM_AVERAGE,
    LABELS,
    LOG_LAG,
    MAX_PRICE,
    MIN_PRICE,
    MONTH_UNITS,
    SHOP_ITEM_KEY,
    PAIR_AVERAGE,
    PRICE,
    PRICE_RANGE_COLUMNS,
    PRICE_RANGE,
    PRICE_INCREASE,
    SHOP,
    SHOP_ATTRIBUTES,
    SHOP_NAME,
    lag_name,
    median_name,
)
from shelfcast.config import FORECAST_BLOCK, CleaningConfig, FeatureConfig
from shelfcast.functions.calendar import SEASONS_RUSSIAN
from shelfcast.functions.numeric import AMOUNT_TOLERANCE
from shelfcast.operators import attributes, scoring
from shelfcast.operators.aggregates import distinct_values, monthly_sales
from shelfcast.operators.cleaning import remap_ids
from shelfcast.operators.dense_grid import (
    IDLE_SHOPS,
    RUNNING_PRICE_COLUMNS,
    DenseGrid,
    expand_runs,
)
from shelfcast.operators.joins import label_items, lookup_aggregate, lookup_columns
from shelfcast.operators.narrowing import downcast_fixed
from shelfcast.operators.profiling import value_counts
from shelfcast.operators.shaping import repartition_for_compute
from shelfcast.operators.windows import price_range_columns
from shelfcast.sources.filesystem import Location
from shelfcast.sources.fingerprints import input_fingerprint
from shelfcast.sources.sinks import checkpoint_table, read_saved_table, write_parquet
from shelfcast.sources.tables import Dimensions
from shelfcast.sources.workspace import materialize

HISTORY = "history"
TRAINING_TABLE = "dense_features"

_RUN_CONSTANT_COLUMNS = (
    PRICE,
    *PRICE_RANGE_COLUMNS,
    *RUNNING_PRICE_COLUMNS,
    ITEM_AVERAGE,
)


def get_history_column_names(config: FeatureConfig = FeatureConfig()) -> list[str]:
    """Return the names of the historical feature columns, in order."""
    trailing = [*map(lag_name, config.lags), *map(median_name, config.windows)]
    return [*trailing, ITEM_AVERAGE, PAIR_AVERAGE, LOG_LAG]


def build_dense_grid(daily: DataFrame) -> DenseGrid:
    """Build the dense grid from daily sales. Every input row must have a price."""
    return DenseGrid.over(monthly_sales(daily))


def build_dense_history(
    grid: DenseGrid, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Compute all numeric features for every cell, in double precision."""
    features = grid.features(sorted({1, *config.lags}), config.windows)
    return attributes.add_log1p(features, lag_name(1))


@dataclass(frozen=True)
class DenseHistory:
    """The saved :func:`dense_history`, partitioned by block. Training and scoring start here.

    It is stored as ``DenseGrid.feature_runs``, in which an idle cell is no more than its shop id.
    """

    runs: DataFrame
    blocks: Sequence[int]

    @property
    def own_columns(self) -> list[str]:
        """The pair-level feature columns, which are 0 in an idle cell."""
        return self.runs.drop(*GRID_KEY, IDLE_SHOPS, *_RUN_CONSTANT_COLUMNS).columns

    @property
    def cells(self) -> DataFrame:
        """The history expanded to one row per block, shop and item."""
        return expand_runs(self.runs, self.own_columns)

    @classmethod
    def save(
        cls,
        daily: DataFrame,
        output_dir: str,
        config: FeatureConfig = FeatureConfig(),
        only_for_period: int | None = None,
    ) -> DenseHistory:
        """Build and checkpoint the ``history`` table from repaired daily sales.

        An existing checkpoint is reused only if the config, query and input files are unchanged.
        With ``only_for_period``, only that block and the blocks needed to score it are generated.
        """

        def build_runs() -> DataFrame:
            grid = build_dense_grid(daily)
            runs = grid.feature_runs(sorted({1, *config.lags}), config.windows).drop(
                PRICE_RANGE
            )
            if only_for_period is None:
                return runs
            prior_sales = grid.monthly.filter(F.col(BLOCK) < only_for_period)
            blocks = scoring.get_lookback_blocks(
                only_for_period, (0, *config.lags), config.windows
            )
            return runs.filter(
                F.col(BLOCK).isin(*blocks, *prior_sales.agg(F.max(BLOCK)).first())
            )

        fingerprint = f"{config} {only_for_period} {input_fingerprint(daily)}"
        checkpoint_table(
            daily.sparkSession,
            f"{output_dir}/{HISTORY}",
            build_runs,
            fingerprint,
            [BLOCK],
        )
        return cls.read(daily.sparkSession, output_dir)

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> DenseHistory:
        """Read a saved history. Raises ``FileNotFoundError`` if it is missing or incomplete."""
        path = f"{input_dir}/{HISTORY}"
        prefix = f"{BLOCK}="
        runs = attributes.add_log1p(read_saved_table(spark, path), lag_name(1))
        runs = runs.withColumns(price_range_columns(F.col(MIN_PRICE), F.col(MAX_PRICE)))
        if IDLE_SHOPS not in runs.columns:
            # For a history saved with one row per cell, treat each row as a single-cell run.
            runs = runs.withColumn(IDLE_SHOPS, F.array_repeat(SHOP, 0))
        partitions = [
            name for name in Location(spark, path).names() if name.startswith(prefix)
        ]
        return cls(runs, [int(name.removeprefix(prefix)) for name in partitions])

    def item_state(self, period: int) -> DataFrame:
        """Compute ``latest_item_state``, reading only the last block before ``period``."""
        last_block = max(
            (block for block in self.blocks if block < period), default=None
        )
        price_range = price_range_columns(
            F.min(RUNNING_PRICE_COLUMNS[0]), F.max(RUNNING_PRICE_COLUMNS[1])
        )
        return (
            self.cells.filter(F.col(BLOCK) == F.lit(last_block))
            .groupBy(ITEM)
            .agg(
                *(F.max_by(name, SHOP).alias(name) for name in (PRICE, PRICE_INCREASE)),
                *(value.alias(name) for name, value in price_range.items()),
            )
        )

    def look_up(
        self, pairs: DataFrame, period: int, config: FeatureConfig
    ) -> DataFrame:
        """Add the numeric features for block ``period``, reading only the required blocks."""
        lags = sorted({1, *config.lags})
        lag_1_units = F.col(lag_name(1))
        nonzero_sales = self.runs.filter(F.col(MONTH_UNITS) != 0)
        with_history = scoring.history_at_period(
            pairs, nonzero_sales, period, lags, config.windows, self.blocks
        )
        derived_columns = {
            BLOCK: F.lit(period),
            ITEM_AVERAGE: lag_1_units,
            PAIR_AVERAGE: lag_1_units,
            PRICE_INCREASE: F.coalesce(PRICE_INCREASE, F.lit(0)),
        }
        with_prices = lookup_aggregate(with_history, self.item_state(period), [ITEM])
        return attributes.add_log1p(
            with_prices.withColumns(derived_columns), lag_name(1)
        )


def build_dense_features(
    daily: DataFrame, dimensions: Dimensions, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Build the training table from repaired daily sales, with dimensions joined and downcast."""
    cells = _add_item_labels(
        build_dense_history(build_dense_grid(daily), config), dimensions
    )
    return _finalize_features(cells, dimensions, config)


def run_dense_features(
    daily: DataFrame,
    dimensions: Dimensions,
    output_dir: str,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Write and return the ``dense_features`` training table for repaired daily sales.

    The :class:`DenseHistory` is checkpointed first so that an interrupted job can resume from it.
    The catalog is joined before the runs are expanded, and the output files are split by item.
    Partitioning by block instead would require sorting every enriched cell.
    """
    history = DenseHistory.save(daily, output_dir, config)
    runs = repartition_for_compute(history.runs, ITEM, sorted_rows=history.runs.count())
    cells = expand_runs(_add_item_labels(runs, dimensions), history.own_columns)
    return write_parquet(
        _finalize_features(cells, dimensions, config), f"{output_dir}/{TRAINING_TABLE}"
    )


def build_scoring_features(
    pairs: DataFrame,
    history: DenseHistory,
    dimensions: Dimensions,
    period: int = FORECAST_BLOCK,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Build the features of block ``period`` for every row of ``pairs``.

    Input columns are preserved; any that collide with a feature are renamed to ``given_<name>``.
    Shop ids are not remapped. Both "avg" columns copy lag 1, unlike in training. Items without
    history get null prices.
    """
    feature_names = [
        BLOCK,
        *LABELS,
        *CALENDAR_COLUMNS,
        *get_history_column_names(config),
        *SHOP_ATTRIBUTES,
    ]
    feature_names += [PRICE, *PRICE_RANGE_COLUMNS, PRICE_INCREASE]
    requests = pairs.select(F.struct("*").alias("_given"), *SHOP_ITEM_KEY)
    with_items = _add_item_labels(history.look_up(requests, period, config), dimensions)
    features = _add_shop_and_month_labels(with_items, dimensions)
    downcast_df = downcast_fixed(
        features.select(*requests.columns, *feature_names), asdict(config.id_types)
    )

    def restore_input_column(name: str) -> Column:
        value = F.col(name) if name in SHOP_ITEM_KEY else F.col("_given")[name]
        return value.alias(f"given_{name}" if name.lower() in feature_names else name)

    return downcast_df.select(*map(restore_input_column, pairs.columns), *feature_names)


def training_scoring_skew(
    history: DenseHistory, period: int, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Build scoring features for a historical block and report each one's skew from training."""
    feature_names = [
        *get_history_column_names(config),
        PRICE,
        PRICE_INCREASE,
        *PRICE_RANGE_COLUMNS,
    ]
    training_df = history.cells.filter(F.col(BLOCK) == period)
    joined = history.look_up(
        training_df.select(*SHOP_ITEM_KEY, F.struct(*feature_names).alias("trained")),
        period,
        config,
    )

    def compare_feature(name: str) -> Column:
        training_value = F.col("trained")[name]
        abs_diff = F.abs(training_value - F.col(name)).cast("double")
        gap = F.when(abs_diff >= AMOUNT_TOLERANCE, abs_diff)
        is_mismatch = gap.isNotNull() | (training_value.isNull() != F.isnull(name))
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("rows_compared"),
            F.count_if(is_mismatch).alias("rows_differing"),
            F.avg(gap).alias("mean_gap"),
            F.max(gap).alias("max_gap"),
        )

    return joined.agg(
        F.array(*map(compare_feature, feature_names)).alias("features")
    ).select(F.inline("features"))


def pair_coverage(
    pairs: DataFrame, sales: DataFrame, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Merge duplicate shop ids and flag whether each shop, item and pair appears in the sales."""
    remapped_sales = remap_ids(sales, mapping=config.twin_shops)
    coverage = remap_ids(pairs, mapping=config.twin_shops)
    for flag, keys in (
        ("shop_seen", [SHOP]),
        ("item_seen", [ITEM]),
        ("pair_seen", SHOP_ITEM_KEY),
    ):
        seen_keys = distinct_values(remapped_sales, keys).withColumn(flag, F.lit(True))
        coverage = lookup_aggregate(coverage, seen_keys, keys).fillna({flag: False})
    return coverage


def undefined_log_counts(daily: DataFrame) -> DataFrame:
    """Count the lag 1 values on the dense grid for which ``log1p`` is undefined (-1 or less).

    These values all come from monthly sales before the last block, so the grid is not built.
    """
    monthly = materialize(
        monthly_sales(daily).select(BLOCK, MONTH_UNITS), "monthly-units"
    )
    prior_sales = monthly.filter(F.col(BLOCK) < monthly.agg(F.max(BLOCK)).scalar())
    lag_values = prior_sales.select(F.col(MONTH_UNITS).alias("lag_value"))
    return value_counts(lag_values, "lag_value", where=F.col("lag_value") <= -1)


def _add_item_labels(df: DataFrame, dimensions: Dimensions) -> DataFrame:
    return label_items(df, dimensions.items, dimensions.categories)


def _add_shop_and_month_labels(df: DataFrame, dimensions: Dimensions) -> DataFrame:
    shops = attributes.add_shop_attributes(dimensions.shops, default=None)
    return (
        lookup_columns(df, shops, SHOP, [SHOP_NAME, *SHOP_ATTRIBUTES])
        .transform(attributes.add_season, SEASONS_RUSSIAN)
        .transform(attributes.add_cyclical_month, offset=0)
    )


def _finalize_features(
    cells: DataFrame, dimensions: Dimensions, config: FeatureConfig
) -> DataFrame:
    columns = [
        *GRID_KEY,
        PRICE,
        *LABELS,
        MONTH_UNITS,
        *CALENDAR_COLUMNS,
        *get_history_column_names(config),
    ]
    columns += [*SHOP_ATTRIBUTES, PRICE_INCREASE, *PRICE_RANGE_COLUMNS]
    enriched = _add_shop_and_month_labels(cells, dimensions).select(*columns)
    return downcast_fixed(enriched, asdict(config.id_types))
