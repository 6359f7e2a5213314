"""The retail chain's input tables and their declared schemas."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import LINE, PAIR_ID
from shelfcast.sources.csv_files import scan_csv
from shelfcast.sources.filesystem import Location, escape_glob, read_parquet


class TableSpec(NamedTuple):
    """Name, schema and CSV read options for an input table.

    Attributes:
        name: Table name. The table is stored as ``<name>.parquet``.
        schema: Table schema as a DDL string.
        csv_name: Fallback CSV file to read if the Parquet table does not exist.
        position_column: ID column to derive from row order if the CSV file lacks it.
        multiline: Whether CSV fields may contain line breaks.
        keep_others: Whether to keep CSV columns that are not in the schema.
    """

    name: str
    schema: str
    csv_name: str | None = None
    position_column: str | None = None
    multiline: bool = True
    keep_others: bool = False

    def read_csv(self, spark: SparkSession, path: str) -> DataFrame:
        return scan_csv(
            spark,
            path,
            self.schema,
            multiline=self.multiline,
            position_column=self.position_column,
            keep_others=self.keep_others,
        )


SALES = TableSpec(
    "sales_train",
    "line_no bigint, date string, date_block_num int, shop_id bigint, item_id bigint, "
    "item_price double, item_cnt_day double",
    "sales_train.csv",
    position_column=LINE,
    multiline=False,
)
ITEMS = TableSpec(
    "item_catalog",
    "item_id bigint, item_name string, item_category_id bigint",
    "items.csv",
)
CATEGORIES = TableSpec(
    "item_categories",
    "item_category_id bigint, item_category_name string",
    "item_categories.csv",
)
SHOPS = TableSpec("shops", "shop_id bigint, shop_name string", "shops.csv")
SCORING_PAIRS = TableSpec(
    "scoring_pairs",
    "pair_id bigint, shop_id bigint, item_id bigint",
    "test.csv",
    position_column=PAIR_ID,
    multiline=False,
    keep_others=True,
)
UPLOADS = TableSpec(
    "sales_uploads",
    "upload_line_no bigint, upload_id bigint, received_at timestamp_ntz, date string, "
    "date_block_num string, shop_id string, item_id string, item_price string, item_cnt_day string",
)
SALES_FILES = TableSpec(
    "sales_files", "file_id bigint, file_name string, content string"
)


class Dimensions(NamedTuple):
    """Dimension tables used to enrich sales. Each has one row per ID."""

    items: DataFrame
    categories: DataFrame
    shops: DataFrame


class Tables:
    """The input tables in a data directory, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    @cached_property
    def sales(self) -> DataFrame:
        """Raw daily sales, with row order given by ``line_no``. Negative counts are returns."""
        return self.read(SALES)

    @cached_property
    def items(self) -> DataFrame:
        return self.read(ITEMS)

    @cached_property
    def categories(self) -> DataFrame:
        return self.read(CATEGORIES)

    @cached_property
    def shops(self) -> DataFrame:
        return self.read(SHOPS)

    @property
    def dimensions(self) -> Dimensions:
        return Dimensions(self.items, self.categories, self.shops)

    @cached_property
    def scoring_pairs(self) -> DataFrame:
        """The shop-item pairs to forecast."""
        return self.read(SCORING_PAIRS)

    @cached_property
    def uploads(self) -> DataFrame:
        """Late-arriving sales as unvalidated strings. Redelivered rows are exact duplicates."""
        return self.read(UPLOADS)

    @cached_property
    def delivered_files(self) -> DataFrame:
        """Additional sales CSV files, with one file's full content per row."""
        return self.read(SALES_FILES)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table from Parquet, falling back to CSV if only the CSV file exists."""
        parquet_location = self._parquet(spec)
        if spec.csv_name and not parquet_location.exists():
            csv_location = Location(self.spark, self.folder) / spec.csv_name
            if csv_location.exists():
                return spec.read_csv(self.spark, csv_location.path)
        return read_parquet(self.spark, parquet_location.path, schema=spec.schema)

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a streaming file source."""
        parquet_location = self._parquet(spec)
        reader = self.spark.readStream.schema(spec.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if not parquet_location.is_file():
            return reader.parquet(escape_glob(parquet_location.path))
        # The streaming file source needs a directory or glob, so match a single file with a glob.
        return reader.parquet(f"{escape_glob(self.folder)}/{{{spec.name}.parquet}}")

    def _parquet(self, spec: TableSpec) -> Location:
        return Location(self.spark, f"{self.folder}/{spec.name}.parquet")
