"""Read CSV files with a header, matching columns by name and casting to the declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.functions.parsing import INTEGER_TYPES
from shelfcast.functions.text import column_named
from shelfcast.operators.ordering import with_row_position_by_run
from shelfcast.sources.filesystem import require_inputs

# Spark reads both an empty field and "" as null unless a custom nullValue is set. This sentinel
# uses Unicode noncharacters, which should never appear in input data.
_NULL_SENTINEL = "\ufdd0\ufdd1"


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    multiline: bool = True,
    position_column: str | None = None,
    keep_others: bool = False,
) -> DataFrame:
    """Read a CSV file with a header, or a directory of files that share the same header.

    Args:
        schema: The columns to read, in any order, and their types. Values that fail to cast become
            null. If omitted, all columns are read and their types inferred.
        multiline: Allow line breaks inside quoted fields. This makes files non-splittable, so
            disable it for large files without multiline records.
        position_column: Name of a row index column to add if the files do not contain it. Rows are
            numbered across files in file name order.
        keep_others: Also keep columns that are not in the schema, as strings. If one is named
            ``ID`` (case-insensitive), its values are used instead of a generated row index.

    Raises:
        FileNotFoundError: If the path does not exist.
        ValueError: If a schema column is missing from the header.
    """
    require_inputs(spark, path)
    raw_df = spark.read.csv(
        str(path),
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multiline,
        inferSchema=schema is None,
        nullValue=None if schema is None else _NULL_SENTINEL,
    )
    header = raw_df.columns
    if schema is None:
        output_cols = list(dict.fromkeys(filter(None, [position_column, *header])))
        exprs = [F.col("*")]
    else:
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        output_cols = list(
            dict.fromkeys(filter(None, [position_column, *struct.names]))
        )
        missing_cols = [
            name for name in output_cols if name not in (*header, position_column)
        ]
        if missing_cols:
            raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
        exprs = [
            _cast_field(field).alias(field.name)
            for field in struct
            if field.name in header
        ]
        extra_cols = [
            name for name in header if keep_others and name not in output_cols
        ]
        output_cols += extra_cols
        exprs += map(column_named, extra_cols)
        id_cols = [name for name in extra_cols if name.lower() == "id"]
        if id_cols and position_column not in (None, *header):
            position = _cast_field(StructField(id_cols[0], LongType()))
            return raw_df.select(position.alias(position_column), *exprs)

    if position_column is None or position_column in header:
        return raw_df.select(*exprs)
    with_metadata_df = raw_df.select(
        *exprs,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split_start"),
    )
    indexed_df = with_row_position_by_run(
        with_metadata_df, ["_file", "_split_start"], position_column
    )
    return indexed_df.select(*map(column_named, output_cols))


def _cast_field(field: StructField) -> Column:
    column = F.col(field.name)
    target_type = field.dataType.simpleString()
    if target_type in INTEGER_TYPES:
        # Tools that store IDs as floats export them as "12.0".
        integer_part = F.regexp_replace(column, r"(?<=\d)\.0*\s*\z", "")
        column = F.when(column.contains("."), integer_part).otherwise(column)
    return column.try_cast(target_type)
