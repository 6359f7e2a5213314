"""DuckDB SQL for the queries on uploads and delivered files."""

from collections.abc import Mapping

from shelfcast.columns import SALES_FIELDS
from shelfcast.queries.cleaning_sql import PARSED_DATE

_FIELDS_SQL = ", ".join(SALES_FIELDS)
_REQUIRED = ("date", "date_block_num", "shop_id", "item_id")
_NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

_LEGACY_BOUNDS = {"item_price": 400000, "item_cnt_day": 3000}
_BOUNDS = {**_LEGACY_BOUNDS, "item_id": 23000, "shop_id": 70, "date_block_num": 34}


def _coerce_field_sql(name: str) -> str:
    if name == "date":
        return PARSED_DATE
    is_number = f"regexp_full_match({name}, {_NUMBER_PATTERN})"
    if name in _REQUIRED:
        decimal_expr = f"TRY_CAST({name} AS DECIMAL(38, 18))"
        return f"CASE WHEN {is_number} AND {decimal_expr} % 1 = 0 THEN TRY_CAST({decimal_expr} AS BIGINT) END"
    double_expr = f"TRY_CAST({name} AS DOUBLE)"
    return f"CASE WHEN {is_number} AND isfinite({double_expr}) THEN {double_expr} END"


def _coerce_lines_sql(lines_sql: str) -> str:
    """Build SQL that casts the six sales fields and adds ``<name>_text`` and ``<name>_present``."""
    text_exprs = ", ".join(f"{name} AS {name}_text" for name in SALES_FIELDS)
    trim_exprs = ", ".join(
        f"""CASE WHEN trim({name}, ' ') NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null')
                 THEN trim({name}, ' ') END AS {name}"""
        for name in SALES_FIELDS
    )
    not_null_exprs = ", ".join(
        f"{name} IS NOT NULL AS {name}_present" for name in SALES_FIELDS
    )
    cast_exprs = ", ".join(
        f"{_coerce_field_sql(name)} AS {name}" for name in SALES_FIELDS
    )
    return f"""
    SELECT * REPLACE ({cast_exprs}), {not_null_exprs}
    FROM (SELECT * REPLACE ({trim_exprs}), {text_exprs} FROM ({lines_sql}))
    """


TYPED_UPLOADS = _coerce_lines_sql("SELECT DISTINCT * FROM sales_uploads")
_TYPED_CTE = f"WITH typed AS MATERIALIZED ({TYPED_UPLOADS})"


def _contract_failures_sql(upper_bounds: Mapping[str, int]) -> str:
    def failed_rule_sql(name: str) -> str:
        cases = f"WHEN {name}_present AND {name} IS NULL THEN 'type' "
        if name in _REQUIRED:
            cases += f"WHEN {name} IS NULL THEN 'not_null' "
        if name != "date":
            cases += f"WHEN {name} < 0 OR {name} > {upper_bounds.get(name, 'NULL')} THEN 'range' "
        return f"CASE {cases} END"

    checks_sql = " UNION ALL ".join(
        f"""SELECT upload_line_no, upload_id, '{name}' AS column_name, {failed_rule_sql(name)} AS rule,
                   {name}_text AS failure_case FROM typed"""
        for name in SALES_FIELDS
    )
    return f"{_TYPED_CTE} SELECT * FROM ({checks_sql}) WHERE rule IS NOT NULL"


LEGACY_CONTRACT_FAILURES = _contract_failures_sql(_LEGACY_BOUNDS)

SALES_CONTRACT_FAILURES = (
    f"SELECT * EXCLUDE (upload_id) FROM ({_contract_failures_sql(_BOUNDS)})"
)

_FAILED_COLUMN_NAMES = ", ".join(
    f"CASE WHEN {name}_present AND {name} IS NULL THEN '{name}' END"
    for name in SALES_FIELDS
)

UPLOAD_COERCION = f"""
SELECT upload_line_no, upload_id, {_FIELDS_SQL},
       [name FOR name IN [{_FAILED_COLUMN_NAMES}] IF name IS NOT NULL] AS failed_columns
FROM ({TYPED_UPLOADS})
"""

SALES_CONTRACT_LEGACY_VERDICTS = _TYPED_CTE + " UNION ALL ".join(
    f"""
    SELECT '{name} must be {condition}' AS rule, count({name}) AS values_checked,
           count(*) FILTER (NOT {name} {condition}) AS values_failed, values_failed = 0 AS passed
    FROM typed
    """
    for name, condition in (
        ("item_id", ">= 0"),
        ("shop_id", ">= 0"),
        ("date_block_num", ">= 0"),
        ("item_price", ">= 0"),
        ("item_price", "<= 400000"),
        ("item_cnt_day", ">= 0"),
        ("item_cnt_day", "<= 3000"),
    )
)

VALIDATE_UPLOADS_IN_ORDER = f"""
WITH broken AS (
    SELECT upload_id, schema_index, count(*) AS failure_count,
           count(DISTINCT upload_line_no) AS failed_lines
    FROM (SELECT 0 AS schema_index, * FROM ({LEGACY_CONTRACT_FAILURES})
          UNION ALL SELECT 1, * FROM ({_contract_failures_sql(_BOUNDS)}))
    GROUP BY upload_id, schema_index
    QUALIFY schema_index = min(schema_index) OVER (PARTITION BY upload_id)
)
SELECT upload_id, line_count, schema_index, coalesce(failure_count, 0) AS failure_count,
       coalesce(failed_lines, 0) AS failed_lines, schema_index IS NULL AS accepted
FROM (SELECT upload_id, count(DISTINCT upload_line_no) AS line_count FROM sales_uploads GROUP BY 1)
LEFT JOIN broken USING (upload_id)
"""

# A comma is a field delimiter only when preceded by an even number of quotes.
_RECORDS = """
SELECT file_id, file_line, text,
       (length(text) - length(replace(text, '"', ''))) % 2 = 0 AS closed,
       CASE WHEN text = '' THEN [] ELSE
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || text, ',((?:"[^"]*"|[^,"])*)', 1)]
       END AS fields
FROM (
    SELECT file_id, generate_subscripts(lines, 1) AS file_line, unnest(lines) AS text
    FROM (
        SELECT file_id,
               regexp_split_to_array(regexp_replace(coalesce(content, ''), '^' || chr(65279), ''),
                                     chr(13) || '?' || chr(10)) AS lines
        FROM sales_files
    )
)
"""

SALES_FILES_STRUCTURE_CHECK = f"""
SELECT *, len(missing_columns) + len(extra_columns) = 0 AS passed
FROM (
    SELECT file_id,
           [name FOR name IN {list(SALES_FIELDS)} IF NOT list_contains(fields, name)]
               AS missing_columns,
           [fields[i] FOR i IN range(1, len(fields) + 1)
            IF fields[i] NOT IN {SALES_FIELDS} OR list_position(fields, fields[i]) < i]
               AS extra_columns
    FROM ({_RECORDS}) WHERE file_line = 1
)
"""

_HEADER_MAPPED_FIELDS = ", ".join(
    f"line.fields[list_position(header.fields, '{name}')] AS {name}"
    for name in SALES_FIELDS
)
_HEADER_HAS_EACH_FIELD_ONCE = " AND ".join(
    f"len([name FOR name IN header.fields IF name = '{name}']) = 1"
    for name in SALES_FIELDS
)
_HEADER_MAPPED_LINES = f"""
WITH records AS MATERIALIZED ({_RECORDS})
SELECT file_id, line.file_line, {_HEADER_MAPPED_FIELDS}
FROM records AS line JOIN records AS header USING (file_id)
WHERE header.file_line = 1 AND {_HEADER_HAS_EACH_FIELD_ONCE}
  AND line.file_line > 1 AND line.closed AND len(line.fields) = len(header.fields)
"""

SALES_FILES_INGEST = f"SELECT file_id, file_line, {_FIELDS_SQL} FROM ({_coerce_lines_sql(_HEADER_MAPPED_LINES)})"
