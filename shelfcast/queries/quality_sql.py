"""DuckDB SQL for the data quality queries."""

from shelfcast.queries.cleaning_sql import (
    PARSED_SALES,
    LABEL_JOINS,
    REPAIRED_SALES,
    TYPED_SALES,
)

_SALES_COLUMNS = "date, date_block_num, shop_id, item_id, item_price, item_cnt_day"
_ENRICHED_COLUMNS = (
    f"{_SALES_COLUMNS}, item_name, item_category_id, item_category_name, shop_name"
)

ENRICHED_SALES = (
    f"SELECT line_no, {_ENRICHED_COLUMNS} FROM ({TYPED_SALES}) {LABEL_JOINS}"
)

NULL_COUNTS = f"WITH labelled AS MATERIALIZED ({ENRICHED_SALES}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count FROM labelled"
    for name in _ENRICHED_COLUMNS.split(", ")
)

ROWS_WITH_NULLS = f"SELECT * FROM ({ENRICHED_SALES}) WHERE " + " OR ".join(
    f"{name} IS NULL" for name in _ENRICHED_COLUMNS.split(", ")
)

DUPLICATE_ROWS = f"""
SELECT *, min(line_no) OVER (PARTITION BY {_SALES_COLUMNS}) AS first_line_no
FROM ({TYPED_SALES}) QUALIFY line_no > first_line_no
"""

DATA_QUALITY_REPORT = f"""
WITH repaired AS MATERIALIZED ({REPAIRED_SALES})
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM ({ROWS_WITH_NULLS})) AS rows_with_nulls,
       (SELECT count(*) FROM ({DUPLICATE_ROWS})) AS duplicate_rows,
       min(date) AS first_date, max(date) AS last_date, max(item_price) AS max_price,
       (SELECT count(*) FROM repaired) AS repaired_rows,
       (SELECT count(*) FROM repaired WHERE "returns" > 0) AS return_rows,
       (SELECT max("returns") FROM repaired) AS max_returns
FROM ({TYPED_SALES})
"""

REPEATED_SALE_KEYS = f"""
SELECT date, shop_id, item_id, count(*) AS row_count, min(line_no) AS first_line_no,
       count(DISTINCT (date_block_num, item_price, item_cnt_day)) > 1 AS conflicting
FROM ({TYPED_SALES})
WHERE date IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

UNKNOWN_IDS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, {key} AS unknown_id,
           count(*) AS row_count
    FROM {table} ANTI JOIN {dim_table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}
    """
    for table, key, dim_table in (
        ("sales_train", "shop_id", "shops"),
        ("sales_train", "item_id", "item_catalog"),
        ("scoring_pairs", "shop_id", "shops"),
        ("scoring_pairs", "item_id", "item_catalog"),
        ("item_catalog", "item_category_id", "item_categories"),
    )
)

ROWS_AT_MAX = f"""
SELECT 'price' AS kind, line_no, shop_id, item_id, item_price, item_cnt_day
FROM ({PARSED_SALES}) QUALIFY item_price = max(item_price) OVER ()
UNION ALL
SELECT 'return', line_no, shop_id, item_id, item_price, item_cnt_day
FROM ({PARSED_SALES}) WHERE item_price > 0 AND item_cnt_day < 0
QUALIFY item_cnt_day = min(item_cnt_day) OVER ()
"""

BOX_STATS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS value_count,
           min(q[1]) AS q1, min(q[2]) AS q2, min(q[3]) AS q3,
           min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
           count(*) FILTER (NOT inside) AS outlier_count
    FROM (
        SELECT *, x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
        FROM (SELECT {name} AS x, quantile_cont({name}, [0.25, 0.5, 0.75]) OVER () AS q
              FROM ({PARSED_SALES}))
    )
    """ for name in ("item_price", "item_cnt_day"))

_NARROWEST_INTEGERS = [f"""
    SELECT '{name}' AS column_name,
           CAST(min({name}) AS DOUBLE) AS min_value, CAST(max({name}) AS DOUBLE) AS max_value,
           CASE count({name}) WHEN count(TRY_CAST({name} AS TINYINT)) THEN 'tinyint'
                              WHEN count(TRY_CAST({name} AS SMALLINT)) THEN 'smallint'
                              WHEN count(TRY_CAST({name} AS INTEGER)) THEN 'int'
                              ELSE 'bigint' END AS narrow_type
    FROM sales_train
    """ for name in ("line_no", "date_block_num", "shop_id", "item_id")]

_NARROWEST_FLOATS = [f"""
    SELECT '{name}', min({name}), max({name}),
           CASE WHEN bool_or(isfinite({name})
                             AND coalesce(abs(TRY_CAST({name} AS FLOAT) - {name}) > 5e-4, true))
                THEN 'double' ELSE 'float' END
    FROM ({PARSED_SALES})
    """ for name in ("item_price", "item_cnt_day")]

NARROWEST_TYPES = " UNION ALL ".join(_NARROWEST_INTEGERS + _NARROWEST_FLOATS)

SALES_IN_DATE_ORDER = f"""
SELECT row_number() OVER (ORDER BY date NULLS LAST, line_no) - 1 AS place, * FROM ({PARSED_SALES})
"""

SALES_DATE_PARTS = f"""
SELECT line_no, date, CAST(year(date) AS INTEGER) AS sale_year,
       CAST(month(date) AS INTEGER) AS sale_month,
       CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(week(date) AS INTEGER) AS iso_week, CAST(isodow(date) AS INTEGER) AS iso_weekday,
       isodow(date) >= 6 AS is_weekend
FROM ({PARSED_SALES})
"""

SALES_WITH_MONTH_TOTAL = f"""
SELECT line_no, date_block_num, shop_id, item_id, item_cnt_day,
       CASE WHEN date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
            THEN sum(coalesce(item_cnt_day, 0)) OVER (PARTITION BY date_block_num, shop_id, item_id)
       END AS item_cnt_month
FROM ({PARSED_SALES})
"""

SALES_ROW_CHECK_FAILURES = f"""
WITH dated AS MATERIALIZED ({PARSED_SALES})
SELECT line_no, 'unique' AS rule, date, date_block_num, shop_id, item_id FROM dated
QUALIFY row_number() OVER (PARTITION BY date, shop_id, item_id ORDER BY line_no) > 1
UNION ALL
SELECT line_no, 'block_matches_date', date, date_block_num, shop_id, item_id FROM dated
WHERE date_block_num <> 12 * (year(date) - 2013) + month(date) - 1
"""
