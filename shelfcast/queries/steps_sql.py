"""DuckDB SQL for the individual pipeline steps."""

from shelfcast.queries.cleaning_sql import (
    PARSED_SALES,
    LABEL_JOINS,
    MERGED_SHOP_ID,
    PARSED_DATE,
    REPAIRED_SALES,
    TYPED_SALES,
    aggregate_monthly_sql,
)
from shelfcast.queries.deliveries_sql import UPLOAD_COERCION
from shelfcast.queries.dense_sql import PARTIAL_MEDIANS, history_lookup_sql
from shelfcast.queries.exploration_sql import ITEM_MONTH_PRICE_VOLUME
from shelfcast.queries.features_sql import (
    BUILD_FEATURES,
    MONTH_OF_YEAR,
    NON_NEGATIVE_FEATURES,
    PAIR_WINDOW,
    calendar_columns_sql,
    full_window_medians_sql,
    normalize_text_sql,
    shop_name_token_sql,
    snap_to_zero_sql,
)
from shelfcast.queries.quality_sql import SALES_DATE_PARTS

_ID_COLUMNS = ("date_block_num", "shop_id", "item_id")
_MEASURE_COLUMNS = ("item_price", "item_cnt_day")
_IDS_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in _ID_COLUMNS)
_MONTHLY_SALES = aggregate_monthly_sql(
    f"SELECT * FROM ({PARSED_SALES}) WHERE {_IDS_NOT_NULL}"
)
_ITEM_WINDOW_SPEC = "PARTITION BY item_id ORDER BY date_block_num, shop_id"

WRITE_PARQUET = TYPED_SALES

CHECKPOINT_TABLE = aggregate_monthly_sql(REPAIRED_SALES)

REMAP_IDS = f"SELECT * REPLACE ({MERGED_SHOP_ID} AS shop_id) FROM scoring_pairs"

PARSE_DATES = f"""
SELECT line_no,
       CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]')
            THEN TRY_CAST(date AS DATE) ELSE {PARSED_DATE} END AS date
FROM sales_train
"""

COERCE_NUMERIC = (
    f"SELECT upload_line_no, date_block_num, shop_id, item_id FROM ({UPLOAD_COERCION})"
)

DEDUP_BY_KEY = f"""
SELECT * FROM ({TYPED_SALES})
QUALIFY line_no = min(line_no) OVER (PARTITION BY date, shop_id, item_id)
"""

MERGE_DUPLICATE_SALES = f"""
SELECT min(line_no) AS line_no, date, date_block_num, shop_id, item_id, item_price,
       sum(sale.item_cnt_day) AS item_cnt_day
FROM ({TYPED_SALES}) AS sale
GROUP BY date, date_block_num, shop_id, item_id, item_price, sale.item_cnt_day
"""

FILTER_NON_NEGATIVE = """
SELECT * FROM sales_train
WHERE item_price >= 0 AND item_cnt_day >= 0 AND NOT isnan(item_price) AND NOT isnan(item_cnt_day)
"""

FILTER_POSITIVE = f"SELECT * FROM ({TYPED_SALES}) WHERE item_price > 0"

FILTER_YEAR_RANGE = (
    f"SELECT * FROM ({TYPED_SALES}) WHERE year(date) BETWEEN 2013 AND 2015"
)

_FILLED_MEASURES = ", ".join(
    f"if(NOT isnan({name}), {name}, 0) AS {name}" for name in _MEASURE_COLUMNS
)

FILL_NULLS = f"SELECT * REPLACE ({_FILLED_MEASURES}) FROM sales_train"


def _quantile_sql(column: str, probability: float) -> str:
    return f"(SELECT quantile_cont({column}, {probability}) FROM ({PARSED_SALES}))"


_CLIPPED_MEASURES = ", ".join(f"""CASE WHEN NOT isnan({name})
             THEN least(greatest({name}, {_quantile_sql(name, 0.01)}), {_quantile_sql(name, 0.99)})
        END AS {name}""" for name in _MEASURE_COLUMNS)

WINSORIZE = f"SELECT * REPLACE ({_CLIPPED_MEASURES}) FROM sales_train"

CAP_VALUES = f"""
SELECT * REPLACE (if(item_price > 50000, 50000, item_price) AS item_price) FROM ({TYPED_SALES})
"""

DERIVE_RETURNS = f"""
SELECT *, if(item_cnt_day < 0, -item_cnt_day, 0) AS "returns" FROM ({TYPED_SALES})
"""

DROP_COLUMNS = f"SELECT * EXCLUDE (date, item_cnt_day) FROM ({TYPED_SALES})"

DOWNCAST_FIXED = f"""
SELECT * REPLACE (CAST(item_cnt_month AS FLOAT) AS item_cnt_month,
                  CAST(item_price AS FLOAT) AS item_price)
FROM ({_MONTHLY_SALES})
"""

COLUMN_EXTENT = (
    f"SELECT min(date) AS first_date, max(date) AS last_date FROM ({PARSED_SALES})"
)

VALUE_COUNTS = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, item_cnt_day) AS INTEGER) AS place,
       item_cnt_day, count(*) AS row_count
FROM ({PARSED_SALES}) WHERE item_cnt_day IS NOT NULL GROUP BY item_cnt_day
"""

COERCE_TO_CONTRACT = f"""
SELECT line_no, day AS date, CAST(date_block_num AS BIGINT) AS date_block_num, shop_id, item_id,
       item_price, item_cnt_day, if(present AND day IS NULL, ['date'], []) AS failed_columns
FROM ({PARSED_SALES})
JOIN (
    SELECT line_no, {PARSED_DATE} AS day,
           date NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') AS present
    FROM (SELECT line_no, trim(date, ' ') AS date FROM sales_train)
) USING (line_no)
"""


def _failure_cases_sql(source_sql: str, *rules: tuple[str, str, str]) -> str:
    failures_sql = " UNION ALL ".join(
        f"SELECT line_no, '{name}' AS column_name, '{rule}' AS rule FROM checked WHERE {violation}"
        for name, rule, violation in rules
    )
    return f"WITH checked AS MATERIALIZED ({source_sql}) {failures_sql}"


def _sales_failure_cases_sql(**overrides: int) -> str:
    upper_bounds = {"item_price": 400000, "item_cnt_day": 3000, **overrides}
    return _failure_cases_sql(
        COERCE_TO_CONTRACT,
        ("date", "type", "len(failed_columns) > 0"),
        ("date", "not_null", "date IS NULL AND len(failed_columns) = 0"),
        *((name, "not_null", f"{name} IS NULL") for name in _ID_COLUMNS),
        *(
            (name, "range", f"{name} < 0 OR {name} > {upper_bounds.get(name, 'NULL')}")
            for name in (*_ID_COLUMNS, *_MEASURE_COLUMNS)
        ),
    )


CHECK_NOT_NULL = _failure_cases_sql(
    PARSED_SALES, *((name, "not_null", f"{name} IS NULL") for name in _ID_COLUMNS)
)

CHECK_RANGE = _failure_cases_sql(
    PARSED_SALES, ("date_block_num", "range", "date_block_num NOT BETWEEN 0 AND 33")
)

CHECK_ISIN = _failure_cases_sql(
    PARSED_SALES, ("sale_year", "isin", "year(date) NOT IN (2013, 2014, 2015)")
)

CHECK_PREDICATE = f"""
SELECT 'item_cnt_day must be whole' AS rule, count(item_cnt_day) AS values_checked,
       count(*) FILTER (item_cnt_day <> floor(item_cnt_day)) AS values_failed,
       values_failed = 0 AS passed
FROM ({PARSED_SALES})
"""

CHECK_UNIQUE = """
SELECT * FROM scoring_pairs
QUALIFY row_number() OVER (PARTITION BY shop_id, item_id ORDER BY pair_id) > 1
"""

SALES_CONTRACT = _sales_failure_cases_sql(item_id=23000, shop_id=70, date_block_num=34)

_FEATURE_CHECKS = [
    *((name, ">= 0", ">= 0") for name in NON_NEGATIVE_FEATURES.split(", ")),
    *((name, "in [-1, 1]", "BETWEEN -1 AND 1") for name in ("month_sin", "month_cos")),
    ("price_increasing", "one of [False, True]", "IN (false, true)"),
]

FEATURES_CONTRACT = f"WITH features AS MATERIALIZED ({BUILD_FEATURES}) " + " UNION ALL ".join(
    f"""
    SELECT '{name} must be {description}' AS rule, count({name}) AS values_checked,
           count(*) FILTER (NOT {name} {predicate}) AS values_failed, values_failed = 0 AS passed
    FROM features
    """ for name, description, predicate in _FEATURE_CHECKS
)

VALIDATE = f"""
SELECT * FROM (
    SELECT 0 AS schema_index, * FROM ({_sales_failure_cases_sql()})
    UNION ALL SELECT 1, * FROM ({SALES_CONTRACT})
)
QUALIFY schema_index = min(schema_index) OVER ()
"""

ENRICH = f"""
SELECT pair_id, shop_id, item_id, item_name, item_category_id, item_category_name, shop_name
FROM scoring_pairs {LABEL_JOINS}
"""

LOOKUP_COLUMNS = (
    "SELECT * FROM item_catalog LEFT JOIN item_categories USING (item_category_id)"
)

UNION_BATCHES = f"""
{PARSED_SALES} UNION ALL BY NAME SELECT * EXCLUDE (failed_columns) FROM ({UPLOAD_COERCION})
"""

LAGS_AT_PERIOD = history_lookup_sql(_MONTHLY_SALES, lags=(1, 2, 3, 12), windows=())

ROLLING_MEDIAN_AT_PERIOD = history_lookup_sql(_MONTHLY_SALES, lags=(), windows=(3, 6))

COLUMN_QUANTILES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, CAST({probability} AS DOUBLE) AS probability,
               {_quantile_sql(name, probability)} AS quantile"""
    for name in _MEASURE_COLUMNS
    for probability in (0.05, 0.5, 0.95)
)

CORRELATION_MATRIX = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
               AS correlation
    FROM ({PARSED_SALES}) WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """
    for a in ("date_block_num", *_MEASURE_COLUMNS)
    for b in ("date_block_num", *_MEASURE_COLUMNS)
)

LINEAR_FIT = f"""
SELECT count(*) AS row_count,
       CASE WHEN count(DISTINCT mean_price) > 1 THEN regr_slope(units, mean_price) END AS slope,
       CASE WHEN count(DISTINCT mean_price) > 1 THEN regr_intercept(units, mean_price) END
           AS intercept
FROM ({ITEM_MONTH_PRICE_VOLUME}) WHERE mean_price IS NOT NULL
"""

DISTINCT_VALUES = """
SELECT DISTINCT shop_id, item_id FROM sales_train
WHERE item_cnt_day < 0 AND shop_id IS NOT NULL AND item_id IS NOT NULL
"""

ADD_GROUP_TOTAL = f"""
SELECT line_no, item_id, item_cnt_day,
       CASE WHEN item_id IS NOT NULL
            THEN sum(coalesce(item_cnt_day, 0)) OVER (PARTITION BY item_id) END AS item_units
FROM ({PARSED_SALES})
"""

SORT_LIMIT = f"SELECT * FROM ({TYPED_SALES}) ORDER BY date NULLS LAST, line_no LIMIT 30"

TOP_BOTTOM_K = " UNION ALL ".join(f"""
    SELECT '{side}' AS side,
           CAST(row_number() OVER (ORDER BY units {direction}, shop_id, item_id) AS INTEGER)
               AS place, *
    FROM (SELECT shop_id, item_id, coalesce(sum(item_cnt_day), 0) AS units FROM ({PARSED_SALES})
          WHERE shop_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10
    """ for side, direction in (("top", "DESC"), ("bottom", "ASC")))

_LAG_COLUMNS = ", ".join(
    f"lag(item_cnt_month, {k}) OVER pair AS item_cnt_month_lag_{k}"
    for k in (1, 2, 3, 12)
)

ADD_LAGS = f"SELECT *, {_LAG_COLUMNS} FROM ({_MONTHLY_SALES}) {PAIR_WINDOW}"

ROLLING_MEDIAN = (
    f"SELECT *, {full_window_medians_sql((3, 6))} FROM ({_MONTHLY_SALES}) {PAIR_WINDOW}"
)

ROLLING_MEDIAN_PARTIAL = (
    f"SELECT *, {PARTIAL_MEDIANS} FROM ({_MONTHLY_SALES}) {PAIR_WINDOW}"
)

_MONTHLY_SALES_WITH_LAG = f"""
SELECT *, lag(item_cnt_month, 1, 0) OVER pair AS item_cnt_month_lag_1
FROM ({_MONTHLY_SALES}) {PAIR_WINDOW}
"""

ITEM_MONTH_MEDIAN_LAG = f"""
SELECT *, median(item_cnt_month_lag_1) OVER (PARTITION BY item_id, date_block_num)
              AS item_avg_sales_month_lag1
FROM ({_MONTHLY_SALES_WITH_LAG})
"""

PAIR_MEDIAN_LAG = f"""
SELECT *, median(item_cnt_month_lag_1) OVER (PARTITION BY item_id, shop_id) AS shop_item_avg_lag1
FROM ({_MONTHLY_SALES_WITH_LAG})
"""

FORWARD_FILL = f"""
SELECT * REPLACE (last_value(item_price IGNORE NULLS) OVER ({_ITEM_WINDOW_SPEC}) AS item_price)
FROM ({_MONTHLY_SALES})
"""

BACKWARD_FILL = f"""
SELECT * REPLACE (first_value(item_price IGNORE NULLS) OVER later AS item_price)
FROM ({_MONTHLY_SALES}) WINDOW later AS ({_ITEM_WINDOW_SPEC} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

PAIR_PRICE_CHANGE = f"""
SELECT * EXCLUDE (earlier), coalesce(earlier, 0) AS item_price_lag_1,
       coalesce({snap_to_zero_sql("item_price - earlier")}, 0) AS price_change,
       price_change > 0 AS price_increasing
FROM (SELECT *, lag(item_price) OVER pair AS earlier FROM ({_MONTHLY_SALES}) {PAIR_WINDOW})
"""

ITEM_PRICE_RISE = f"""
SELECT *, if(item_price - lag(item_price) OVER ({_ITEM_WINDOW_SPEC}) >= 1e-6, 1, 0) AS price_increasing
FROM ({_MONTHLY_SALES})
"""

ITEM_PRICE_RANGE = f"""
SELECT *, {snap_to_zero_sql("item_max_price - item_min_price")} AS price_range
FROM (
    SELECT *, min(item_price) OVER item AS item_min_price,
           max(item_price) OVER item AS item_max_price
    FROM ({_MONTHLY_SALES}) WINDOW item AS (PARTITION BY item_id)
)
"""

ADD_SHOP_ATTRIBUTES = f"""
SELECT * FROM scoring_pairs
LEFT JOIN (
    SELECT shop_id, coalesce({shop_name_token_sql(1)}, 'unknown') AS city,
           coalesce({shop_name_token_sql(2)}, 'unknown') AS type_of_shop
    FROM shops
) USING (shop_id)
"""

NORMALIZE_TEXT = (
    f"SELECT * REPLACE ({normalize_text_sql('item_name')}) FROM item_catalog"
)

ADD_DATE_PARTS = (
    f"SELECT DISTINCT * EXCLUDE (line_no) FROM ({SALES_DATE_PARTS}) WHERE date NOTNULL"
)

_WITH_CALENDAR = f"""
SELECT *, {calendar_columns_sql(("winter", "spring", "summer", "autumn"), MONTH_OF_YEAR)}
FROM ({_MONTHLY_SALES})
"""

ADD_SEASON = f"SELECT * EXCLUDE (month_sin, month_cos) FROM ({_WITH_CALENDAR})"

ADD_CYCLICAL_MONTH = f"SELECT * EXCLUDE (season) FROM ({_WITH_CALENDAR})"

ADD_LOG1P = f"""
SELECT *, CASE WHEN item_cnt_month > -1 THEN ln(1 + item_cnt_month) END AS log_item_cnt_month
FROM ({_MONTHLY_SALES})
"""
