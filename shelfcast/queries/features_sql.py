"""DuckDB SQL for the feature queries."""

from collections.abc import Iterable

from shelfcast.queries.cleaning_sql import (
    CLEAN_SALES,
    CLEAN_SALES_LEGACY,
    LABEL_JOINS,
    aggregate_monthly_sql,
    clip_outliers_sql,
)

KEY = "shop_id, item_id, date_block_num"
PAIR_WINDOW = "WINDOW pair AS (PARTITION BY shop_id, item_id ORDER BY date_block_num)"
MONTH_OF_YEAR = "((date_block_num % 12 + 12) % 12 + 1)"

# Unicode whitespace characters, for use in a regex character class.
_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def snap_to_zero_sql(expr: str, tolerance: float = 1e-6) -> str:
    """Return SQL that replaces ``expr`` with 0 when its absolute value is below ``tolerance``."""
    return f"CASE WHEN abs({expr}) < {tolerance} THEN 0 ELSE {expr} END"


def shop_name_token_sql(position: int) -> str:
    """Return SQL that extracts the shop name token at the given 1-based position."""
    return f"regexp_extract_all(shop_name, '[^{_WHITESPACE_CHARS}]+')[{position}]"


def calendar_columns_sql(seasons: tuple[str, str, str, str], month_expr: str) -> str:
    """Return SQL for the season and the sine/cosine encoding of ``month_expr`` (period 12)."""
    winter, spring, summer, autumn = seasons
    return f"""
    CASE WHEN {MONTH_OF_YEAR} IN (12, 1, 2) THEN '{winter}'
         WHEN {MONTH_OF_YEAR} <= 5 THEN '{spring}'
         WHEN {MONTH_OF_YEAR} <= 8 THEN '{summer}' ELSE '{autumn}' END AS season,
    {snap_to_zero_sql(f"sin(radians({month_expr} * 30))", 1e-9)} AS month_sin,
    {snap_to_zero_sql(f"cos(radians({month_expr} * 30))", 1e-9)} AS month_cos
    """


def lag_columns_sql(lags: Iterable[int]) -> str:
    """Return SQL for lagged monthly units over the ``pair`` window."""
    return ", ".join(
        f"lag(item_cnt_month, {k}, 0) OVER pair AS item_cnt_month_lag_{k}" for k in lags
    )


def cast_to_float_sql(columns: str) -> str:
    """Return SQL that casts each of the comma-separated columns to a 32-bit float."""
    return ", ".join(f"CAST({name} AS FLOAT) AS {name}" for name in columns.split(", "))


def full_window_medians_sql(windows: Iterable[int]) -> str:
    """Return SQL for rolling medians over the ``pair`` window, using 0 for incomplete windows."""
    return ", ".join(f"""CASE WHEN row_number() OVER pair > {w}
                 THEN median(item_cnt_month) OVER (pair ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)
                 ELSE 0 END AS rolling_median_{w}""" for w in windows)


def normalize_text_sql(column: str) -> str:
    """Return SQL that lowercases the column and trims leading and trailing whitespace."""
    return f"regexp_replace(lower({column}), '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g') AS {column}"


def _with_grid_cte(query: str, daily_sales_sql: str = CLEAN_SALES) -> str:
    return f"""
    WITH monthly AS MATERIALIZED ({aggregate_monthly_sql(daily_sales_sql)}),
    grid AS MATERIALIZED (
        SELECT {KEY}, coalesce(item_cnt_month, 0) AS item_cnt_month,
               coalesce(item_price, 0) AS item_price
        FROM (SELECT shop_id, item_id, min(date_block_num) AS first_block FROM monthly GROUP BY ALL)
        JOIN (SELECT DISTINCT date_block_num FROM monthly) ON date_block_num >= first_block
        LEFT JOIN monthly USING ({KEY})
    )
    {query}
    """


_LABELS = f"""
SELECT {KEY}, {normalize_text_sql("item_name")}, item_category_id, {normalize_text_sql("item_category_name")},
       shop_name, coalesce({shop_name_token_sql(1)}, 'unknown') AS city,
       coalesce({shop_name_token_sql(2)}, 'unknown') AS type_of_shop,
       {calendar_columns_sql(("winter", "spring", "summer", "autumn"), MONTH_OF_YEAR)}
FROM grid {LABEL_JOINS}
"""

_HISTORY = f"""
SELECT *, item_cnt_month_lag_1 AS shop_item_avg_lag1,
       ln(1 + item_cnt_month_lag_1) AS log_item_cnt_month_lag_1
FROM (SELECT {KEY}, {lag_columns_sql((1, 2, 3, 12))}, {full_window_medians_sql((3, 6))} FROM grid {PAIR_WINDOW})
"""

_PRICES = f"""
SELECT {KEY}, coalesce(earlier, 0) AS item_price_lag_1,
       coalesce({snap_to_zero_sql("item_price - earlier")}, 0) AS price_change,
       price_change > 0 AS price_increasing, item_min_price, item_max_price,
       {snap_to_zero_sql("item_max_price - item_min_price")} AS price_range
FROM (
    SELECT *, lag(item_price) OVER pair AS earlier,
           min(item_price) OVER (PARTITION BY item_id) AS item_min_price,
           max(item_price) OVER (PARTITION BY item_id) AS item_max_price
    FROM grid {PAIR_WINDOW}
)
"""

_SHIFTED_MEAN = """
SELECT item_id, coalesce(avg(earlier), 0) AS item_avg_sales_month_lag1
FROM (
    SELECT item_id,
           lag(item_cnt_month) OVER (PARTITION BY item_id ORDER BY shop_id, date_block_num)
               AS earlier
    FROM grid
)
GROUP BY item_id
"""

LAG_NAMES = ", ".join(f"item_cnt_month_lag_{k}" for k in (1, 2, 3, 12))
AVERAGE_NAMES = (
    "rolling_median_3, rolling_median_6, item_avg_sales_month_lag1, shop_item_avg_lag1, "
    "log_item_cnt_month_lag_1"
)
PRICE_RANGE_NAMES = "item_min_price, item_max_price, price_range"


def feature_table_sql(daily_sales_sql: str) -> str:
    """Return SQL that builds the 29 feature columns from a daily sales query."""
    query = f"""
    SELECT {KEY}, {cast_to_float_sql("item_cnt_month, item_price")},
           item_name, item_category_id, item_category_name, shop_name, city, type_of_shop, season,
           {cast_to_float_sql(f"month_sin, month_cos, {LAG_NAMES}, item_price_lag_1")},
           {cast_to_float_sql(f"{AVERAGE_NAMES}, price_change")},
           price_increasing, {cast_to_float_sql(PRICE_RANGE_NAMES)}
    FROM grid
    JOIN ({_LABELS}) USING ({KEY})
    JOIN ({_HISTORY}) USING ({KEY})
    JOIN ({_PRICES}) USING ({KEY})
    JOIN ({_SHIFTED_MEAN}) USING (item_id)
    """
    return _with_grid_cte(query, daily_sales_sql)


NON_NEGATIVE_FEATURES = (
    f"{KEY}, item_category_id, item_cnt_month, item_price, {PRICE_RANGE_NAMES}"
)
_REQUIRED = (
    f"{NON_NEGATIVE_FEATURES}, item_name, item_category_name, shop_name, city, season, "
    "month_sin, month_cos, item_avg_sales_month_lag1, shop_item_avg_lag1, price_increasing"
)

# Contract violations. Expects a table or CTE named ``features``.
FEATURE_FAILURES = " UNION ALL ".join(
    f"SELECT {KEY}, '{name}' AS column_name, '{rule}' AS rule FROM features WHERE {name} {failure_condition}"
    for columns, rule, failure_condition in (
        (_REQUIRED, "not_null", "IS NULL"),
        (NON_NEGATIVE_FEATURES, "range", "< 0"),
        ("month_sin, month_cos", "range", "NOT BETWEEN -1 AND 1"),
    )
    for name in columns.split(", ")
)

ACTIVE_PAIR_GRID = _with_grid_cte("SELECT * FROM grid")

PANEL_LABELS = _with_grid_cte(_LABELS)

PAIR_HISTORY_FEATURES = _with_grid_cte(_HISTORY)

LONG_HISTORY_FEATURES = _with_grid_cte(f"""
    SELECT {KEY}, {lag_columns_sql(range(1, 13))}, {full_window_medians_sql(range(3, 13))} FROM grid {PAIR_WINDOW}
    """)

PAIR_PRICE_FEATURES = _with_grid_cte(_PRICES)

ITEM_SHIFTED_MEAN = _with_grid_cte(_SHIFTED_MEAN)

BUILD_FEATURES = feature_table_sql(CLEAN_SALES)

BUILD_FEATURES_LEGACY = feature_table_sql(clip_outliers_sql(CLEAN_SALES_LEGACY))

FEATURES_CONTRACT_FAILURES = (
    f"WITH features AS MATERIALIZED ({BUILD_FEATURES}) {FEATURE_FAILURES}"
)
