"""DuckDB SQL for the dense feature and scoring queries."""

from collections.abc import Sequence

from shelfcast.queries.cleaning_sql import (
    LABEL_JOINS,
    MERGED_SHOP_ID,
    REPAIRED_SALES,
    TYPED_SALES,
    aggregate_monthly_sql,
)
from shelfcast.queries.features_sql import (
    AVERAGE_NAMES,
    LAG_NAMES,
    MONTH_OF_YEAR,
    PAIR_WINDOW,
    PRICE_RANGE_NAMES,
    cast_to_float_sql,
    calendar_columns_sql,
    lag_columns_sql,
    shop_name_token_sql,
    snap_to_zero_sql,
)

_KEY = "date_block_num, shop_id, item_id"
_ITEM_WINDOW = "WINDOW item AS (PARTITION BY item_id ORDER BY date_block_num, shop_id)"
_LOG_LAG = """
CASE WHEN item_cnt_month_lag_1 > -1 THEN ln(1 + item_cnt_month_lag_1) END
    AS log_item_cnt_month_lag_1
"""

DENSE_GRID = f"""
WITH monthly AS MATERIALIZED ({aggregate_monthly_sql(REPAIRED_SALES)}),
item_months AS (
    SELECT item_id, unnest((SELECT list(DISTINCT date_block_num) FROM monthly)) AS date_block_num
    FROM (SELECT DISTINCT item_id FROM monthly)
),
cells AS (
    SELECT *, unnest((SELECT list(DISTINCT shop_id) FROM monthly)) AS shop_id FROM item_months
)
SELECT {_KEY}, coalesce(item_cnt_month, 0) AS item_cnt_month,
       coalesce(last_value(item_price IGNORE NULLS) OVER (item ROWS UNBOUNDED PRECEDING),
                first_value(item_price IGNORE NULLS)
                    OVER (item ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS item_price
FROM cells LEFT JOIN monthly USING ({_KEY}) {_ITEM_WINDOW}
"""

_WITH_GRID = f"WITH dense AS MATERIALIZED ({DENSE_GRID})"

PARTIAL_MEDIANS = ", ".join(
    f"""coalesce(median(item_cnt_month) OVER (pair ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING), 0)
        AS rolling_median_{w}"""
    for w in (3, 6)
)

_HISTORY = f"""
SELECT *,
       median(item_cnt_month_lag_1) OVER (PARTITION BY item_id, date_block_num)
           AS item_avg_sales_month_lag1,
       median(item_cnt_month_lag_1) OVER (PARTITION BY item_id, shop_id) AS shop_item_avg_lag1,
       {_LOG_LAG}
FROM (SELECT {_KEY}, {lag_columns_sql((1, 2, 3, 12))}, {PARTIAL_MEDIANS} FROM dense {PAIR_WINDOW})
"""

_PRICES = f"""
SELECT *, {snap_to_zero_sql("item_max_price - item_min_price")} AS price_range
FROM (
    SELECT {_KEY}, item_price,
           CASE WHEN item_price - lag(item_price) OVER item >= 1e-6 THEN 1 ELSE 0 END
               AS price_increasing,
           min(item_price) OVER (PARTITION BY item_id) AS item_min_price,
           max(item_price) OVER (PARTITION BY item_id) AS item_max_price
    FROM dense {_ITEM_WINDOW}
)
"""

_LABELS = f"""
{calendar_columns_sql(("Зима", "Весна", "Лето", "Осень"), f"({MONTH_OF_YEAR} - 1)")},
{shop_name_token_sql(1)} AS city, {shop_name_token_sql(2)} AS type_of_shop
"""

DENSE_HISTORY_FEATURES = f"{_WITH_GRID} {_HISTORY}"

DENSE_PRICE_FEATURES = f"{_WITH_GRID} {_PRICES}"

BUILD_DENSE_FEATURES = f"""
{_WITH_GRID}
SELECT {_KEY}, {cast_to_float_sql("item_price")}, item_name, item_category_id, item_category_name,
       shop_name, {cast_to_float_sql("item_cnt_month")}, season,
       {cast_to_float_sql(f"month_sin, month_cos, {LAG_NAMES}, {AVERAGE_NAMES}")},
       city, type_of_shop, price_increasing, {cast_to_float_sql(PRICE_RANGE_NAMES)}
FROM (
    SELECT *, {_LABELS}
    FROM (SELECT {_KEY}, item_cnt_month FROM dense)
    JOIN ({_HISTORY}) USING ({_KEY})
    JOIN ({_PRICES}) USING ({_KEY})
    {LABEL_JOINS}
)
"""

UNDEFINED_LOG_COUNTS = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, item_cnt_month_lag_1) AS INTEGER) AS place,
       item_cnt_month_lag_1 AS lag_value, count(*) AS row_count
FROM ({DENSE_HISTORY_FEATURES})
WHERE log_item_cnt_month_lag_1 IS NULL
GROUP BY item_cnt_month_lag_1
"""


def history_lookup_sql(
    monthly_sql: str, lags: Sequence[int], windows: Sequence[int], period: int = 34
) -> str:
    """Build SQL that looks up each scoring pair's lags and rolling medians as of ``period``."""
    block_filters = {
        **{f"item_cnt_month_lag_{k}": f"= {period - k}" for k in lags},
        **{
            f"rolling_median_{w}": f"BETWEEN {period - w} AND {period - 1}"
            for w in windows
        },
    }
    feature_exprs = ", ".join(
        f"coalesce(median(item_cnt_month) FILTER (date_block_num {condition}), 0) AS {name}"
        for name, condition in block_filters.items()
    )
    return f"""
    SELECT pair_id, shop_id, item_id, {feature_exprs}
    FROM scoring_pairs LEFT JOIN ({monthly_sql}) USING (shop_id, item_id)
    GROUP BY pair_id, shop_id, item_id
    """


def _item_state_sql(prices_sql: str, period: int = 34) -> str:
    return f"""
    SELECT item_id, last(cell.item_price ORDER BY date_block_num, shop_id) AS item_price,
           last(price_increasing ORDER BY date_block_num, shop_id) AS price_increasing,
           min(cell.item_price) AS item_min_price, max(cell.item_price) AS item_max_price,
           {snap_to_zero_sql("max(cell.item_price) - min(cell.item_price)")} AS price_range
    FROM ({prices_sql}) AS cell
    WHERE date_block_num < {period}
    GROUP BY item_id
    """


SCORING_HISTORY = history_lookup_sql(DENSE_GRID, lags=(1, 2, 3, 12), windows=(3, 6))

LATEST_ITEM_STATE = _item_state_sql(DENSE_PRICE_FEATURES)

BUILD_SCORING_FEATURES = f"""
SELECT pair_id, shop_id, item_id, date_block_num, item_name, item_category_id, item_category_name,
       shop_name, season, {cast_to_float_sql(f"month_sin, month_cos, {LAG_NAMES}, {AVERAGE_NAMES}")},
       city, type_of_shop, {cast_to_float_sql(f"item_price, {PRICE_RANGE_NAMES}")},
       coalesce(price_increasing, 0) AS price_increasing
FROM (
    SELECT *, {_LABELS}, {_LOG_LAG}, item_cnt_month_lag_1 AS item_avg_sales_month_lag1,
           item_cnt_month_lag_1 AS shop_item_avg_lag1
    FROM (SELECT *, 34 AS date_block_num FROM ({SCORING_HISTORY}))
    LEFT JOIN ({LATEST_ITEM_STATE}) USING (item_id)
    {LABEL_JOINS}
)
"""

SCORING_PAIR_COVERAGE = f"""
WITH sold AS MATERIALIZED (SELECT DISTINCT shop_id, item_id FROM ({TYPED_SALES}))
SELECT *,
       EXISTS (FROM sold WHERE sold.shop_id = wanted.shop_id) AS shop_seen,
       EXISTS (FROM sold WHERE sold.item_id = wanted.item_id) AS item_seen,
       EXISTS (FROM sold WHERE sold.shop_id = wanted.shop_id AND sold.item_id = wanted.item_id)
           AS pair_seen
FROM (SELECT pair_id, {MERGED_SHOP_ID} AS shop_id, item_id FROM scoring_pairs) AS wanted
"""

_REPLAYED = """
item_cnt_month_lag_1, item_cnt_month_lag_2, item_cnt_month_lag_3, item_cnt_month_lag_12,
rolling_median_3, rolling_median_6, item_avg_sales_month_lag1, shop_item_avg_lag1,
log_item_cnt_month_lag_1, item_price, price_increasing, item_min_price, item_max_price, price_range
"""

TRAINING_SCORING_SKEW = f"""
{_WITH_GRID},
prices AS MATERIALIZED ({_PRICES}),
trained AS MATERIALIZED (FROM ({_HISTORY}) JOIN prices USING ({_KEY}) WHERE date_block_num = 33),
scoring_pairs AS (SELECT 0 AS pair_id, shop_id, item_id FROM trained),
scored AS MATERIALIZED (
    SELECT * REPLACE (coalesce(price_increasing, 0) AS price_increasing), {_LOG_LAG},
           item_cnt_month_lag_1 AS item_avg_sales_month_lag1,
           item_cnt_month_lag_1 AS shop_item_avg_lag1
    FROM ({history_lookup_sql("FROM dense", (1, 2, 3, 12), (3, 6), period=33)})
    LEFT JOIN ({_item_state_sql("FROM prices", period=33)}) USING (item_id)
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(*) AS rows_compared,
           count(*) FILTER (gap >= 1e-6 OR one_null) AS rows_differing,
           avg(gap) FILTER (gap >= 1e-6) AS mean_gap, max(gap) FILTER (gap >= 1e-6) AS max_gap
    FROM (
        SELECT abs(trained.{name} - scored.{name})::DOUBLE AS gap,
               (trained.{name} IS NULL) <> (scored.{name} IS NULL) AS one_null
        FROM trained JOIN scored USING (shop_id, item_id)
    )
    """ for name in map(str.strip, _REPLAYED.split(","))
)
