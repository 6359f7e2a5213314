"""DuckDB SQL for the exploratory queries."""

from shelfcast.queries.cleaning_sql import PARSED_SALES, LABEL_JOINS, REPAIRED_SALES
from shelfcast.queries.features_sql import shop_name_token_sql, snap_to_zero_sql

_SALES = f"(SELECT * FROM ({PARSED_SALES}) {LABEL_JOINS})"
_UNITS = "coalesce(sum(item_cnt_day), 0) AS units"


def _aggregate_sql(keys: str, measures: str = _UNITS) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    return (
        f"SELECT {keys}, {measures} FROM {_SALES} WHERE {keys_not_null} GROUP BY {keys}"
    )


def _rank_sql(
    query: str, order_by: str, partition_clause: str = "", first: int | None = None
) -> str:
    top_n_filter = f"WHERE place <= {first}" if first else ""
    rank_expr = f"CAST(row_number() OVER ({partition_clause} ORDER BY {order_by}) AS INTEGER) AS place"
    return f"SELECT * FROM (SELECT {rank_expr}, * FROM ({query})) {top_n_filter}"


def _seasonal_decompose_sql(series_sql: str) -> str:
    """Build SQL that adds the trend, seasonal and residual components of ``units``.

    Each ``id`` is a separate time series, ordered by ``t``.
    """
    return f"""
    WITH series AS MATERIALIZED ({series_sql}),
    trends AS MATERIALIZED (
        SELECT here.id, here.t, any_value(here.units) AS units,
               sum(near.units / CASE WHEN abs(near.t - here.t) = 6 THEN 2 ELSE 1 END) / 12 AS level
        FROM series AS here
        JOIN series AS near ON near.id = here.id AND abs(near.t - here.t) <= 6
        WHERE here.id IN (SELECT id FROM series GROUP BY id HAVING count(*) >= 24)
        GROUP BY here.id, here.t HAVING count(*) = 13
    ),
    phases AS (
        SELECT id, t % 12 AS phase,
               avg(units - level) - avg(avg(units - level)) OVER (PARTITION BY id) AS swing
        FROM trends GROUP BY id, phase
    )
    SELECT series.*, {snap_to_zero_sql("level")} AS trend, {snap_to_zero_sql("swing")} AS seasonal,
           {snap_to_zero_sql("series.units - level - swing")} AS resid
    FROM series
    LEFT JOIN trends ON trends.id = series.id AND trends.t = series.t
    LEFT JOIN phases ON phases.id = series.id AND phase = series.t % 12
    """


def _dense_series_sql(keys: str) -> str:
    """Build SQL for units per key in blocks 0 to 33, filling missing blocks with zero."""
    return f"""
    WITH sold AS MATERIALIZED (
        SELECT * FROM ({_aggregate_sql(f"{keys}, date_block_num")}) WHERE date_block_num BETWEEN 0 AND 33
    )
    SELECT {keys}, CAST(date_block_num AS INTEGER) AS t, coalesce(units, 0) AS units
    FROM (SELECT *, unnest(range(34)) AS date_block_num FROM (SELECT DISTINCT {keys} FROM sold))
    LEFT JOIN sold USING ({keys}, date_block_num)
    """


SALES_BY_BLOCK = _aggregate_sql("date_block_num")

SALES_BY_CALENDAR_MONTH = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, {_UNITS}
FROM ({PARSED_SALES}) WHERE date IS NOT NULL GROUP BY 1
"""

_MONTHS = f"""
SELECT 0 AS id, row_number() OVER (ORDER BY month_start) - 1 AS t, *
FROM ({SALES_BY_CALENDAR_MONTH})
"""

_TRAILING_MEAN = """
CASE WHEN t >= 2 THEN avg(units) OVER (PARTITION BY id ORDER BY t ROWS 2 PRECEDING) END
"""

MOVING_AVERAGE = (
    f"SELECT month_start, units, {_TRAILING_MEAN} AS moving_avg FROM ({_MONTHS})"
)

SEASONAL_DECOMPOSE = (
    f"SELECT * EXCLUDE (id, t) FROM ({_seasonal_decompose_sql(_MONTHS)})"
)

ITEM_SEASONAL_DECOMPOSE = f"""
SELECT item_id, t AS date_block_num, units, {snap_to_zero_sql(_TRAILING_MEAN)} AS moving_avg,
       trend, seasonal, resid
FROM ({_seasonal_decompose_sql(f"SELECT item_id AS id, * FROM ({_dense_series_sql('item_id')})")})
"""

AUTOCORRELATION = f"""
WITH centred AS MATERIALIZED (SELECT t, units, units - avg(units) OVER () AS d FROM ({_MONTHS}))
SELECT CAST(h AS INTEGER) AS lag_months, {snap_to_zero_sql("products / squares", 1e-9)} AS acf,
       1.959963984540054 / sqrt(n) AS band_95, 2.5758293035489004 / sqrt(n) AS band_99
FROM (
    SELECT h, count(*) OVER () AS n,
           (SELECT coalesce(sum(a.d * b.d), 0) FROM centred a JOIN centred b ON a.t < b.t
            WHERE b.t - a.t = h) AS products,
           (SELECT CASE WHEN min(units) < max(units) THEN sum(d * d) END FROM centred) AS squares
    FROM (SELECT t + 1 AS h FROM centred)
)
"""

PAIR_AUTOCORRELATION = f"""
WITH centred AS MATERIALIZED (
    SELECT shop_id, item_id, t, units - avg(units) OVER pair AS d,
           CASE WHEN min(units) OVER pair < max(units) OVER pair
                THEN 34 * var_pop(units) OVER pair END AS squares
    FROM ({_dense_series_sql("shop_id, item_id")}) WINDOW pair AS (PARTITION BY shop_id, item_id)
)
SELECT shop_id, item_id, b.t - a.t AS lag_months,
       {snap_to_zero_sql("sum(a.d * b.d) / min(a.squares)", 1e-9)} AS acf
FROM centred AS a JOIN centred AS b USING (shop_id, item_id)
WHERE b.t - a.t BETWEEN 1 AND 12
GROUP BY shop_id, item_id, lag_months
"""

_MONTH_MEANS = ", ".join(
    f"coalesce(avg(item_cnt_day) FILTER (month(date) = {month}), 0) AS month_{month}"
    for month in range(1, 13)
)

CATEGORY_MONTH_PIVOT = f"""
SELECT item_category_id, {_MONTH_MEANS}
FROM {_SALES} WHERE item_category_id IS NOT NULL AND date IS NOT NULL GROUP BY item_category_id
"""

CATEGORY_TOTALS_ABOVE = (
    f"SELECT * FROM ({_aggregate_sql('item_category_id')}) WHERE units > 10000"
)

CATEGORY_LABELS = f"""
SELECT DISTINCT item_category_id, item_category_name
FROM {_SALES} WHERE item_category_id IN (19, 20, 23, 28, 30, 37, 40, 55, 71)
"""

TOP_CATEGORIES = _rank_sql(
    _aggregate_sql("item_category_name"), "units DESC, item_category_name", first=10
)

TOP_CATEGORIES_BY_PRICE = _rank_sql(
    _aggregate_sql("item_category_name", "avg(item_price) AS mean_price"),
    "mean_price DESC NULLS LAST, item_category_name",
    first=30,
)

TOP_ITEMS_LABELLED = f"""
SELECT place, item_id, units, item_name, item_category_id, item_category_name
FROM ({_rank_sql(_aggregate_sql("item_id"), "units DESC, item_id", first=10)})
LEFT JOIN item_catalog USING (item_id) LEFT JOIN item_categories USING (item_category_id)
"""

BEST_AND_WORST_SELLERS = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS kind, '{side}' AS side, place, {kind}_id AS seller_id,
           {kind}_name AS seller_name, units
    FROM ({_rank_sql(_aggregate_sql(f"{kind}_id, {kind}_name"), f"units {direction}, {kind}_id", first=10)})
    """
    for kind in ("item", "shop")
    for side, direction in (("top", "DESC"), ("bottom", "ASC"))
)

SHOP_TOTALS = _rank_sql(_aggregate_sql("shop_name"), "units DESC, shop_name")

SHOP_STATS = _rank_sql(
    _aggregate_sql(
        "shop_id",
        "avg(item_cnt_day) AS mean_count, stddev_samp(item_cnt_day) AS std_count",
    ),
    "mean_count DESC NULLS LAST, shop_id",
)

CITY_SHOP_TYPE_TOTALS = f"""
SELECT coalesce({shop_name_token_sql(1)}, 'unknown') AS city,
       coalesce({shop_name_token_sql(2)}, 'unknown') AS type_of_shop,
       count(DISTINCT shop_id) AS shop_count, {_UNITS}
FROM {_SALES} WHERE shop_id IS NOT NULL GROUP BY 1, 2
"""

ITEM_MONTH_PRICE_VOLUME = _aggregate_sql(
    "date_block_num, item_id", f"avg(item_price) AS mean_price, {_UNITS}"
)

PRICE_VOLUME_QUANTILES = f"""
SELECT quantile_cont(mean_price, 0.95) AS price_p95, quantile_cont(units, 0.95) AS units_p95
FROM ({ITEM_MONTH_PRICE_VOLUME})
"""

PRICE_VOLUME_CORRELATION = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
               AS correlation
    FROM ({ITEM_MONTH_PRICE_VOLUME}) WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a in ("mean_price", "units") for b in ("mean_price", "units"))

RETURNS_PRICE_FIT = f"""
SELECT count(*) AS row_count,
       CASE WHEN count(DISTINCT item_price) > 1 THEN regr_slope("returns", item_price) END AS slope,
       CASE WHEN count(DISTINCT item_price) > 1 THEN regr_intercept("returns", item_price) END
           AS intercept
FROM ({REPAIRED_SALES}) WHERE "returns" > 0
"""

ESSENTIAL_GOODS_FLAG = f"""
SELECT *, mean_price <= threshold AS is_essential
FROM (
    SELECT *, least(greatest(round(quantile_cont(mean_price, 0.25) OVER (), 2),
                             min(mean_price) OVER ()),
                    median(mean_price) OVER ()) AS threshold
    FROM (SELECT item_id, avg(item_price) AS mean_price FROM ({PARSED_SALES})
          WHERE item_id IS NOT NULL AND item_price > 0 GROUP BY item_id)
)
"""

CATEGORY_SHOP_PIVOT = f"""
WITH sold AS MATERIALIZED ({_aggregate_sql("item_category_id, shop_name")})
SELECT item_category_id, shop_name, coalesce(units, 0) AS units
FROM (
    SELECT *, unnest((SELECT list(DISTINCT shop_name) FROM sold)) AS shop_name
    FROM (SELECT DISTINCT item_category_id FROM sold)
)
LEFT JOIN sold USING (item_category_id, shop_name)
"""

SHOP_ASSORTMENT = f"""
SELECT shop_name, item_category_id, item_category_name,
       count(*) OVER (PARTITION BY item_category_id) AS selling_shops
FROM ({_aggregate_sql("item_category_id, shop_name")}) LEFT JOIN item_categories USING (item_category_id)
"""

_SHOP_CATEGORY_RANKS = _rank_sql(
    _aggregate_sql("shop_name, item_category_name"),
    "units DESC, item_category_name",
    "PARTITION BY shop_name",
    first=10,
)

TOP_CATEGORIES_PER_SHOP = f"""
SELECT shop_name, place, item_category_name, units FROM ({_SHOP_CATEGORY_RANKS})
"""

ASSORTMENT_GAP = f"""
SELECT shop_name, item_category_name, place
FROM ({_aggregate_sql("shop_name", "list(DISTINCT item_category_name) AS carried")})
JOIN ({TOP_CATEGORIES}) ON list_contains(carried, item_category_name) IS NOT TRUE
"""


def _top_seller_per_shop_sql(key: str) -> str:
    totals_sql = _aggregate_sql(f"shop_id, {key}")
    return _rank_sql(totals_sql, f"units DESC, {key}", "PARTITION BY shop_id", first=1)


SHOP_PROFILE_FEATURES = f"""
SELECT shop_id, item.item_id AS best_item_id, item.units AS best_item_units,
       category.item_category_name AS best_category_name, category.units AS best_category_units,
       list_has_all(carried,
                    (SELECT coalesce(list(item_category_name), []) FROM ({TOP_CATEGORIES})))
           AS carries_top_categories
FROM ({_aggregate_sql("shop_id", "list(DISTINCT item_category_name) AS carried")})
LEFT JOIN ({_top_seller_per_shop_sql("item_id")}) AS item USING (shop_id)
LEFT JOIN ({_top_seller_per_shop_sql("item_category_name")}) AS category USING (shop_id)
"""

# Reports written by a full exploration run.
REPORTS = {
    "sales_by_block": SALES_BY_BLOCK,
    "sales_by_calendar_month": SALES_BY_CALENDAR_MONTH,
    "category_totals_above": CATEGORY_TOTALS_ABOVE,
    "top_categories_by_price": TOP_CATEGORIES_BY_PRICE,
    "top_items_labelled": TOP_ITEMS_LABELLED,
    "best_and_worst_sellers": BEST_AND_WORST_SELLERS,
    "seasonal_decompose": SEASONAL_DECOMPOSE,
    "autocorrelation": AUTOCORRELATION,
    "moving_average": MOVING_AVERAGE,
    "shop_totals": SHOP_TOTALS,
    "shop_stats": SHOP_STATS,
    "item_month_price_volume": ITEM_MONTH_PRICE_VOLUME,
    "price_volume_quantiles": PRICE_VOLUME_QUANTILES,
    "price_volume_correlation": PRICE_VOLUME_CORRELATION,
    "category_shop_pivot": CATEGORY_SHOP_PIVOT,
    "category_month_pivot": CATEGORY_MONTH_PIVOT,
    "shop_assortment": SHOP_ASSORTMENT,
    "top_categories": TOP_CATEGORIES,
    "assortment_gap": ASSORTMENT_GAP,
}

EXPLORATION_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in REPORTS.items()
)
