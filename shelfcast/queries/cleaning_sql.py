"""DuckDB SQL for the cleaning queries, plus fragments shared with other queries."""

MERGED_SHOP_ID = "CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END"

PARSED_DATE = r"""
CASE WHEN regexp_full_match(date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND date NOT LIKE '%.0000'
     THEN CAST(try_strptime(date, '%d.%m.%Y') AS DATE) END
"""

PARSED_SALES = f"""
SELECT line_no, {PARSED_DATE} AS date, date_block_num, shop_id, item_id,
       CASE WHEN NOT isnan(item_price) THEN item_price END AS item_price,
       CASE WHEN NOT isnan(item_cnt_day) THEN item_cnt_day END AS item_cnt_day
FROM sales_train
"""

TYPED_SALES = f"SELECT * REPLACE ({MERGED_SHOP_ID} AS shop_id) FROM ({PARSED_SALES})"

IS_READABLE = """
date IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL AND date_block_num IS NOT NULL
"""

_IS_FIRST_OF_KEY = (
    "row_number() OVER (PARTITION BY date, shop_id, item_id ORDER BY line_no) = 1"
)

_DAILY_COLUMNS = (
    "date, shop_id, item_id, CAST(date_block_num AS BIGINT) AS date_block_num, "
    "item_cnt_day, item_price"
)

UNCLIPPED_SALES = f"""
SELECT {_DAILY_COLUMNS}, line_no
FROM (SELECT * FROM ({TYPED_SALES}) WHERE {IS_READABLE} QUALIFY {_IS_FIRST_OF_KEY})
WHERE item_price >= 0 AND item_cnt_day >= 0 AND year(date) BETWEEN 2013 AND 2015
"""


def clip_outliers_sql(daily_sql: str) -> str:
    """Build SQL that clips daily units and prices to their 1st and 99th percentiles."""
    return f"""
    WITH unclipped AS MATERIALIZED ({daily_sql})
    SELECT date, shop_id, item_id, date_block_num,
           least(greatest(item_cnt_day, (SELECT quantile_cont(item_cnt_day, 0.01) FROM unclipped)),
                 (SELECT quantile_cont(item_cnt_day, 0.99) FROM unclipped)) AS item_cnt_day,
           least(greatest(item_price, (SELECT quantile_cont(item_price, 0.01) FROM unclipped)),
                 (SELECT quantile_cont(item_price, 0.99) FROM unclipped)) AS item_price
    FROM unclipped
    """


def aggregate_monthly_sql(daily_sql: str) -> str:
    """Build SQL that aggregates daily sales to monthly units and mean price per shop and item."""
    return f"""
    SELECT shop_id, item_id, CAST(date_block_num AS INTEGER) AS date_block_num,
           coalesce(sum(item_cnt_day), 0) AS item_cnt_month, avg(item_price) AS item_price
    FROM ({daily_sql}) GROUP BY ALL
    """


CLEAN_SALES = clip_outliers_sql(UNCLIPPED_SALES)

MONTHLY_SALES = aggregate_monthly_sql(CLEAN_SALES)

CLEAN_SALES_LEGACY = f"""
SELECT {_DAILY_COLUMNS}
FROM ({PARSED_SALES})
WHERE item_price >= 0 AND item_cnt_day >= 0 AND {IS_READABLE} AND year(date) BETWEEN 2013 AND 2015
QUALIFY {_IS_FIRST_OF_KEY}
"""

REPAIRED_SALES = f"""
SELECT * REPLACE (least(item_price, 50000) AS item_price),
       CASE WHEN item_cnt_day < 0 THEN -item_cnt_day ELSE 0 END AS "returns"
FROM (
    SELECT min(line_no) AS line_no, date, date_block_num, shop_id, item_id, item_price,
           sale.item_cnt_day * count(*) AS item_cnt_day
    FROM ({TYPED_SALES}) AS sale
    WHERE {IS_READABLE}
    GROUP BY date, date_block_num, shop_id, item_id, item_price, sale.item_cnt_day
)
WHERE item_price > 0
"""

LABEL_JOINS = """
LEFT JOIN item_catalog USING (item_id)
LEFT JOIN item_categories USING (item_category_id)
LEFT JOIN shops USING (shop_id)
"""

CLEAN_SALES_KEEP_RETURNS = f"""
SELECT line_no, date, date_block_num, shop_id, item_id, item_price, item_cnt_day,
       item_name, item_category_id, item_category_name, shop_name, "returns"
FROM ({REPAIRED_SALES}) {LABEL_JOINS}
"""

CLEANING_AUDIT = f"""
WITH judged AS (
    SELECT 'unreadable' AS outcome FROM ({TYPED_SALES}) WHERE NOT ({IS_READABLE})
    UNION ALL
    SELECT CASE WHEN NOT ({_IS_FIRST_OF_KEY}) THEN 'duplicate'
                WHEN (item_price >= 0 AND item_cnt_day >= 0) IS NOT TRUE THEN 'negative_or_missing'
                WHEN year(date) NOT BETWEEN 2013 AND 2015 THEN 'outside_years'
                ELSE 'kept' END
    FROM ({TYPED_SALES}) WHERE {IS_READABLE}
)
SELECT outcome, count(judged.outcome) AS row_count
FROM (VALUES ('unreadable'), ('duplicate'), ('negative_or_missing'), ('outside_years'), ('kept'))
     AS outcomes (outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
"""

CLEANING_VARIANTS_COMPARED = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start,
       count(*) FILTER (legacy_units IS NULL) AS only_current,
       count(*) FILTER (current_units IS NULL) AS only_legacy,
       count(*) FILTER (changed) AS changed_rows,
       count(*) FILTER (NOT changed) AS same_rows,
       coalesce(sum(current_units), 0) AS current_units,
       coalesce(sum(legacy_units), 0) AS legacy_units
FROM (
    SELECT date, newer.item_cnt_day AS current_units, older.item_cnt_day AS legacy_units,
           newer.date_block_num <> older.date_block_num
           OR abs(newer.item_price - older.item_price) > 1e-6
           OR abs(newer.item_cnt_day - older.item_cnt_day) > 1e-6 AS changed
    FROM ({CLEAN_SALES}) AS newer
    FULL JOIN ({CLEAN_SALES_LEGACY}) AS older USING (date, shop_id, item_id)
)
GROUP BY 1
"""

DAILY_SALES = f"""
SELECT date, shop_id, item_id, CAST(date_block_num AS BIGINT) AS date_block_num,
       coalesce(sum(item_cnt_day), 0) AS item_cnt_day, avg(item_price) AS item_price
FROM ({PARSED_SALES}) WHERE {IS_READABLE} GROUP BY ALL
"""
