"""DuckDB SQL for the expected output of each streaming job once all input is processed."""

from shelfcast.queries.cleaning_sql import PARSED_SALES, UNCLIPPED_SALES
from shelfcast.queries.deliveries_sql import LEGACY_CONTRACT_FAILURES, TYPED_UPLOADS

STREAM_CLEAN_SALES = UNCLIPPED_SALES

STREAM_MONTHLY_SALES = f"""
SELECT shop_id, item_id, date_block_num, count(*) AS row_count,
       coalesce(sum(item_cnt_day), 0) AS item_cnt_month, avg(item_price) AS item_price
FROM ({PARSED_SALES})
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND date_block_num IS NOT NULL
GROUP BY ALL
"""

STREAM_ITEM_PRICE_STATE = f"""
SELECT item_id, last_date, prices[-1] AS last_price,
       coalesce(prices[-1] > prices[-2], false) AS price_increasing,
       list_min(prices) AS item_min_price, list_max(prices) AS item_max_price
FROM (
    SELECT item_id, max(date) AS last_date, list(item_price ORDER BY date, line_no) AS prices
    FROM ({PARSED_SALES})
    WHERE item_id IS NOT NULL AND date IS NOT NULL AND item_price > 0
    GROUP BY item_id
)
"""

STREAM_UPLOAD_GATE = f"""
SELECT upload_id, count(*) FILTER (NOT refused) AS accepted_lines,
       count(*) FILTER (refused) AS refused_lines,
       coalesce(sum(item_cnt_day) FILTER (NOT refused), 0) AS accepted_units
FROM (
    SELECT *, upload_line_no IN (SELECT upload_line_no FROM ({LEGACY_CONTRACT_FAILURES})) AS refused
    FROM ({TYPED_UPLOADS})
)
GROUP BY upload_id
"""
