"""DuckDB SQL for the expected table contents after incremental updates."""

from shelfcast.queries.cleaning_sql import CLEAN_SALES_LEGACY, IS_READABLE
from shelfcast.queries.deliveries_sql import TYPED_UPLOADS
from shelfcast.queries.features_sql import BUILD_FEATURES

MERGE_UPLOADS_INTO_SALES = f"""
SELECT * FROM (
    SELECT *, CAST(NULL AS BIGINT) AS upload_line_no FROM ({CLEAN_SALES_LEGACY})
    UNION ALL
    SELECT date, shop_id, item_id, date_block_num, item_cnt_day, item_price, upload_line_no
    FROM ({TYPED_UPLOADS})
    WHERE {IS_READABLE} AND item_price >= 0 AND item_cnt_day >= 0
      AND year(date) BETWEEN 2013 AND 2015
)
QUALIFY row_number() OVER (PARTITION BY date, shop_id, item_id
                           ORDER BY upload_line_no NULLS FIRST) = 1
"""

MONTHLY_SALES_UPSERT = f"""
SELECT shop_id, item_id, date_block_num, sum(item_cnt_day) AS item_cnt_month,
       avg(item_price) AS item_price, count(*) AS day_count,
       CASE count(upload_line_no) WHEN 0 THEN 'stored' WHEN count(*) THEN 'inserted'
                                  ELSE 'updated' END AS origin
FROM ({MERGE_UPLOADS_INTO_SALES}) GROUP BY shop_id, item_id, date_block_num
"""

FEATURES_MONTHLY_REFRESH = BUILD_FEATURES
