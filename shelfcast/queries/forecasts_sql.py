"""DuckDB SQL for the baseline backtest. The fitted models are tested against NumPy instead."""

from shelfcast.queries.features_sql import ACTIVE_PAIR_GRID, KEY, PAIR_HISTORY_FEATURES

BASELINE_BACKTEST = f"""
SELECT date_block_num, count(*) AS pair_count,
       sqrt(avg(pow(item_cnt_month - item_cnt_month_lag_1, 2))) AS rmse_lag_1,
       sqrt(avg(pow(item_cnt_month - item_cnt_month_lag_12, 2))) AS rmse_lag_12,
       sqrt(avg(pow(item_cnt_month - rolling_median_3, 2))) AS rmse_median_3,
       sqrt(avg(pow(item_cnt_month - rolling_median_6, 2))) AS rmse_median_6
FROM ({ACTIVE_PAIR_GRID}) JOIN ({PAIR_HISTORY_FEATURES}) USING ({KEY})
GROUP BY date_block_num
"""
