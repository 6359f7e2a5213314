"""Column names shared by all jobs.

A *block* is a zero-based month index starting in January. A *pair* is a shop-item combination.
A *panel* has one row per pair and block.
"""

LINE = "line_no"
DATE = "date"
BLOCK = "date_block_num"
SHOP = "shop_id"
ITEM = "item_id"
CATEGORY = "item_category_id"
PRICE = "item_price"
DAY_UNITS = "item_cnt_day"
MONTH_UNITS = "item_cnt_month"

ITEM_NAME = "item_name"
CATEGORY_NAME = "item_category_name"
SHOP_NAME = "shop_name"

UPLOAD = "upload_id"
UPLOAD_LINE = "upload_line_no"
PAIR_ID = "pair_id"

ITEM_AVERAGE = "item_avg_sales_month_lag1"
PAIR_AVERAGE = "shop_item_avg_lag1"
LOG_LAG = "log_item_cnt_month_lag_1"
PRICE_CHANGE = "price_change"
PRICE_INCREASE = "price_increasing"
MIN_PRICE = "item_min_price"
MAX_PRICE = "item_max_price"
PRICE_RANGE = "price_range"

SHOP_ITEM_KEY = (SHOP, ITEM)
SALE_KEY = (DATE, SHOP, ITEM)
PANEL_KEY = (SHOP, ITEM, BLOCK)
GRID_KEY = (BLOCK, SHOP, ITEM)
MEASURES = (PRICE, DAY_UNITS)

SALES_FIELDS = (DATE, BLOCK, SHOP, ITEM, PRICE, DAY_UNITS)
DAILY_FIELDS = (DATE, SHOP, ITEM, BLOCK, DAY_UNITS, PRICE)
LABELS = (ITEM_NAME, CATEGORY, CATEGORY_NAME, SHOP_NAME)
SHOP_ATTRIBUTES = ("city", "type_of_shop")
CALENDAR_COLUMNS = ("season", "month_sin", "month_cos")
PRICE_RANGE_COLUMNS = (MIN_PRICE, MAX_PRICE, PRICE_RANGE)


def lag_name(offset: int, column: str = MONTH_UNITS) -> str:
    """Return the column name for ``column`` lagged by ``offset`` months."""
    return f"{column}_lag_{offset}"


def median_name(window: int) -> str:
    """Return the column name for the rolling median over the previous ``window`` months."""
    return f"rolling_median_{window}"
