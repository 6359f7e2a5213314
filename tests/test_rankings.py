"""Tests for rankings, assortments and pivots on a retail dataset small enough to verify by hand.

The data includes duplicate shop and category names, null labels and unmatched foreign keys.
"""

from __future__ import annotations

import math

import pytest

from shelfcast.queries import exploration
from shelfcast.sources import tables
from tests import made_up
from tests.comparison import collect_sorted_rows

SHOPS = [(1, "North"), (2, "North"), (3, "south"), (4, None), (5, "Unused")]
CATEGORIES = [(10, "Games"), (11, "Games"), (12, "books"), (13, None)]
ITEMS = [
    (1, "Chess", 10),
    (2, "Go", 11),
    (3, "Atlas", 12),
    (4, None, 13),
    (5, "Unsold", 12),
]
# Columns: date, shop_id, item_id, item_price, item_cnt_day.
SALES = [
    ("1.1.2013", 1, 1, 10.0, 2.0),
    ("1.1.2014", 1, 1, 20.0, 4.0),
    ("1.2.2013", 2, 2, 30.0, -1.0),
    ("1.2.2013", 2, 3, math.nan, math.nan),
    ("1.3.2013", 3, 3, 20.0, 5.0),
    ("no date", 4, 4, 70.0, 7.0),
    ("1.3.2013", 9, 99, 1.0, None),
]


def months(**means):
    return tuple(means.get(f"m{month}", 0) for month in range(1, 13))


EXPECTED = {
    "top_categories": [(1, "Games", 5), (2, "books", 5)],
    "top_categories_by_price": [(1, "Games", 20), (2, "books", 20)],
    "top_items_labelled": [
        (1, 4, 7, None, 13, None),
        (2, 1, 6, "Chess", 10, "Games"),
        (3, 3, 5, "Atlas", 12, "books"),
        (4, 99, 0, None, None, None),
        (5, 2, -1, "Go", 11, "Games"),
    ],
    "best_and_worst_sellers": [
        ("item", "bottom", 1, 2, "Go", -1),
        ("item", "bottom", 2, 3, "Atlas", 5),
        ("item", "bottom", 3, 1, "Chess", 6),
        ("item", "top", 1, 1, "Chess", 6),
        ("item", "top", 2, 3, "Atlas", 5),
        ("item", "top", 3, 2, "Go", -1),
        ("shop", "bottom", 1, 2, "North", -1),
        ("shop", "bottom", 2, 3, "south", 5),
        ("shop", "bottom", 3, 1, "North", 6),
        ("shop", "top", 1, 1, "North", 6),
        ("shop", "top", 2, 3, "south", 5),
        ("shop", "top", 3, 2, "North", -1),
    ],
    "shop_totals": [(1, "North", 5), (2, "south", 5)],
    "shop_stats": [
        (1, 4, 7, None),
        (2, 3, 5, None),
        (3, 1, 3, math.sqrt(2)),
        (4, 2, -1, None),
        (5, 9, None, None),
    ],
    "category_shop_pivot": [
        (10, "North", 6),
        (10, "south", 0),
        (11, "North", -1),
        (11, "south", 0),
        (12, "North", 0),
        (12, "south", 5),
    ],
    "category_month_pivot": [
        (10, *months(m1=3)),
        (11, *months(m2=-1)),
        (12, *months(m3=5)),
    ],
    "shop_assortment": [
        ("North", 10, "Games", 1),
        ("North", 11, "Games", 1),
        ("North", 12, "books", 2),
        ("south", 12, "books", 2),
    ],
    "assortment_gap": [("south", "Games", 1)],
    "top_categories_per_shop": [
        ("North", 1, "Games", 5),
        ("North", 2, "books", 0),
        ("south", 1, "books", 5),
    ],
    "shop_profile_features": [
        (1, 1, 6, "Games", 6, False),
        (2, 3, 0, "books", 0, True),
        (3, 3, 5, "books", 5, False),
        (4, 4, 7, None, None, False),
        (9, 99, 0, None, None, False),
    ],
}


@pytest.fixture(scope="module")
def small_chain(tmp_path_factory):
    rows_by_table = {
        tables.SALES: [
            (line_no, date, 0, *sale) for line_no, (date, *sale) in enumerate(SALES)
        ],
        tables.ITEMS: ITEMS,
        tables.CATEGORIES: CATEGORIES,
        tables.SHOPS: SHOPS,
    }
    return made_up.write_tables(tmp_path_factory.mktemp("small-chain"), rows_by_table)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, small_chain, name):
    assert (
        collect_sorted_rows(getattr(exploration, name)(spark, small_chain))
        == EXPECTED[name]
    )
