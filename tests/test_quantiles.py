"""Tests that exact quantiles match NumPy and approximations stay within their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfcast.operators.cleaning import winsorize
from shelfcast.operators.profiling import box_stats
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.sketches import grid_size_estimates
from shelfcast.queries import cleaning, cleaning_sql, features, quality
from tests.comparison import connect_duckdb, collect_sorted_rows

RNG = np.random.default_rng(5)
SAMPLES = {
    "one value": [4.0],
    "mostly one value": [1.0] * 900 + list(RNG.normal(1, 0.01, 100)),
    "both signs and zeros": [0.0, -0.0] * 50 + list(RNG.normal(0, 3, 500)),
    "all magnitudes": list(
        RNG.choice([-1, 1], 500) * 10 ** RNG.uniform(-320, 300, 500)
    ),
    "neighbouring doubles": [
        1000.5,
        *(1000 + step * math.ulp(1000.0) for step in range(2000)),
    ],
    "nested clusters": [
        7 + 10.0**-depth * x for depth in range(2, 15) for x in RNG.random(80)
    ],
}


@pytest.mark.parametrize("values", SAMPLES.values(), ids=SAMPLES)
def test_exact_quantiles_match_numpy(table, values):
    probabilities = [0, 0.01, 0.25, 0.5, 0.777, 0.99, 1]
    df = table("x double", *zip([*values, None, math.nan])).repartition(3)
    quantiles = exact_quantiles(df, ["x"], probabilities)["x"]
    assert quantiles == np.quantile(values, probabilities).tolist()


def test_exact_quantiles_handle_infinities(table):
    df = table("x double", *zip([-math.inf, 1.0, 2.0, 3.0, math.inf]))
    quantiles = exact_quantiles(df, ["x"], [0.1, 0.25, 0.5, 0.9])
    assert quantiles == {"x": [-math.inf, 1.0, 2.0, math.inf]}


def test_winsorize_interpolates_and_preserves_nulls(table):
    df = table("x double", *zip([1.0, 5.0, 2.0, 9.0, 4.0, None]))
    clipped = [x for (x,) in collect_sorted_rows(winsorize(df, ["x"]))]
    assert clipped == pytest.approx([None, 1.04, 2, 4, 5, 8.84])
    approx_clipped = [
        x for (x,) in collect_sorted_rows(winsorize(df, ["x"], 0.3, 0.7, exact=False))
    ]
    assert approx_clipped == [None, 2, 2, 4, 5, 5]


def test_box_stats_match_hand_computed_values(table):
    df = table("x int, none double", *((x, None) for x in (1, 2, 3, 4, 100)))
    assert collect_sorted_rows(box_stats(df, ["x", "none"])) == [
        ("none", 0, None, None, None, None, None, 0),
        ("x", 5, 2, 3, 4, 1, 4, 1),
    ]


def assert_rank_is_close(estimate, sorted_values, probability, relative_error):
    count = len(sorted_values)
    min_rank = max(math.floor((probability - relative_error) * count), 1)
    max_rank = min(math.ceil((probability + relative_error) * count) + 1, count)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_clip_bounds_are_within_rank_tolerance(spark, folder):
    unclipped_pdf = connect_duckdb(folder).sql(cleaning_sql.UNCLIPPED_SALES).df()
    bounds = collect_sorted_rows(cleaning.approx_clip_bounds(spark, folder))
    assert [(percentile, count) for _, percentile, count, _ in bounds] == [
        (1, len(unclipped_pdf)),
        (99, len(unclipped_pdf)),
    ] * 2
    for column, percentile, _, bound in bounds:
        assert_rank_is_close(
            bound, sorted(unclipped_pdf[column]), percentile / 100, 0.001
        )


def test_approx_category_quartiles_are_within_rank_tolerance(spark, folder):
    sales_pdf = (
        connect_duckdb(folder)
        .sql("FROM sales_train JOIN item_catalog USING (item_id)")
        .df()
    )
    groups = sales_pdf.dropna(subset="item_price").groupby(
        ["item_category_id", "date_block_num"]
    )
    prices_by_group = groups["item_price"].agg(sorted).to_dict()
    estimates = collect_sorted_rows(
        quality.approx_category_price_quartiles(spark, folder)
    )
    assert [row[:3] for row in estimates] == [
        (*key, len(prices)) for key, prices in prices_by_group.items()
    ]
    for category, block, _, *quartiles in estimates:
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert_rank_is_close(
                quartile, prices_by_group[category, block], probability, 0.01
            )


def test_small_grid_size_estimates_are_exact(spark, folder):
    sales = connect_duckdb(folder).sql(
        "SELECT date_block_num, shop_id, item_id FROM sales_train"
    )
    cells = {cell for cell in sales.fetchall() if None not in cell}
    assert collect_sorted_rows(features.approx_grid_size(spark, folder)) == [
        (
            block,
            len({item for sale_block, _, item in cells if sale_block == block}),
            len({tuple(pair) for sale_block, *pair in cells if sale_block == block}),
            len({tuple(pair) for sale_block, *pair in cells if sale_block <= block}),
        )
        for block in sorted({cell[0] for cell in cells})
    ]


def test_large_grid_size_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    sales_df = spark.range(150_000).selectExpr(
        "int(id div 50000) AS date_block_num", "1L AS shop_id", "id % 100000 AS item_id"
    )
    estimates = collect_sorted_rows(grid_size_estimates(sales_df))
    exact_counts = [
        (block, 50_000, 50_000, 100_000 if block else 50_000) for block in range(3)
    ]
    np.testing.assert_allclose(estimates, exact_counts, rtol=0.03)
    assert (
        collect_sorted_rows(
            grid_size_estimates(sales_df.union(sales_df).repartition(7))
        )
        == estimates
    )
