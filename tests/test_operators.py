"""Tests for the distributed operators against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, floor, greatest, lit

from orderlens.operators.clipping import sigma_clip
from orderlens.operators.components import connected_components
from orderlens.operators.cooccurrence import find_candidate_pairs, find_frequent_pairs
from orderlens.operators.grouping import fill_domain, pivot_table
from orderlens.operators.quantiles import count_above_quantile, histogram, quantile
from orderlens.operators.ranking import with_running_sums, top_k, with_range_blocks
from orderlens.operators.regression import (
    fit_lines,
    fit_least_squares,
    fit_two_way_effects,
)
from orderlens.operators.sampling import stratified_sample
from tests.brute_force import clip, fit_ridge_effects
from tests.support import assert_rows, create_df, collect_sorted_rows


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.mark.parametrize("block_width", [None, 1, 7, 10_000])
def test_quantiles_match_numpy_for_any_block_width(spark, rng, block_width):
    groups = {
        "hot": [rng.randint(-60, 60) for _ in range(400)],
        None: [1, 2, 3, 10],
        "one": [5],
        "flat": [4] * 9,
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("unknown", None)]
    probs = (0, 0.25, 0.5, 0.99, 1)
    result = (
        histogram(
            create_df(spark, "key string, value int", rows),
            "value",
            ["key"],
            block_width,
        )
        .groupBy("key")
        .agg(*(quantile("value", q) for q in probs), count_above_quantile(0.9))
    )
    assert_rows(
        result,
        [
            (
                key,
                *np.quantile(values, probs).tolist(),
                int((np.array(values) > np.quantile(values, 0.9)).sum()),
            )
            for key, values in groups.items()
        ],
    )


def test_quantile_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantile("value", 99)


def test_running_sums_accumulate_across_blocks_with_ties(spark, rng, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(f"id{i:03d}", rng.choice([0, 0, rng.randint(-5, 90)])) for i in range(300)]
    order_by = (desc("amount"), "id")
    blocked_df = with_range_blocks(
        create_df(spark, "id string, amount int", rows), "block", *order_by
    )
    result = with_running_sums(blocked_df, ["amount"], order_by, "block").select(
        "id", "amount_through", "amount_total"
    )

    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    sums = np.cumsum([amount for _, amount in sorted_rows]).tolist()
    assert_rows(
        result,
        [
            (row_id, running_sum, sums[-1])
            for (row_id, _), running_sum in zip(sorted_rows, sums)
        ],
    )
    assert blocked_df.groupBy("block").count().agg(F.max("count")).first()[0] < 60


def test_top_k_breaks_ties_by_secondary_sort_columns(spark):
    df = create_df(
        spark, "name string, n int", [("c", 5), ("a", None), ("d", 9), ("b", 5)]
    )
    assert [tuple(row) for row in top_k(df, 2, desc("n"), "name").collect()] == [
        ("d", 9, 1),
        ("b", 5, 2),
    ]


def test_fill_domain_adds_missing_labels_and_drops_unlisted_labels(spark):
    counts = create_df(spark, "label string, n int", [("b", 2), ("z", 9), (None, 1)])
    assert_rows(fill_domain(counts, "label", ["a", "b"]), [("a", 1, None), ("b", 2, 2)])


def test_pivot_table_groups_unlisted_and_null_values_as_other(spark):
    rows = [("a", 2017, 1), ("a", None, 2), ("a", 1999, 4), (None, 2017, 8)]
    result = pivot_table(
        create_df(spark, "row string, year int, n int", rows),
        ["row"],
        "year",
        [2017, 2018],
        "n",
    )
    assert result.columns == ["row", "2017", "2018", "other", "Total"]
    assert_rows(result, [("a", 1, None, 6, 7)])


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark):
    sizes = {"hot": 3000, None: 50, "small": 3}
    rows = [
        (stratum, f"{stratum}-{i}")
        for stratum, size in sizes.items()
        for i in range(size)
    ]

    def draw_sample(df, seed=0):
        return collect_sorted_rows(
            stratified_sample(
                df, "stratum", "id", lambda size: greatest(size / 10, lit(20)), seed
            )
        )

    df = create_df(spark, "stratum string, id string", rows)
    sample = draw_sample(df)
    sample_counts = Counter((stratum, weight) for stratum, _, weight in sample)
    assert sample_counts == {("hot", 10): 300, (None, 2.5): 20, ("small", 1): 3}
    assert (
        draw_sample(
            create_df(spark, "stratum string, id string", rows[::-1]).repartition(5)
        )
        == sample
    )
    assert draw_sample(df, seed=1) != sample


def test_connected_components_on_chain_star_and_random_graphs(spark, rng):
    edges = [(f"chain{i:04d}", f"chain{i + 1:04d}") for i in range(1500)]
    edges += [("hub", f"a-spoke{i}") for i in range(700)]
    edges += [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(170)]
    edges += [*edges[:50], ("alone", "alone"), ("half", None)]

    components: dict[str, set] = {}
    for src, dst in edges:
        if dst not in (None, src):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    result = connected_components(
        create_df(spark, "x string, y string", edges).repartition(4), "x", "y"
    )
    assert_rows(
        result,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


@pytest.mark.parametrize(("min_baskets", "slice_size"), [(2, 4), (3, 256)])
def test_frequent_pairs_match_brute_force_counts(spark, rng, min_baskets, slice_size):
    sizes = [60, 40, 40, 25] + [rng.randint(1, 5) for _ in range(80)]
    baskets = [sorted(rng.sample(range(70), size)) for size in sizes]
    df = create_df(
        spark,
        "basket int, item int",
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [(*pair, n) for pair, n in pair_counts.items() if n >= min_baskets]
    assert_rows(find_frequent_pairs(df, min_baskets, slice_size), expected)


def test_frequent_pairs_count_huge_basket_without_enumerating_all_pairs(spark):
    items = spark.range(200_000).withColumnRenamed("id", "item")
    two_item_baskets = items.withColumn("basket", floor(col("item") / 2))
    pairs = find_frequent_pairs(
        two_item_baskets.unionByName(items.withColumn("basket", lit(-1)))
    )
    assert_rows(
        pairs.groupBy(col("item_b") - col("item_a"), "n_baskets").count(),
        [(1, 2, 100_000)],
    )


def test_no_candidate_pairs_when_baskets_share_at_most_one_item(spark):
    cells = spark.range(200 * 200).withColumnRenamed("id", "item")
    grid_baskets = cells.withColumn(
        "basket", explode(array(floor(cells.item / 200), -1 - cells.item % 200))
    )
    candidates, _ = find_candidate_pairs(grid_baskets)
    assert candidates.isEmpty()


def test_candidate_pair_count_is_bounded_for_identical_large_baskets(spark):
    df = spark.range(20 * 50).selectExpr("id div 50 as basket", "id % 50 as item")
    candidates, _ = find_candidate_pairs(df)
    assert candidates.count() <= 20 * 1225
    assert_rows(find_frequent_pairs(df).groupBy("n_baskets").count(), [(20, 1225)])


@pytest.mark.parametrize("resolution", [2, 1024])
def test_sigma_clip_matches_brute_force_at_any_resolution(spark, rng, resolution):
    groups = {
        "heavy tail": [int(rng.lognormvariate(8, 1.3)) for _ in range(900)],
        "both tails": [rng.randint(-50, 50) for _ in range(200)]
        + [-9000, 700, 700, 10**11],
        "exactly three deviations": [0] * 9 + [10],
        "just beyond": [0] * 10 + [10],
        "peeled one by one": [0] * 20 + [4**power for power in range(18)],
        "flat": [7] * 5,
        "single": [3],
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        (None, 1),
        ("flat", None),
    ]
    expected = []
    for name, values in groups.items():
        inliers, n_passes = clip(values)
        expected.append(
            (
                name,
                len(values),
                n_passes,
                len(inliers),
                sum(inliers),
                min(inliers),
                max(inliers),
            )
        )
    df = create_df(spark, "name string, x bigint", rows)
    assert_rows(sigma_clip(df, "name", col("x"), resolution=resolution), expected)


def test_least_squares_is_exact_and_detects_collinear_features(spark, rng):
    points = [(rng.randint(-9, 9) * 3, rng.randint(0, 10**9)) for _ in range(30)]
    df = create_df(
        spark,
        "a bigint, b bigint, y bigint",
        [(a, b, 4 + a // 3 - 2 * b) for a, b in points],
    )
    a, b, y = map(col, "aby")
    fit = fit_least_squares(df, y, [a, b])
    assert (fit.coefficients, fit.n_rows) == ([4, Fraction(1, 3), -2], 30)
    assert fit_least_squares(df, y, [a, b, a - b + 1]).coefficients is None
    assert fit_least_squares(df.limit(0), y, [a]).coefficients is None


def test_fit_lines_is_numerically_stable_for_perfect_fit_far_from_origin(spark):
    perfect_fit = [
        ("perfect", x, 3, 1000 * x - 5, 0.0) for x in (45.0, 45.5, 46.25, 47.0)
    ]
    insufficient = [
        ("two weights", x, 1, y, 0.0) for x, y in ((1.0, 2.0), (1.0, 3.0), (2.0, 9.0))
    ]
    points = create_df(
        spark,
        "name string, x double, n int, y double, y_variance double",
        perfect_fit + insufficient,
    )
    assert_rows(
        fit_lines(points, "name"),
        [("perfect", 12, -5.0, 1000.0, 0.0), ("two weights", 3, None, None, None)],
    )


def test_two_way_effects_match_dense_ridge_solution(spark, rng):
    units = ["hot"] * 25 + [f"u{i}" for i in range(25)]
    rows = [
        (rng.choice(units), rng.choice("aaabcdA"), rng.randint(-3, 60))
        for _ in range(900)
    ]
    rows += [("apart", 'an "island"', 200)] * 3
    result = fit_two_way_effects(
        create_df(spark, "unit string, level string, y int", rows),
        "y",
        "unit",
        "level",
        10.0,
    )
    expected = fit_ridge_effects(rows, ("unit", "level"), penalty=10.0)
    assert {
        (factor, name): adjusted for factor, name, _, adjusted in result.collect()
    } == pytest.approx(expected)

    expected_counts = defaultdict(int)
    for unit, level, _ in rows:
        expected_counts["unit", unit] += 1
        expected_counts["level", level] += 1
    assert {
        (factor, name): n for factor, name, n, _ in result.collect()
    } == expected_counts
