"""Tests that approximate aggregates and the stratified sample stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from orderlens.jobs.queries import dashboard_sample_extract
from orderlens.plans import estimates, queries
from orderlens.sources.schemas import CATEGORY_COLUMN
from tests.support import select


def assert_near_quantile(estimate, values, q):
    n = len(values)
    assert estimate in values
    assert sum(value < estimate for value in values) <= (q + 0.001) * n + 1
    assert sum(value <= estimate for value in values) >= (q - 0.001) * n - 1


def test_approx_quantiles(spark, data_dir):
    rows = queries.approx_numeric_quantiles(spark, data_dir).collect()
    assert [row[:2] for row in rows] == [
        (measure, p) for measure in estimates.ESTIMATED_MEASURES for p in (50, 90, 99)
    ]
    for measure, percentile, n, estimate in rows:
        values = [
            value
            for (value,) in select(
                f"SELECT {measure} FROM fact WHERE {measure} IS NOT NULL", data_dir
            )
        ]
        assert n == len(values)
        if values:
            assert_near_quantile(estimate, values, percentile / 100)
        else:
            assert estimate is None


def test_approx_quantiles_stay_accurate_after_merging_many_sketches(spark):
    n_rows = 1_000_003
    permuted_df = spark.range(0, n_rows, numPartitions=32).selectExpr(
        f"id * 7919 % {n_rows} AS x"
    )
    for _, percentile, _, estimate in estimates.approx_numeric_quantiles(
        permuted_df, ["x"]
    ).collect():
        assert abs(estimate / n_rows - percentile / 100) < 0.001


def test_category_outliers_have_approx_thresholds_and_exact_counts(spark, data_dir):
    revenue_sql = f"SELECT {CATEGORY_COLUMN}, list(Total_Revenue) FROM fact WHERE {CATEGORY_COLUMN} NOTNULL GROUP BY 1"
    revenues_by_category = dict(select(revenue_sql, data_dir))
    rows = queries.approx_category_outliers(spark, data_dir).collect()
    assert sorted(row[CATEGORY_COLUMN] for row in rows) == sorted(revenues_by_category)
    for category, n_orders, threshold, n_outliers in rows:
        assert_near_quantile(threshold, revenues_by_category[category], 0.99)
        assert n_orders == len(revenues_by_category[category])
        assert n_outliers == sum(
            value > threshold for value in revenues_by_category[category]
        )


def test_approx_distinct_buyers(spark, data_dir):
    exact_rows = select(
        """SELECT coalesce(customer_state, '(all)'), coalesce(Period, '(all)'),
                  count(*), count(DISTINCT customer_unique_id)
           FROM fact WHERE customer_state NOTNULL AND Period NOTNULL AND customer_unique_id NOTNULL
           GROUP BY CUBE (customer_state, Period)""",
        data_dir,
    )
    approx_rows = sorted(queries.approx_distinct_buyers(spark, data_dir).collect())
    assert [row[:3] for row in approx_rows] == [row[:3] for row in sorted(exact_rows)]
    for row, (*_, n_buyers) in zip(approx_rows, sorted(exact_rows)):
        assert abs(row.approx_buyers - n_buyers) <= max(0.05 * n_buyers, 1)


def assert_heavy_hitters(approx_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        key for key, n in exact_counts.items() if n >= 0.005 * total
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert (
            exact_counts[key] >= 0.004 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )


@pytest.mark.parametrize("column", ["seller_id", "product_id"])
def test_heavy_hitters(spark, data_dir, column):
    exact_counts = dict(
        select(
            f"SELECT {column}, count(*) FROM order_items WHERE {column} NOTNULL GROUP BY 1",
            data_dir,
        )
    )
    rows = queries.approx_heavy_keys(spark, data_dir).collect()
    assert_heavy_hitters(
        {row.id: row.approx_lines for row in rows if row.column_name == column},
        exact_counts,
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    hot_key_counts = {"third": 200_000, "just enough": 3000, "too few": 2399}
    n_singleton_keys = 600_000 - sum(hot_key_counts.values())
    keys_df = spark.range(n_singleton_keys).select(
        col("id").cast("string").alias("key")
    )
    for key, n in {**hot_key_counts, None: 50_000}.items():
        keys_df = keys_df.union(spark.range(n).select(lit(key)))
    rows = estimates.approx_heavy_keys(keys_df.repartition(8), ["key"]).collect()
    assert_heavy_hitters(
        {row.id: row.approx_lines for row in rows},
        hot_key_counts | dict.fromkeys(map(str, range(n_singleton_keys)), 1),
    )


def test_stratified_sample_has_expected_size_and_weights_per_state(spark, data_dir):
    orders = select(
        "SELECT DISTINCT order_id, customer_state, Is_Late FROM fact", data_dir
    )
    sample = dashboard_sample_extract(spark, data_dir).collect()
    assert len({row.order_id for row in sample}) == len(sample)
    assert {row[:3] for row in sample} <= set(orders)

    weights_by_state = defaultdict(list)
    for row in sample:
        weights_by_state[row.customer_state].append(row.weight)
    for state, stratum_size in Counter(state for _, state, _ in orders).items():
        sample_size = min(stratum_size, max(30, math.ceil(stratum_size / 20)))
        assert weights_by_state[state] == [stratum_size / sample_size] * sample_size

    if sample:
        estimated_late_orders = sum(row.weight for row in sample if row.Is_Late == 1)
        assert abs(
            estimated_late_orders - sum(is_late == 1 for *_, is_late in orders)
        ) / len(orders) <= 2 / math.sqrt(len(sample))
