"""Tests for data skew: a hot key must not change results or unbalance tasks."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    input_file_name,
    lit,
    md5,
    spark_partition_id,
    when,
)

from orderlens.operators import skew
from orderlens.operators.joins import lookup_join, union_by_name
from orderlens.operators.skew import filter_by_keys, skew_join
from orderlens.plans.fact import order_fact, sold_lines, stage_row_counts, with_product
from orderlens.sources.fact_store import write_fact
from orderlens.sources.schemas import CATEGORY_COLUMN
from orderlens.sources.tables import ParquetTables
from orderlens.sql_equivalents import sql_equivalent
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    create_marketplace,
    collect_sorted_rows,
)

COPIES = 40_000


@pytest.fixture(autouse=True)
def as_if_huge(configure):
    """Simulate large tables by scaling down the AQE thresholds and disabling automatic broadcast joins."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )


@pytest.fixture(scope="module")
def copies_dir(spark, awkward_dir, tmp_path_factory):
    """Write the edge-case tables with one order and one of its lines duplicated `COPIES` times."""
    output_dir = tmp_path_factory.mktemp("copies")
    for name, df in ParquetTables(spark, awkward_dir).items():
        if name in ("market_orders", "order_items"):
            row = df.filter("order_id = 'o000'").first()
            values = (
                lit(value).cast(dtype) for value, (_, dtype) in zip(row, df.dtypes)
            )
            df = df.union(spark.range(COPIES).select(*values)).repartition(16)
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture
def tables(spark, copies_dir, configure):
    configure({"spark.sql.files.minPartitionNum": "16"})
    return ParquetTables(spark, copies_dir)


def get_max_partition_share(df, partition_expr=None):
    """Return the fraction of rows in the largest Spark partition, or the largest `partition_expr` group if given."""
    partition_ids = df.select(
        (spark_partition_id() if partition_expr is None else partition_expr).alias(
            "part"
        )
    )
    sizes = [size for _, size in partition_ids.groupBy("part").count().collect()]
    return max(sizes) / sum(sizes)


def test_duplicate_orders_are_preserved_and_balanced_across_partitions(
    tables, copies_dir
):
    fact = order_fact(tables)
    count_sql = f"SELECT *, count(*) AS count FROM ({sql_equivalent('order_fact')}) GROUP BY ALL"
    assert_matches_sql(fact.groupBy(fact.columns).count(), count_sql, copies_dir)
    assert_matches_sql(
        stage_row_counts(tables), sql_equivalent("stage_row_counts"), copies_dir
    )
    assert get_max_partition_share(fact) < 0.2


def test_skewed_month_partition_is_written_by_multiple_tasks(spark, tables, tmp_path):
    write_fact(
        order_fact(tables, ["order_id", "Purchase_Year", "Purchase_Month_Num"]),
        str(tmp_path),
    )
    assert (
        get_max_partition_share(spark.read.parquet(str(tmp_path)), input_file_name())
        < 0.7
    )


def test_duplicate_order_lines_are_balanced_across_partitions(tables):
    assert get_max_partition_share(sold_lines(tables)) < 0.3


@pytest.mark.parametrize(("customer", "state"), [("regular", "XA"), (None, None)])
def test_orders_with_hot_or_null_customer_key_are_balanced_across_partitions(
    spark, customer, state
):
    tables = create_marketplace(
        spark, market_customers=[{"customer_id": "regular", "customer_state": "XA"}]
    )
    ids = col("id").cast("string").alias("order_id"), lit(customer).cast(
        "string"
    ).alias("customer_id")
    tables["market_orders"] = union_by_name(
        [tables["market_orders"], spark.range(0, COPIES, numPartitions=16).select(*ids)]
    )
    fact = order_fact(tables, ["customer_state"])
    assert_rows(fact.groupBy("customer_state").count(), [(state, COPIES)])
    assert get_max_partition_share(fact) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("partner", ["o000", "o001"])
def test_skew_join_matches_regular_join(spark, tables, how, partner):
    left = tables["order_items"]
    right = create_df(spark, "order_id string, n int", [(partner, 1), (partner, 2)])
    result = skew_join(left, right, "order_id", how)
    expected = left.join(right, "order_id", how)
    assert_rows(
        result.groupBy(result.columns).count(),
        collect_sorted_rows(expected.groupBy(expected.columns).count()),
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_filter_by_keys_broadcasts_only_within_key_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", limit)
    (filtered_df,) = filter_by_keys([spark.range(10)], spark.range(8, 11))
    assert_rows(filtered_df, [(8,), (9,)])
    assert (
        "Broadcast" in filtered_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def create_skewed_marketplace(spark, hot_key):
    """Create synthetic single-line orders; a third use `hot_key` as their product, seller, customer and zip prefix."""
    base_df = spark.range(0, 90_000, numPartitions=16)
    unique_id = md5(col("id").cast("string"))
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(unique_id)
    dim_df = base_df.filter("id % 3 > 0 or id = 0")
    skewed_tables = {
        "market_orders": base_df.select(unique_id, key).toDF("order_id", "customer_id"),
        "order_items": base_df.select(unique_id, key, key).toDF(
            "order_id", "product_id", "seller_id"
        ),
        "products": dim_df.select(key, lit("tea")).toDF(
            "product_id", "product_category_name"
        ),
        "sellers": dim_df.select(key, key).toDF("seller_id", "seller_zip_code_prefix"),
        "market_customers": dim_df.select(key, key).toDF(
            "customer_id", "customer_zip_code_prefix"
        ),
    }
    tables = create_marketplace(
        spark, category_translation=[{"product_category_name": "tea"}]
    )
    return tables | {
        name: union_by_name([tables[name], df]) for name, df in skewed_tables.items()
    }


@pytest.mark.parametrize("hot", ["hot", None])
@pytest.mark.parametrize(
    "column",
    ["product_weight_g", CATEGORY_COLUMN, "seller_state", "customer_zip_code_prefix"],
)
def test_single_column_fact_stays_balanced_with_skewed_join_keys(spark, column, hot):
    assert (
        get_max_partition_share(
            order_fact(create_skewed_marketplace(spark, hot), [column])
        )
        <= 0.1
    )


def get_skew_join_keys(df):
    df.collect()
    return re.findall(
        r"Join\(skew=true\) \[(\w+)#",
        df._jdf.queryExecution().executedPlan().toString(),
    )


def create_skewed_order_lines(spark):
    product_id = when(col("id") % 3 == 0, "p00").otherwise(col("id").cast("string"))
    return spark.range(0, 300_000, numPartitions=16).select(
        product_id.alias("product_id"), F.hash("id").alias("amount")
    )


def test_aqe_splits_skewed_partition_for_hot_product(spark, tables):
    enriched_df = with_product(tables, create_skewed_order_lines(spark))
    assert "product_id" in get_skew_join_keys(
        enriched_df.agg(F.sum("amount"), F.sum("product_weight_g"))
    )


def test_aqe_splits_skewed_lookup_join_between_aggregations_on_join_key(spark):
    lines = create_skewed_order_lines(spark)
    joined_df = lookup_join(
        lines,
        lines.groupBy("product_id").agg(avg("amount").alias("mean")),
        "product_id",
    )
    above_mean_counts = joined_df.groupBy("product_id").agg(
        count_if(col("amount") > col("mean")).alias("n")
    )
    assert get_skew_join_keys(above_mean_counts.agg(F.max("n"))) == ["product_id"]
