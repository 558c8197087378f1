"""Tests for upserting a change feed into the exported orders."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from orderlens.operators import sparse
from orderlens.plans.orders import ORDER_COLUMNS
from orderlens.plans.updates import current_orders
from tests.support import assert_rows, create_marketplace


@pytest.mark.parametrize("broadcast_keys", [10, 0], ids=["few updates", "many updates"])
def test_orders_without_updates_are_not_shuffled(
    spark, configure, monkeypatch, broadcast_keys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(sparse, "MAX_BROADCAST_KEYS", broadcast_keys)
    null_orders_df = spark.range(0, 1000, numPartitions=1).withColumns(
        dict.fromkeys(ORDER_COLUMNS, lit(None).cast("string"))
    )
    orders_df = null_orders_df.withColumn(
        "order_id", nullif(col("id"), lit(0)).cast("string")
    ).drop("id")
    update = {
        "update_id": 1,
        "updated_at": datetime(2018, 10, 1),
        "order_id": "7",
        "order_status": "delivered",
    }
    current_df = current_orders(
        orders_df,
        create_marketplace(spark, order_updates=[update] * 2)["order_updates"],
    )
    partition_counts_df = (
        current_df.withColumn("task", spark_partition_id())
        .groupBy("task", "order_status")
        .count()
    )
    assert_rows(partition_counts_df.drop("task"), [(None, 999), ("delivered", 1)])
