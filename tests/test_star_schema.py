"""Tests for the surrogate keys that join the sales fact table to its dimensions."""

import pytest
from pyspark.sql.functions import length

from orderlens.jobs import star_schema
from orderlens.jobs.star_schema import (
    DIMENSIONS,
    SALES_TABLE,
    denormalize_sales,
    publish_star_schema,
)
from tests.support import assert_rows, create_marketplace


@pytest.mark.parametrize("ids_collide", [False, True])
def test_sales_join_dimensions_on_unique_integer_surrogate_keys(
    spark, tmp_path, monkeypatch, ids_collide
):
    original_key_fn = star_schema._key
    if ids_collide:
        monkeypatch.setattr(
            star_schema,
            "_key",
            lambda ids, seed: original_key_fn(ids if seed else length(ids), seed),
        )
    tables = create_marketplace(
        spark,
        market_orders=[{"order_id": "o"}],
        order_items=[
            {"order_id": "o", "order_item_id": i, "seller_id": seller}
            for i, seller in enumerate("abc")
        ],
        sellers=[
            {"seller_id": "a", "seller_state": "XA"},
            {"seller_id": "b", "seller_state": "XB"},
        ],
    )
    star_tables = publish_star_schema(tables, str(tmp_path))
    assert {
        dict(star_tables[SALES_TABLE].dtypes)[f"{dimension}_key"]
        for dimension in DIMENSIONS
    } == {"bigint"}
    sellers = denormalize_sales(star_tables).select(
        "order_item_id", "seller_id", "seller_state"
    )
    assert_rows(sellers, [(0, "a", "XA"), (1, "b", "XB"), (2, None, None)])
