"""Tests for fact table merges and monthly partition reloads, including recovery from interrupted runs."""

import shutil
from datetime import datetime

import pytest

from orderlens.errors import SourceError
from orderlens.jobs.incremental import (
    read_fact_with_lineage,
    merge_late_rows,
    merge_updates,
    reload_month,
)
from orderlens.plans.fact import order_fact
from orderlens.sources import fact_store
from orderlens.sources.fact_store import read_fact, write_fact
from orderlens.sources.schemas import TABLE_SCHEMAS
from orderlens.sources.tables import ParquetTables
from tests.support import (
    create_arrow_table,
    assert_rows,
    create_marketplace,
    write_marketplace,
)
from tests.test_plan_shapes import capture_executed_plans


def order(order_id, month, status="shipped"):
    purchased_at = f"2018-{month:02d}-10 08:00:00" if month else None
    return {
        "order_id": order_id,
        "order_status": status,
        "order_purchase_timestamp": purchased_at,
    }


def update(update_id, day, *order_args):
    return {
        "update_id": update_id,
        "updated_at": datetime(2018, 10, day),
        **order(*order_args),
    }


EXPORTED_ORDERS = [
    *[order("untouched", 1)] * 2,
    order("canceled", 2),
    *[order("advanced", 3)] * 2,
    *[order("neighbour", 3)] * 2,
    order("reopened", 3, "canceled"),
    order("dated", None),
]
UPDATES = [
    update(1, 5, "canceled", 2, "canceled"),
    update(9, 1, "advanced", 3, "approved"),
    update(2, 5, "advanced", 3, "invoiced"),
    *[update(3, 5, "advanced", 3, "delivered")] * 2,
    update(4, 5, "reopened", 3, None),
    update(5, 5, "dated", 4),
    update(6, 5, "new", 5),
]
EXPECTED_MERGED_ROWS = [
    *[("untouched", 1, "shipped", None)] * 2,
    ("advanced", 3, "delivered", None),
    *[("neighbour", 3, "shipped", None)] * 2,
    ("reopened", 3, None, None),
    ("dated", 4, "shipped", None),
    ("new", 5, "shipped", 12.5),
]


@pytest.fixture(scope="module")
def tables(spark):
    items = [{"order_id": "new", "price": 10.0, "freight_value": 2.5}]
    return create_marketplace(
        spark, market_orders=EXPORTED_ORDERS, order_items=items, order_updates=UPDATES
    )


@pytest.fixture(scope="module")
def initial_fact(tables, tmp_path_factory):
    fact_dir = tmp_path_factory.mktemp("initial")
    write_fact(order_fact(tables), str(fact_dir))
    return fact_dir


@pytest.fixture
def fact(initial_fact, tmp_path):
    return shutil.copytree(initial_fact, tmp_path / "fact")


def read_fact_columns(spark, fact_dir):
    return read_fact(spark, str(fact_dir)).select(
        "order_id", "Purchase_Month_Num", "order_status", "Total_Revenue"
    )


def feed(spark, rows, table_name="order_updates"):
    return spark.createDataFrame(create_arrow_table(TABLE_SCHEMAS[table_name], rows))


def get_partition_file_mtimes(fact_dir, month):
    return {
        file: file.stat().st_mtime_ns
        for file in fact_dir.glob(f"purchase_month={month}/*")
    }


def test_merge_upserts_moves_and_deletes_rows_idempotently(spark, tables, fact):
    january_mtimes = get_partition_file_mtimes(fact, "2018-01")
    affected_months = merge_updates(tables, tables["order_updates"], str(fact))
    assert affected_months == ["2018-02", "2018-03", "2018-04", "2018-05", "unknown"]
    assert_rows(read_fact_columns(spark, fact), EXPECTED_MERGED_ROWS)

    merge_updates(tables, tables["order_updates"], str(fact))
    assert_rows(read_fact_columns(spark, fact), EXPECTED_MERGED_ROWS)
    assert (
        january_mtimes and get_partition_file_mtimes(fact, "2018-01") == january_mtimes
    )


@pytest.mark.parametrize(("limit", "is_gathered"), [(2**20, True), (100, False)])
def test_write_rebalances_only_small_facts_and_merge_supports_both_layouts(
    spark, tmp_path, monkeypatch, limit, is_gathered
):
    monkeypatch.setattr(fact_store, "MAX_GATHERED_BYTES", limit)
    tables = ParquetTables(
        spark, write_marketplace(tmp_path / "the export", market_orders=EXPORTED_ORDERS)
    )
    plans = capture_executed_plans(
        spark, lambda: write_fact(order_fact(tables), str(tmp_path / "fact"))
    )
    assert ("REBALANCE" in "".join(plans)) == is_gathered
    merge_updates(tables, feed(spark, UPDATES[:-1]), str(tmp_path / "fact"))
    assert_rows(read_fact_columns(spark, tmp_path / "fact"), EXPECTED_MERGED_ROWS[:-1])


def test_merge_ignores_stale_updates(spark, tables, fact):
    merge_updates(tables, tables["order_updates"], str(fact))
    stale_updates = [
        update(20, 4, "canceled", 2, "shipped"),
        update(0, 5, "advanced", 3, "created"),
    ]
    assert merge_updates(tables, feed(spark, stale_updates), str(fact)) == []
    assert_rows(read_fact_columns(spark, fact), EXPECTED_MERGED_ROWS)


@pytest.mark.parametrize("table_touched", [False, True])
def test_interrupted_merge_completes_on_retry(spark, tables, fact, table_touched):
    original_write_record = fact_store.write_record

    def interrupt_commit(*args):
        if table_touched:
            original_write_record(*args)
            # Simulate the worst case: a partition's old files are deleted but its new files are not yet in place.
            shutil.rmtree(fact / "purchase_month=2018-03")
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fact_store, "write_record", interrupt_commit)
        merge_updates(tables, tables["order_updates"], str(fact))
    if table_touched:
        with pytest.raises(SourceError, match="unfinished"):
            read_fact(spark, str(fact))
    else:
        assert read_fact_columns(spark, fact).count() == len(EXPORTED_ORDERS) - 1

    merge_updates(tables, tables["order_updates"], str(fact))
    assert_rows(read_fact_columns(spark, fact), EXPECTED_MERGED_ROWS)


@pytest.mark.parametrize(
    ("recorded", "status", "origin"),
    [(False, "invoiced", (3, 1)), (True, "delivered", (5, 1))],
)
def test_interrupted_merge_is_atomic_for_next_batch(
    spark, tables, fact, recorded, status, origin
):
    original_write_record = fact_store.write_record

    def interrupt_commit(*args):
        if recorded:
            original_write_record(*args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fact_store, "write_record", interrupt_commit)
        merge_updates(
            tables, feed(spark, [update(5, 5, "advanced", 3, "delivered")]), str(fact)
        )
    merge_updates(
        tables, feed(spark, [update(3, 3, "advanced", 3, "invoiced")]), str(fact)
    )
    updated_df = read_fact_with_lineage(spark, str(fact)).filter(
        "order_id = 'advanced'"
    )
    assert_rows(
        updated_df.select("order_status", "update_id", "merge_no"), [(status, *origin)]
    )


def test_reload_preserves_previously_merged_updates(spark, tables, fact):
    merge_updates(tables, tables["order_updates"], str(fact))
    reload_month(
        tables, feed(spark, [update(30, 9, "another", 2)]), str(fact), "2018-02"
    )
    assert_rows(
        read_fact_columns(spark, fact),
        [*EXPECTED_MERGED_ROWS, ("another", 2, "shipped", None)],
    )


def test_late_arriving_rows_apply_once_per_batch_and_persist_across_merges(
    spark, tables, fact
):
    def merge_batch(source, batch_id, *rows):
        return merge_late_rows(
            tables, source, feed(spark, rows, source), str(fact), batch_id
        )

    payment = {"order_id": "advanced", "payment_value": 2.5}
    assert merge_batch(
        "order_payments", "monday", payment, payment, {"order_id": "unknown"}
    ) == ["2018-03"]
    assert merge_batch("order_payments", "monday", payment, payment) == []
    merge_batch("order_payments", "tuesday", payment)
    assert_rows(
        read_fact(spark, str(fact)).select("payment_value").dropna(), [(7.5,), (7.5,)]
    )

    merge_batch(
        "order_items", "monday", {"order_id": "new", "price": 3.0, "freight_value": 1.0}
    )
    merge_updates(tables, tables["order_updates"], str(fact))
    updated_df = read_fact_with_lineage(spark, str(fact)).filter(
        "order_id in ('advanced', 'new', 'unknown')"
    )
    expected = [("advanced", 7.5, None, 4), ("new", None, 4.0, 4)]
    assert_rows(
        updated_df.select("order_id", "payment_value", "Total_Revenue", "merge_no"),
        expected,
    )


def test_read_and_merge_reject_partially_written_fact(spark, tables, fact):
    (fact / "_SUCCESS").unlink()
    with pytest.raises(SourceError, match="not written to its end"):
        read_fact(spark, str(fact))
    with pytest.raises(SourceError, match="not written to its end"):
        merge_updates(tables, tables["order_updates"], str(fact))


def test_reload_overwrites_only_target_partition(spark, tables, fact):
    other_mtimes = {
        month: get_partition_file_mtimes(fact, month)
        for month in ("2018-01", "2018-02", "unknown")
    }
    unchanged_rows = [
        *EXPECTED_MERGED_ROWS[:2],
        ("canceled", 2, "shipped", None),
        ("dated", None, "shipped", None),
    ]
    for _ in range(2):
        reload_month(tables, tables["order_updates"], str(fact), "2018-03")
        assert_rows(
            read_fact_columns(spark, fact),
            unchanged_rows + [row for row in EXPECTED_MERGED_ROWS if row[1] == 3],
        )
    assert {
        month: get_partition_file_mtimes(fact, month) for month in other_mtimes
    } == other_mtimes


def test_reload_can_empty_partition(spark, tables, fact):
    reload_month(tables, tables["order_updates"], str(fact), "2018-02")
    assert read_fact_columns(spark, fact).filter("Purchase_Month_Num = 2").count() == 0
    assert read_fact_columns(spark, fact).count() == len(EXPORTED_ORDERS) - 2


@pytest.mark.parametrize("month", ["2018-9", "2018-13", "../2018-09", ""])
def test_reload_rejects_invalid_month(tables, fact, month):
    with pytest.raises(ValueError, match="yyyy-MM"):
        reload_month(tables, tables["order_updates"], str(fact), month)


def test_merge_requires_existing_fact_partitioned_by_month(spark, tables, tmp_path):
    with pytest.raises(SourceError, match="no order fact"):
        merge_updates(tables, tables["order_updates"], str(tmp_path / "nowhere"))
    spark.range(1).write.csv(str(tmp_path / "export"))
    with pytest.raises(SourceError, match="not stored by month"):
        merge_updates(tables, tables["order_updates"], str(tmp_path / "export"))
