"""Live tables must produce the same result regardless of input batching, arrival order and restarts."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlens.sources.schemas import TABLE_SCHEMAS
from orderlens.sources.tables import ParquetTables
from orderlens.sql_equivalents import sql_equivalent
from orderlens.streaming import orders, reviews
from orderlens.streaming.feeds import read_parquet_stream
from tests.awkward import generate_edge_case_marketplace
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows,
    create_marketplace,
    collect_sorted_rows,
)

ROWS = generate_edge_case_marketplace()

# Maps each query name to its live table builder and source tables.
STREAMS = {
    "stream_order_intake": (orders.order_intake, ["market_orders"]),
    "stream_daily_order_health": (orders.daily_order_health, ["market_orders"]),
    "stream_order_state": (orders.order_state, ["order_updates"]),
    "stream_category_revenue": (orders.category_revenue, ["order_items"]),
    "stream_satisfaction_mix": (reviews.latest_reviews, ["order_reviews"]),
    "stream_late_order_complaints": (
        reviews.late_order_complaints,
        ["market_orders", "order_reviews"],
    ),
}


class LandingDirectory:
    """A streaming source directory that receives Parquet files for one table."""

    def __init__(self, spark, base_dir: Path, table: str):
        self.folder, self.table = base_dir / table, table
        self.folder.mkdir()
        self.feed = read_parquet_stream(
            spark, str(self.folder), table, max_files_per_batch=1
        )

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            create_arrow_table(TABLE_SCHEMAS[self.table], rows),
            self.folder / f"{file_index}.parquet",
        )


def delete_last_commit(folder: Path):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = folder / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_batching_restarts_and_batch_replay(
    spark, awkward_dir, tmp_path, configure, name
):
    configure({"spark.sql.shuffle.partitions": "2"})
    builder, source_tables = STREAMS[name]
    sources = [LandingDirectory(spark, tmp_path, table) for table in source_tables]
    static_loaders = (
        [lambda: ParquetTables(spark, awkward_dir)]
        if builder is orders.category_revenue
        else []
    )
    live_table = builder(
        *(source.feed for source in sources), *static_loaders, str(tmp_path / "live")
    )
    assert live_table.read().count() == 0

    def write_batches(*batch_indices):
        for source in sources:
            shuffled_rows = random.Random(3).sample(
                ROWS[source.table], len(ROWS[source.table])
            )
            for batch_index in batch_indices:
                source.deliver(shuffled_rows[batch_index::3])

    write_batches(0, 1)
    live_table.catch_up()
    delete_last_commit(tmp_path / "live")
    write_batches(2)
    live_df = live_table.catch_up()

    result_df = (
        reviews.compute_satisfaction_distribution(live_df)
        if builder is reviews.latest_reviews
        else live_df
    )
    assert result_df.count() > 0
    assert_matches_sql(result_df, sql_equivalent(name), awkward_dir)


def test_merged_table_reads_from_latest_snapshot_and_ignores_incomplete_batch(
    spark, awkward_dir, tmp_path
):
    source = LandingDirectory(spark, tmp_path, "order_updates")
    for batch_index in range(5):
        source.deliver(ROWS["order_updates"][batch_index::5])
    live_table = replace(
        orders.order_state(source.feed, str(tmp_path / "live")), snapshot_every=3
    )
    live_table.catch_up()

    incomplete_batch_dir = tmp_path / "live" / "data" / "000000000005-changes"
    incomplete_batch_dir.mkdir()
    # Simulate a writer crash with a truncated file containing only the Parquet magic bytes.
    (incomplete_batch_dir / "part-0.parquet").write_bytes(b"PAR1")
    input_dirs = {Path(file).parent.name for file in live_table.read().inputFiles()}
    assert input_dirs == {"000000000003-snapshot", "000000000004-changes"}
    assert_matches_sql(
        live_table.read(), sql_equivalent("stream_order_state"), awkward_dir
    )


def test_line_items_are_buffered_for_late_arriving_orders_and_products(spark, tmp_path):
    purchase = {"order_purchase_timestamp": "2018-01-05 00:00:00"}
    rows = {
        "market_orders": [{"order_id": "old", **purchase}],
        "products": [{"product_id": "old"}],
    }
    source = LandingDirectory(spark, tmp_path, "order_items")
    live_table = orders.category_revenue(
        source.feed, lambda: create_marketplace(spark, **rows), str(tmp_path / "live")
    )

    def make_item(order_id, product_id, price):
        return {
            "order_id": order_id,
            "product_id": product_id,
            "price": price,
            "freight_value": 0.0,
        }

    source.deliver(
        [
            make_item("old", "old", 1),
            make_item("new", "old", 2),
            make_item("old", "new", 4),
            make_item("void", "old", 99),
        ]
    )
    assert_rows(live_table.catch_up(), [("2018-01", "uncategorized", 1, 1.0)])
    rows["market_orders"] += [
        {"order_id": "new", **purchase},
        {"order_id": "void", "order_status": "canceled", **purchase},
    ]
    rows["products"] += [{"product_id": "new"}]
    source.deliver([make_item("new", "new", 8.0)])
    assert_rows(live_table.catch_up(), [("2018-01", "uncategorized", 4, 15.0)])


def test_newer_review_removes_order_from_previous_satisfaction_group(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "order_reviews")
    live_table = reviews.latest_reviews(source.feed, str(tmp_path / "live"))
    distributions = []
    for month, score in ((2, 1), (3, 5), (1, 3)):
        source.deliver(
            [
                {
                    "order_id": "a",
                    "review_score": score,
                    "review_creation_date": f"2018-0{month}-01 00:00:00",
                }
            ]
        )
        distributions.append(
            collect_sorted_rows(
                reviews.compute_satisfaction_distribution(live_table.catch_up())
            )
        )
    assert distributions == [
        [("2018-02", "Negative", 1)],
        [("2018-03", "Positive", 1)],
        [("2018-03", "Positive", 1)],
    ]


def test_complaints_join_late_arriving_order_within_inclusive_time_bounds(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    order_source = LandingDirectory(spark, tmp_path, "market_orders")
    review_source = LandingDirectory(spark, tmp_path, "order_reviews")
    live_table = reviews.late_order_complaints(
        order_source.feed, review_source.feed, str(tmp_path / "live")
    )
    review_times = [
        ("before", "2017-12-31 23:59:59"),
        ("first moment", "2018-01-01 00:00:00"),
        ("last moment", "2018-03-02 00:00:00"),
        ("after", "2018-03-02 00:00:01"),
        ("twice", "2018-01-25 00:00:00"),
        ("twice", "2018-01-26 00:00:00"),
    ]
    complaint = {"order_id": "a", "review_score": 2}
    review_source.deliver(
        [
            {**complaint, "review_id": review_id, "review_creation_date": ts}
            for review_id, ts in review_times
        ]
    )
    assert live_table.catch_up().count() == 0

    late_order = {
        "order_id": "a",
        "order_purchase_timestamp": "2018-01-01 00:00:00",
        "order_estimated_delivery_date": "2018-01-20 00:00:00",
        "order_delivered_customer_date": "2018-01-21 01:00:00",
    }
    order_source.deliver([late_order] * 2)
    assert_rows(
        live_table.catch_up(),
        [
            ("a", review_id, -2)
            for review_id in ("first moment", "last moment", "twice")
        ],
    )


def test_state_store_uses_rocksdb_and_requested_partitions_without_changing_session_conf(
    spark, tmp_path
):
    source = LandingDirectory(spark, tmp_path, "market_orders")
    original_conf = spark.conf.getAll
    source.deliver([{"order_id": "a"}])
    query = orders.order_intake(source.feed, str(tmp_path / "live")).start(
        state_partitions=3
    )
    query.awaitTermination()
    operators = query.lastProgress.stateOperators
    assert [operator.numShufflePartitions for operator in operators] == [3, 3]
    assert all("rocksdbSstFileSize" in operator.customMetrics for operator in operators)
    assert spark.conf.getAll == original_conf
