"""Incremental updates to the stored order fact table.

The fact table keeps one ledger per source recording what has been merged into it: the latest version of each
updated order, and the reviews, payments and corrected line items that arrived after the initial load. Every update
reads the base tables plus these ledgers and commits its rows and ledger together. Updates are therefore atomic, even
if interrupted, and can be applied in any order.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderlens.operators.grouping import select_constants
from orderlens.operators.joins import union_by_name
from orderlens.operators.sparse import SparseJoin
from orderlens.plans.orders import ORDER_COLUMNS, filter_sales, with_measures
from orderlens.plans.updates import (
    current_orders,
    build_incremental_fact,
    latest_versions,
)
from orderlens.sources.fact_store import (
    PARTITION_COLUMN,
    UNKNOWN_MONTH,
    open_for_update,
    commit_partitions,
    read_fact,
    read_ledger,
    partition_month,
)
from orderlens.sources.schemas import FACT_COLUMNS, TABLE_SCHEMAS
from orderlens.sources.tables import Tables, override_tables
from orderlens.storage.scratch import HIGH_COMPRESSION_CODEC, Workspace

# Sources with late-arriving rows. Reviews and payments are appended; line items replace all of an order's items.
LATE_SOURCES = ("order_reviews", "order_payments", "order_items")

_MONTH_PATTERN = re.compile(rf"\d{{4}}-(0[1-9]|1[0-2])|{UNKNOWN_MONTH}")

# Each row in a source's ledger records the merge that added it. A separate ledger lists the merges themselves.
_VERSIONS, _MERGES = "order_updates", "merges"
_LEDGER_SCHEMAS = {
    **{
        name: {**TABLE_SCHEMAS[name], "merge_no": "int"}
        for name in (_VERSIONS, *LATE_SOURCES)
    },
    _MERGES: {"merge_no": "int", "delivery": "string"},
}


def _load_ledger(spark: SparkSession, fact_dir: str, name: str) -> DataFrame:
    return read_ledger(spark, fact_dir, name, _LEDGER_SCHEMAS[name])


def _with_late_rows(tables: Tables, fact_dir: str) -> Tables:
    """Return the base tables with previously merged late-arriving rows applied."""
    spark = tables["market_orders"].sparkSession
    late_tables = {
        name: _load_ledger(spark, fact_dir, name).drop("merge_no")
        for name in LATE_SOURCES
    }
    corrected_orders_join = SparseJoin.to_keys(late_tables["order_items"], "order_id")
    retained_tables = override_tables(
        tables, order_items=corrected_orders_join.unmatched(tables["order_items"])
    )
    return override_tables(
        tables,
        **{
            name: retained_tables[name].unionByName(df)
            for name, df in late_tables.items()
        },
    )


def _get_latest_versions(updates_df: DataFrame, fact_dir: str) -> DataFrame:
    """Return each order's latest version across the ledger and updates. `merge_no` is null unless a merge applied it."""
    ledger_df = _load_ledger(updates_df.sparkSession, fact_dir, _VERSIONS)
    return latest_versions(
        union_by_name([ledger_df, updates_df.select(*TABLE_SCHEMAS[_VERSIONS])]),
        "merge_no",
    )


def _register_merge(
    spark: SparkSession, fact_dir: str, batch_name: str
) -> tuple[int, DataFrame]:
    """Return the next merge number and the merge ledger with the new entry appended."""
    merges_df = _load_ledger(spark, fact_dir, _MERGES)
    merge_no = merges_df.count() + 1
    return merge_no, merges_df.union(
        select_constants(spark, lit(merge_no), lit(batch_name))
    )


def _replace_orders(
    fact_df: DataFrame,
    tables: Tables,
    orders_df: DataFrame,
    fact_dir: str,
    ledgers: Mapping[str, DataFrame],
) -> list[str]:
    """Replace all fact rows for the already materialized `orders_df` and return the affected month partitions."""
    orders_join = SparseJoin.to_keys(orders_df, "order_id")
    affected_months_df = (
        orders_join.matched(fact_df)
        .select(PARTITION_COLUMN)
        .union(with_measures(filter_sales(orders_df)).select(partition_month()))
    )
    months = sorted(month for (month,) in affected_months_df.distinct().collect())
    unchanged_df = orders_join.unmatched(
        fact_df.filter(col(PARTITION_COLUMN).isin(months))
    )
    commit_partitions(
        build_incremental_fact(tables, orders_df),
        fact_dir,
        months,
        ledgers,
        unchanged_df,
    )
    return months


def merge_updates(tables: Tables, updates_df: DataFrame, fact_dir: str) -> list[str]:
    """Upsert and delete fact rows by `order_id`, and return the rewritten month partitions.

    An order's latest update is applied only if it is newer than every version already merged. Its existing rows are
    then deleted and one row is inserted for the new version, unless the order is canceled or unavailable. A stale
    version therefore never restores, updates or deletes an order, however updates are batched, ordered or replayed.
    """
    spark = updates_df.sparkSession
    fact_df = open_for_update(spark, fact_dir)
    merge_no, merges_df = _register_merge(spark, fact_dir, _VERSIONS)
    with Workspace(spark, "merge", HIGH_COMPRESSION_CODEC) as workspace:
        versions_df = workspace.save(
            _get_latest_versions(updates_df, fact_dir).fillna(merge_no, "merge_no"),
            "versions",
        )
        updated_orders_df = workspace.save(
            versions_df.filter(col("merge_no") == merge_no).select(*ORDER_COLUMNS),
            "orders",
        )
        ledgers = {_VERSIONS: versions_df, _MERGES: merges_df}
        return _replace_orders(
            fact_df,
            _with_late_rows(tables, fact_dir),
            updated_orders_df,
            fact_dir,
            ledgers,
        )


def merge_late_rows(
    tables: Tables, source: str, late_df: DataFrame, fact_dir: str, batch_name: str
) -> list[str]:
    """Merge a batch from one of the `LATE_SOURCES` into the affected orders, and return the rewritten month partitions.

    `tables` are the tables the fact was built from. Identical payments or line items are legitimate and all count,
    so batches are deduplicated by name rather than by content: merging the same `batch_name` again is a no-op.
    """
    if source not in LATE_SOURCES:
        raise ValueError(
            f"Late rows come from {', '.join(LATE_SOURCES)}, not from {source}."
        )
    spark = late_df.sparkSession
    qualified_name = f"{source}/{batch_name}"
    fact_df = open_for_update(spark, fact_dir)
    if (
        not _load_ledger(spark, fact_dir, _MERGES)
        .filter(col("delivery") == qualified_name)
        .isEmpty()
    ):
        return []
    merge_no, merges_df = _register_merge(spark, fact_dir, qualified_name)
    with Workspace(spark, "late-rows", HIGH_COMPRESSION_CODEC) as workspace:
        batch_df = workspace.save(late_df.select(*TABLE_SCHEMAS[source]), "rows")
        orders_join = SparseJoin(
            workspace.save(batch_df.select("order_id").distinct(), "ids"), "order_id"
        )

        def drop_superseded_rows(existing_df: DataFrame) -> DataFrame:
            return (
                orders_join.unmatched(existing_df)
                if source == "order_items"
                else existing_df
            )

        current_tables = _with_late_rows(tables, fact_dir)
        updated_tables = override_tables(
            current_tables,
            **{
                source: drop_superseded_rows(current_tables[source]).unionByName(
                    batch_df
                )
            },
        )
        ledger_df = union_by_name(
            [drop_superseded_rows(_load_ledger(spark, fact_dir, source)), batch_df]
        ).fillna(merge_no, "merge_no")
        base_orders_df, versions_df = map(
            orders_join.matched,
            (tables["market_orders"], _load_ledger(spark, fact_dir, _VERSIONS)),
        )
        orders_df = workspace.save(
            current_orders(base_orders_df, versions_df), "orders"
        )
        return _replace_orders(
            fact_df,
            updated_tables,
            orders_df,
            fact_dir,
            {source: ledger_df, _MERGES: merges_df},
        )


def read_fact_with_lineage(spark: SparkSession, fact_dir: str) -> DataFrame:
    """Read the fact table with each order's merged `update_id` and the latest `merge_no` that affected it."""
    fact_df = read_fact(spark, fact_dir)
    ledgers = (
        _load_ledger(spark, fact_dir, name) for name in (_VERSIONS, *LATE_SOURCES)
    )
    merged_df = union_by_name(ledgers).dropna(subset="merge_no")
    lineage_df = merged_df.groupBy("order_id").agg(
        *(F.max(name).alias(name) for name in ("update_id", "merge_no"))
    )
    return SparseJoin(lineage_df, "order_id").extended(fact_df.select(*FACT_COLUMNS))


def valid_month(month: str) -> str:
    """Return `month` if it is a valid partition value; otherwise raise `ValueError`."""
    if not _MONTH_PATTERN.fullmatch(month):
        raise ValueError(
            f"A month is written yyyy-MM or {UNKNOWN_MONTH}, not {month!r}."
        )
    return month


def reload_month(
    tables: Tables, updates_df: DataFrame, fact_dir: str, month: str
) -> None:
    """Overwrite one month partition (yyyy-MM) with the current version of every order purchased in that month.

    Previously merged changes are applied along with the updates. Other partitions are not rewritten, even if they
    contain an updated order, so a later merge of the same updates still applies them.
    """
    valid_month(month)
    spark = updates_df.sparkSession
    open_for_update(spark, fact_dir)

    def filter_to_month(df: DataFrame) -> DataFrame:
        return with_measures(df).filter(partition_month() == month).select(*df.columns)

    with Workspace(spark, "reload", HIGH_COMPRESSION_CODEC) as workspace:
        versions_df = workspace.save(
            _get_latest_versions(updates_df, fact_dir), "versions"
        )
        orders_df = workspace.save(
            filter_to_month(current_orders(tables["market_orders"], versions_df)),
            "orders",
        )
        ledgers = {
            _VERSIONS: _get_latest_versions(filter_to_month(versions_df), fact_dir)
        }
        commit_partitions(
            build_incremental_fact(_with_late_rows(tables, fact_dir), orders_df),
            fact_dir,
            [month],
            ledgers,
        )
