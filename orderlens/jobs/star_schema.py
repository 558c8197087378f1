"""Publish a star schema for BI tools: a line-item sales fact with date, product, seller and customer dimensions."""

from collections.abc import Mapping
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

from orderlens.errors import SourceError
from orderlens.functions.exact import to_cents, from_cents
from orderlens.operators.grouping import filter_not_null, with_null_row
from orderlens.operators.skew import skew_join
from orderlens.parallel import map_concurrently
from orderlens.plans.calendar import FIRST_DAY, LAST_DAY, date_dimension, date_spine
from orderlens.plans.fact import product_dimension, sold_lines
from orderlens.plans.orders import with_parsed_timestamps
from orderlens.sources.tables import Tables
from orderlens.storage.scratch import HIGH_COMPRESSION_CODEC, Workspace, save_table

SALES_TABLE = "sales"

# Natural key column of each dimension. The sales fact references a dimension by its surrogate key, `<dimension>_key`.
DIMENSIONS = {
    "date": "Date",
    "product": "product_id",
    "seller": "seller_id",
    "customer": "customer_id",
}

# All other surrogate keys are non-negative hashes of a natural key, so none can collide with the unknown member.
UNKNOWN_KEY = -1


def _key(member_id: Column, seed: int) -> Column:
    hash_key = shiftrightunsigned(xxhash64(lit(seed), member_id), 1)
    return when(member_id.isNotNull(), hash_key).otherwise(UNKNOWN_KEY)


def _find_collision_free_seed(dimension_df: DataFrame, member_id: str) -> int:
    """Return the first seed with no hash collisions. It is almost always 0, which keeps keys stable across exports."""

    def has_collision(seed: int) -> bool:
        keyed_df = dimension_df.select(
            member_id, _key(col(member_id), seed).alias("key")
        )
        duplicate_keys_df = keyed_df.groupBy("key").count().filter(col("count") > 1)
        collisions_df = (
            keyed_df.join(duplicate_keys_df, "key", "left_semi")
            .distinct()
            .groupBy("key")
            .count()
            .filter(col("count") > 1)
        )
        return not (duplicate_keys_df.isEmpty() or collisions_df.isEmpty())

    return next(seed for seed in count() if not has_collision(seed))


def _with_surrogate_keys(
    dimension_df: DataFrame, dimension: str, seed: int
) -> DataFrame:
    key = _key(col(DIMENSIONS[dimension]), seed)
    return with_null_row(filter_not_null(dimension_df, DIMENSIONS[dimension])).select(
        key.alias(f"{dimension}_key"), "*"
    )


def _with_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("Date", col("purchased_at").cast("date").cast("string"))


def _find_orphan_ids(
    tables: Tables, dimension_df: DataFrame, dimension: str
) -> DataFrame:
    """Return the ids referenced by orders or line items but missing from the dimension."""
    member_id = DIMENSIONS[dimension]
    items_df = tables["order_items"]
    referencing_df = (
        items_df
        if dimension in ("product", "seller")
        else _with_date(with_parsed_timestamps(tables["market_orders"]))
    )
    return (
        referencing_df.select(member_id)
        .distinct()
        .join(dimension_df, member_id, "left_anti")
    )


def _build_sales_fact(
    tables: Tables, dimensions: Tables, seeds: Mapping[str, int], workspace: Workspace
) -> DataFrame:
    """Build the sales fact with a surrogate key for each dimension.

    Keys are hashed from the id unless it is an orphan, so line items are joined only to the orphan ids rather than
    to full dimensions. The orphan ids are materialized first so that Spark knows their size and shuffles the line
    items only if the ids are too large to broadcast.
    """

    def materialize_orphan_ids(dimension: str) -> DataFrame:
        return workspace.save(
            _find_orphan_ids(tables, dimensions[dimension], dimension), dimension
        )

    items_df = _with_date(sold_lines(tables, ["purchased_at", "customer_id"]))
    key_cols = []
    for (dimension, member_id), orphan_ids_df in zip(
        DIMENSIONS.items(),
        map_concurrently(workspace.spark, materialize_orphan_ids, DIMENSIONS),
    ):
        orphan_flag_col = f"_unlisted_{dimension}"
        items_df = skew_join(
            items_df, orphan_ids_df.withColumn(orphan_flag_col, lit(True)), member_id
        )
        key_cols.append(
            _key(
                when(col(orphan_flag_col).isNull(), col(member_id)), seeds[dimension]
            ).alias(f"{dimension}_key")
        )
    revenue = from_cents(to_cents("price") + to_cents("freight_value")).alias("Revenue")
    return items_df.select(
        "order_id", "order_item_id", "price", "freight_value", revenue, *key_cols
    )


def _check_referential_integrity(star_tables: Tables, dimension: str) -> None:
    join_key = f"{dimension}_key"
    match_counts_df = (
        star_tables[SALES_TABLE]
        .select(join_key)
        .distinct()
        .join(star_tables[dimension].groupBy(join_key).count(), join_key, "left")
    )
    if violation := match_counts_df.filter(~col("count").eqNullSafe(1)).first():
        (member_id,) = (
            star_tables[dimension]
            .filter(col(join_key) == violation[join_key])
            .agg(F.max(DIMENSIONS[dimension]))
            .first()
        )
        key_label = violation[join_key] if member_id is None else f"#{member_id}"
        raise SourceError(
            f"Sales with the {dimension} key {key_label} find {violation['count'] or 0} members, not one."
        )


def publish_star_schema(
    tables: Tables, folder: str, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> Tables:
    """Overwrite the four dimensions and the sales fact in `folder`, and return the saved tables.

    Each dimension has an unknown member with all-null attributes, used for sales whose id is null or orphaned or
    whose date is outside the calendar. Raises `SourceError` unless every sale matches exactly one row per dimension.
    """
    spark = tables["market_orders"].sparkSession
    dimensions = {
        "date": date_dimension(date_spine(spark, first_day, last_day)),
        "product": product_dimension(tables),
        "seller": tables["sellers"],
        "customer": tables["market_customers"],
    }
    collision_free_seeds = map_concurrently(
        spark,
        lambda name: _find_collision_free_seed(dimensions[name], DIMENSIONS[name]),
        dimensions,
    )
    seeds = dict(zip(dimensions, collision_free_seeds))
    keyed_dimensions = {
        name: _with_surrogate_keys(df, name, seeds[name])
        for name, df in dimensions.items()
    }
    saved_dimensions = map_concurrently(
        spark,
        lambda name: save_table(
            keyed_dimensions[name], f"{folder}/{name}", HIGH_COMPRESSION_CODEC
        ),
        dimensions,
    )
    star_tables = dict(zip(dimensions, saved_dimensions))
    with Workspace(spark, "unlisted-ids") as workspace:
        star_tables[SALES_TABLE] = save_table(
            _build_sales_fact(tables, star_tables, seeds, workspace),
            f"{folder}/{SALES_TABLE}",
            HIGH_COMPRESSION_CODEC,
        )
    map_concurrently(
        spark,
        lambda dimension: _check_referential_integrity(star_tables, dimension),
        DIMENSIONS,
    )
    return star_tables


def denormalize_sales(star_tables: Tables) -> DataFrame:
    """Join the sales fact to its four dimensions."""
    sales_df = star_tables[SALES_TABLE]
    for dimension in DIMENSIONS:
        sales_df = skew_join(sales_df, star_tables[dimension], f"{dimension}_key")
    return sales_df
