"""Main ETL job: clean and join the nine CSV exports, and write the order fact table as CSV."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, lit

from orderlens.errors import reading
from orderlens.functions.columns import alias_columns
from orderlens.parallel import map_concurrently, run_concurrently
from orderlens.plans.fact import (
    FACT_SOURCES,
    join_stage_counts,
    source_stage_counts,
    fact_with_duplicate_flags,
)
from orderlens.sources.catalog import (
    Export,
    Source,
    open_sources,
    require_columns,
    with_declared_columns,
)
from orderlens.sources.csv_files import write_csv
from orderlens.sources.schemas import CATEGORY_COLUMN, FACT_COLUMNS
from orderlens.sources.tables import Tables
from orderlens.storage.files import check_replaceable
from orderlens.storage.scratch import HIGH_COMPRESSION_CODEC, Workspace

logger = logging.getLogger(__name__)

# Source columns required to filter and join orders.
REQUIRED_COLUMNS = (
    "order_id",
    "order_status",
    "customer_id",
    "product_id",
    "seller_id",
    "product_category_name",
)

_CALENDAR_COLUMNS = (
    "Purchase_Year",
    "Purchase_Month_Num",
    "Purchase_Month_Name",
    "Purchase_Quarter",
    "Purchase_Week",
)
_SPEED_COLUMNS = ("Total_Delivery_Days", "Delivery_Speed_Bucket")
_LATENESS_COLUMNS = ("Is_Late", "Days_Early_Or_Late")
_FIRST_ITEM_COLUMNS = (
    CATEGORY_COLUMN,
    "product_weight_g",
    "product_volume_cm3",
    "seller_state",
    "seller_city",
    "seller_id",
)
_REVIEW_COLUMNS = ("review_score", "Satisfaction_Label")

# Maps each optional source column to the fact columns that depend on it.
DEPENDENT_COLUMNS = {
    "order_purchase_timestamp": (*_CALENDAR_COLUMNS, "Days_To_Ship", *_SPEED_COLUMNS),
    "order_approved_at": ("Days_To_Ship", "Days_In_Transit"),
    "order_delivered_carrier_date": ("Days_In_Transit",),
    "order_delivered_customer_date": (*_SPEED_COLUMNS, *_LATENESS_COLUMNS),
    "order_estimated_delivery_date": _LATENESS_COLUMNS,
    "order_item_id": ("Total_Items", *_FIRST_ITEM_COLUMNS),
    "price": ("Total_Revenue", "Avg_Item_Price", "Freight_Ratio"),
    "freight_value": ("Total_Revenue", "Total_Freight", "Freight_Ratio"),
    "payment_type": ("payment_type", "payment_installments"),
    "payment_installments": ("payment_installments",),
    "payment_value": ("payment_type", "payment_installments", "payment_value"),
    "review_score": _REVIEW_COLUMNS,
    "review_creation_date": _REVIEW_COLUMNS,
    "customer_state": ("customer_state",),
    "customer_city": ("customer_city",),
    "seller_state": ("seller_state",),
    "seller_city": ("seller_city",),
    "product_weight_g": ("product_weight_g",),
    "product_length_cm": ("product_volume_cm3",),
    "product_height_cm": ("product_volume_cm3",),
    "product_width_cm": ("product_volume_cm3",),
    CATEGORY_COLUMN: (CATEGORY_COLUMN,),
}

USED_COLUMNS = frozenset((*REQUIRED_COLUMNS, *DEPENDENT_COLUMNS))


@dataclass(frozen=True)
class EtlReport:
    """Summary of an ETL run.

    Holds row and column counts per source, row counts per stage, the skipped fact columns, and the number of
    unparsable values per source and column. Unparsable values are treated as null.
    """

    source_shapes: dict[str, tuple[int, int]]
    stage_counts: dict[str, int]
    skipped_columns: list[str]
    unparsable_values: dict[tuple[str, str], int]

    def describe(self) -> str:
        """Format the report as a multiline string."""
        lines = [
            f"{name:<26}{n_rows:>16,} rows, {n_columns} columns"
            for name, (n_rows, n_columns) in self.source_shapes.items()
        ]
        lines += [
            f"{name:<26}{n:>16,} unparsable in {column}"
            for (name, column), n in self.unparsable_values.items()
        ]
        lines += [
            f"{stage:<26}{n_rows:>16,} rows"
            for stage, n_rows in self.stage_counts.items()
        ]
        return "\n".join(lines)


class _LoadedSource(NamedTuple):
    table: DataFrame
    n_rows: int
    n_unparsable: dict[str, int]


def open_fact_sources(
    spark: SparkSession,
    export: Export | str,
    source_names: Sequence[str] = FACT_SOURCES,
) -> Tables:
    """Open the fact table's CSV or Parquet sources. Fails if a source or one of its `USED_COLUMNS` is missing."""
    sources = open_sources(spark, export, source_names)
    require_columns(sources, USED_COLUMNS)
    return {name: with_declared_columns(name, df) for name, df in sources.items()}


def _find_unavailable_columns(sources: Sequence[Source]) -> list[str]:
    source_columns = {column for source in sources for column in source.declared}
    unavailable = {
        column
        for missing in DEPENDENT_COLUMNS.keys() - source_columns
        for column in DEPENDENT_COLUMNS[missing]
    }
    return [column for column in FACT_COLUMNS if column in unavailable]


def _load_source(source: Source, workspace: Workspace) -> _LoadedSource:
    """Parse and stage the source columns the fact table uses, counting rows and unparsable values."""
    projection = {
        column: expr
        for column, expr in source.columns().items()
        if column in USED_COLUMNS
    }
    metrics = {
        "n_rows": count("*"),
        **{name: count_if(source.is_unparsable(name)) for name in source.declared},
    }
    observation = Observation()
    observed_df = source.fields.observe(observation, *alias_columns(metrics))
    with reading(source.name):
        # Add a placeholder column so the schema is not empty when none of the source's columns are used.
        staged_df = workspace.save(
            observed_df.select(lit(True).alias("_row"), *alias_columns(projection)),
            source.name,
        ).drop("_row")
    n_rows, *n_unparsable = (observation.get[name] for name in metrics)
    return _LoadedSource(
        with_declared_columns(source.name, staged_df),
        n_rows,
        dict(zip(source.declared, n_unparsable)),
    )


def run_csv_etl(
    spark: SparkSession, export: Export | str, output_dir: str
) -> EtlReport:
    """Build the order fact table from the export and overwrite `output_dir` with it.

    A missing or unreadable source raises `SourceError` before the existing output is modified. If only an optional
    column is missing, the fact columns that depend on it are skipped with a warning.

    CSV parsing dominates the cost, so each source is parsed once and staged as temporary Parquet. The joins also run
    only once: their row counts are observed in the write tasks, whose metrics Spark records exactly once per task.
    """
    check_replaceable(spark, output_dir)
    sources = Export.of(export).open(spark)
    require_columns(
        {source.name: source.fields for source in sources}, REQUIRED_COLUMNS
    )
    skipped_columns = _find_unavailable_columns(sources)
    if skipped_columns:
        logger.warning(
            "The sources lack what these columns need, so they are skipped: %s",
            ", ".join(skipped_columns),
        )

    with Workspace(spark, "etl", HIGH_COMPRESSION_CODEC) as workspace:
        loaded_sources = list(
            zip(
                sources,
                map_concurrently(
                    spark, lambda source: _load_source(source, workspace), sources
                ),
            )
        )
        tables = {source.name: staged.table for source, staged in loaded_sources}
        join_observation = Observation()
        fact_df = fact_with_duplicate_flags(tables).observe(
            join_observation, *alias_columns(join_stage_counts())
        )
        _, source_counts = run_concurrently(
            spark,
            lambda: write_csv(
                fact_df.select(
                    *(name for name in FACT_COLUMNS if name not in skipped_columns)
                ),
                output_dir,
            ),
            lambda: source_stage_counts(tables).collect(),
        )
    logger.info("Wrote the order fact to %s.", output_dir)
    return EtlReport(
        {
            source.name: (staged.n_rows, len(source.fields.columns))
            for source, staged in loaded_sources
        },
        dict(sorted([*source_counts, *join_observation.get.items()])),
        skipped_columns,
        {
            (source.name, column): n
            for source, staged in loaded_sources
            for column, n in staged.n_unparsable.items()
            if n
        },
    )
