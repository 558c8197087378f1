"""Refresh the pre-aggregated tables that serve dashboard queries without scanning the orders."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.parallel import map_concurrently
from orderlens.plans import dashboard
from orderlens.sources.fact_store import read_fact
from orderlens.storage.scratch import checkpoint, save_table

CARDS_TABLE = "cards"


def refresh_dashboard(
    spark: SparkSession, fact_dir: str, dashboard_dir: str
) -> dict[str, DataFrame]:
    """Rebuild `cards` and the two chart tables from the fact table, and return the saved tables.

    All three have one column per slicer. Card metrics are non-additive, so `cards` also has rollup rows for
    unfiltered slicers.
    """
    fact_df = read_fact(spark, fact_dir)
    tables = {
        CARDS_TABLE: dashboard.sliced_cards(fact_df),
        **dashboard.chart_tables(checkpoint(dashboard.chart_cells(fact_df))),
    }
    saved_tables = map_concurrently(
        spark, lambda name: save_table(tables[name], f"{dashboard_dir}/{name}"), tables
    )
    return dict(zip(tables, saved_tables))
