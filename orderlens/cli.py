"""Command-line interface with one subcommand per job."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlens.errors import SourceError
from orderlens.jobs import exports, incremental
from orderlens.jobs import queries as job_queries
from orderlens.jobs.dashboard_refresh import refresh_dashboard
from orderlens.jobs.etl import open_fact_sources, run_csv_etl
from orderlens.jobs.full_refresh import STEP_NAMES, FullRefresh
from orderlens.jobs.insight_report import run_insight_report
from orderlens.jobs.quality_report import run_quality_report
from orderlens.jobs.reporting import SUMMARY_FILE, render_pages, render_table
from orderlens.jobs.star_schema import publish_star_schema
from orderlens.jobs.typed_load import load_typed
from orderlens.models import TRAINING_CUTOFF, delivery, review_text
from orderlens.models import queries as model_queries
from orderlens.plans import queries as plan_queries
from orderlens.plans.audit import Thresholds
from orderlens.plans.calendar import FIRST_DAY, LAST_DAY
from orderlens.plans.source_checks import source_catalog
from orderlens.plans.updates import version_history
from orderlens.session import create_session
from orderlens.sources.catalog import Export, open_sources
from orderlens.sources.fact_store import read_fact
from orderlens.sources.tables import ParquetTables, parquet_path
from orderlens.storage.files import read_text
from orderlens.storage.scratch import checkpoint, save_table
from orderlens.streaming import orders as live_orders
from orderlens.streaming import queries as streaming_queries
from orderlens.streaming import reviews as live_reviews
from orderlens.streaming.feeds import read_parquet_stream

Command = Callable[[SparkSession, Namespace], None]

# Maps each live table to its builder function and its streaming source tables.
_LIVE_TABLES = {
    "order_intake": (live_orders.order_intake, ["market_orders"]),
    "daily_order_health": (live_orders.daily_order_health, ["market_orders"]),
    "order_state": (live_orders.order_state, ["order_updates"]),
    "category_revenue": (live_orders.category_revenue, ["order_items"]),
    "latest_reviews": (live_reviews.latest_reviews, ["order_reviews"]),
    "late_order_complaints": (
        live_reviews.late_order_complaints,
        ["market_orders", "order_reviews"],
    ),
}


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: query_fn
        for module in (plan_queries, job_queries, streaming_queries, model_queries)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(query_fn).parameters)[:2] == ["spark", "data_dir"]
    }


def _export(args: Namespace) -> Export:
    timestamp_formats = {}
    for source, fmt in args.time_layout:
        timestamp_formats.setdefault(source, []).append(fmt)
    return Export(args.source_dir, dict(args.file), args.single_line, timestamp_formats)


def _open_source(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    return open_sources(spark, _export(args), [name])[name]


def _build_thresholds(args: Namespace) -> Thresholds:
    return Thresholds(args.null_flag_pct, args.outlier_quantile, args.slow_ship_days)


def _run_etl(spark: SparkSession, args: Namespace) -> None:
    """Build the order fact table from the nine CSV exports and write it as CSV."""
    print(run_csv_etl(spark, _export(args), args.output_dir).describe())


def _run_catalog(spark: SparkSession, args: Namespace) -> None:
    """Show the shape and the missing values of the nine exports."""
    print(*render_pages(source_catalog(_export(args).open(spark))), sep="\n")


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Load the nine exports into typed tables and record every value that fails to parse."""
    print(
        *render_pages(
            load_typed(spark, _export(args), args.output_dir).orderBy(
                "source", "column_name"
            )
        ),
        sep="\n",
    )


def _run_quality_report(spark: SparkSession, args: Namespace) -> None:
    """Run data quality checks on the fact table."""
    run_quality_report(spark, args.fact_dir, args.report_dir, _build_thresholds(args))
    print(read_text(spark, f"{args.report_dir}/{SUMMARY_FILE}"))


def _run_insight_report(spark: SparkSession, args: Namespace) -> None:
    """Generate the business insight report from the fact table."""
    run_insight_report(spark, args.fact_dir, args.report_dir)
    print(read_text(spark, f"{args.report_dir}/{SUMMARY_FILE}"))


def _run_calendar(spark: SparkSession, args: Namespace) -> None:
    """Write the date dimension as CSV."""
    exports.export_calendar(spark, args.output_dir, args.first_day, args.last_day)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Write the fact table, both reports and the calendar, skipping steps already completed for the same export."""
    refresh = FullRefresh(
        spark,
        _export(args),
        args.output_dir,
        _build_thresholds(args),
        (args.first_day, args.last_day),
    )
    refresh.run(args.last_step, args.anew)
    print(render_table(refresh.status()))


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard's KPI cards and chart tables from the fact table."""
    refresh_dashboard(spark, args.fact_dir, args.output_dir)


def _run_sample(spark: SparkSession, args: Namespace) -> None:
    """Write a weighted sample of orders from the fact table as CSV."""
    exports.export_sample(read_fact(spark, args.fact_dir), args.output_dir)


def _run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Validate order timestamps and split the orders into clean and quarantine tables."""
    clean_df, quarantine_df = exports.quarantine_orders(
        _open_source(spark, args, "market_orders"), args.output_dir
    )
    print(f"{clean_df.count():,} clean rows, {quarantine_df.count():,} in quarantine")


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge order_updates from the source directory into the fact table."""
    tables = open_fact_sources(spark, _export(args))
    updates_df = _open_source(spark, args, "order_updates")
    print(
        "Rewrote months:",
        ", ".join(incremental.merge_updates(tables, updates_df, args.fact_dir))
        or "none",
    )


def _run_merge_late(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving reviews, payments or line item corrections into the fact table, once per file name."""
    parent_dir, _, file_name = args.delivery.rstrip("/").rpartition("/")
    late_export = replace(
        _export(args), folder=parent_dir or ".", file_names={args.source: file_name}
    )
    tables = open_fact_sources(spark, _export(args))
    late_df = open_fact_sources(spark, late_export, [args.source])[args.source]
    rewritten_months = incremental.merge_late_rows(
        tables, args.source, late_df, args.fact_dir, file_name
    )
    print("Rewrote months:", ", ".join(rewritten_months) or "none")


def _run_history(spark: SparkSession, args: Namespace) -> None:
    """Write the version history of each order, with a validity period per version."""
    orders_df, updates_df = (
        _open_source(spark, args, name) for name in ("market_orders", "order_updates")
    )
    save_table(version_history(orders_df, updates_df), args.output_dir)


def _run_star(spark: SparkSession, args: Namespace) -> None:
    """Publish a star schema of line item sales with date, product, seller and customer dimensions."""
    publish_star_schema(
        open_fact_sources(spark, _export(args)),
        args.output_dir,
        args.first_day,
        args.last_day,
    )


def _run_reload_month(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one monthly partition (yyyy-MM) of the fact table from the updated orders."""
    tables = open_fact_sources(spark, _export(args))
    updates_df = _open_source(spark, args, "order_updates")
    incremental.reload_month(tables, updates_df, args.fact_dir, args.month)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Update a live table by streaming new Parquet files from its source directories."""
    builder, source_names = _LIVE_TABLES[args.table]
    inputs = [
        read_parquet_stream(spark, parquet_path(args.data_dir, name), name)
        for name in source_names
    ]
    if builder is live_orders.category_revenue:
        inputs.append(lambda: ParquetTables(spark, args.data_dir))
    builder(*inputs, args.output_dir).start(
        args.interval, args.state_partitions
    ).awaitTermination()


def _load_order_histories(spark: SparkSession, args: Namespace) -> DataFrame:
    return delivery.build_order_histories(
        open_fact_sources(spark, _export(args), delivery.DELIVERY_SOURCES)
    )


def _run_train_delivery(spark: SparkSession, args: Namespace) -> None:
    """Train the delivery model on orders delivered before the cutoff and save it."""
    histories_df = checkpoint(_load_order_histories(spark, args))
    delivery.train_delivery_model(histories_df, args.model_dir, args.cutoff)


def _run_score_delivery(spark: SparkSession, args: Namespace) -> None:
    """Predict delivery days and late-delivery risk for orders placed since the cutoff."""
    orders_df = delivery.filter_purchased_since(
        _load_order_histories(spark, args), args.cutoff
    )
    save_table(
        delivery.DeliveryModel.load(spark, args.model_dir).predict(orders_df),
        args.output_dir,
    )


def _run_train_reviews(spark: SparkSession, args: Namespace) -> None:
    """Train the review text model on reviews created before the cutoff and save it."""
    comments_df = checkpoint(
        review_text.get_commented_reviews(_open_source(spark, args, "order_reviews"))
    )
    review_text.train_text_model(comments_df, args.model_dir, args.cutoff)


def _run_score_reviews(spark: SparkSession, args: Namespace) -> None:
    """Classify the text of reviews created since the cutoff."""
    comments_df = review_text.get_commented_reviews(
        _open_source(spark, args, "order_reviews")
    )
    recent_df = review_text.filter_created_since(comments_df, args.cutoff)
    save_table(
        review_text.classify_comments(recent_df, args.model_dir), args.output_dir
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of Parquet tables, and print the first rows or save the full result."""
    result_df = get_query_registry()[args.name](spark, args.data_dir)
    if args.output_dir:
        save_table(result_df, args.output_dir)
    else:
        print(render_table(result_df, args.rows))


def _add_export_options(parser: ArgumentParser) -> None:
    repeatable = {"action": "append", "default": []}
    parser.add_argument(
        "--file",
        nargs=2,
        metavar=("SOURCE", "NAME"),
        help="a source's file name",
        **repeatable,
    )
    parser.add_argument(
        "--single-line",
        metavar="SOURCE",
        help="no field of this source spans lines",
        **repeatable,
    )
    parser.add_argument(
        "--time-layout",
        nargs=2,
        metavar=("SOURCE", "PATTERN"),
        help='also read times like "dd/MM/yyyy"',
        **repeatable,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="orderlens", description="Order analytics for an online marketplace."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command, *positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        if "source_dir" in positionals:
            _add_export_options(subparser)
        return subparser

    add_command("etl", _run_etl, "source_dir", "output_dir")
    add_command("catalog", _run_catalog, "source_dir")
    add_command("load", _run_load, "source_dir", "output_dir")
    refresh_parser = add_command("refresh", _run_refresh, "source_dir", "output_dir")
    refresh_parser.add_argument("--last-step", choices=STEP_NAMES)
    refresh_parser.add_argument(
        "--anew", action="store_true", help="redo the finished steps too"
    )
    for subparser in (
        refresh_parser,
        add_command("quality-report", _run_quality_report, "fact_dir", "report_dir"),
    ):
        subparser.add_argument(
            "--null-flag-pct", type=float, default=Thresholds.null_flag_pct
        )
        subparser.add_argument(
            "--outlier-quantile", type=float, default=Thresholds.outlier_quantile
        )
        subparser.add_argument(
            "--slow-ship-days", type=int, default=Thresholds.slow_ship_days
        )
    add_command("insight-report", _run_insight_report, "fact_dir", "report_dir")
    for subparser in (
        refresh_parser,
        add_command("calendar", _run_calendar, "output_dir"),
        add_command("star", _run_star, "source_dir", "output_dir"),
    ):
        subparser.add_argument(
            "--first-day", type=date.fromisoformat, default=FIRST_DAY
        )
        subparser.add_argument("--last-day", type=date.fromisoformat, default=LAST_DAY)
    add_command("dashboard", _run_dashboard, "fact_dir", "output_dir")
    add_command("sample", _run_sample, "fact_dir", "output_dir")
    add_command("quarantine", _run_quarantine, "source_dir", "output_dir")
    add_command("merge", _run_merge, "source_dir", "fact_dir")
    merge_late_parser = add_command(
        "merge-late", _run_merge_late, "source_dir", "fact_dir"
    )
    merge_late_parser.add_argument("source", choices=incremental.LATE_SOURCES)
    merge_late_parser.add_argument(
        "delivery", help="the file or folder with the late rows"
    )
    add_command("history", _run_history, "source_dir", "output_dir")
    add_command(
        "reload-month", _run_reload_month, "source_dir", "fact_dir"
    ).add_argument("month", type=incremental.valid_month)

    for subparser in (
        add_command("train-delivery", _run_train_delivery, "source_dir", "model_dir"),
        add_command(
            "score-delivery",
            _run_score_delivery,
            "source_dir",
            "model_dir",
            "output_dir",
        ),
        add_command("train-reviews", _run_train_reviews, "source_dir", "model_dir"),
        add_command(
            "score-reviews", _run_score_reviews, "source_dir", "model_dir", "output_dir"
        ),
    ):
        subparser.add_argument(
            "--cutoff", type=date.fromisoformat, default=TRAINING_CUTOFF
        )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("table", choices=_LIVE_TABLES)
    stream_parser.add_argument("data_dir")
    stream_parser.add_argument("output_dir")
    stream_parser.add_argument(
        "--interval", help='keep running with a batch this often, such as "1 minute"'
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        help="divides the stream's state; fixed by the first start",
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=get_query_registry(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output-dir", help="save the whole result there as Parquet"
    )
    query_parser.add_argument(
        "--rows", type=int, default=200, help="how many rows to show"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 1 if an input is invalid or an output directory cannot be replaced."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderlens").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or create_session(), args)
    except (SourceError, FileExistsError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
