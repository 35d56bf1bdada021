"""CLI for schedulers: `python -m tiffin <command> ...`. Load commands print one JSON line per table."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tiffin import catalog, settings
from tiffin.session import build_session
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.streaming import layers
from tiffin.warehouse import detail, erasure, jobs, marts, repairs, staging
from tiffin.warehouse.export import export_sales
from tiffin.warehouse.star import StoredStarSchema
from tiffin.warehouse.store import LoadReport, Warehouse

_SYSTEMS = {
    "all": feeds.ALL_FEEDS,
    "bonus": feeds.BONUS_SYSTEM,
    "order": feeds.ORDER_SYSTEM,
    "delivery": feeds.DELIVERY_SYSTEM,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command using the given SparkSession, or a new one if needed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tiffin").setLevel(logging.INFO)
    if options.command == "jobs":
        for name, job in catalog.all_jobs().items():
            print(f"{name:32}{catalog.get_job_summary(job)}")
    elif options.command == "job":
        _run_job(spark or build_session(), options)
    else:
        _run_warehouse_command(
            Warehouse(spark or build_session(), options.warehouse), options
        )


def _run_job(spark: SparkSession, options: Namespace) -> None:
    job = catalog.all_jobs()[options.name]
    if options.location and not catalog.accepts_location(job):
        raise SystemExit(f"{options.name} takes no --location.")
    result = job(
        spark,
        options.extracts,
        **({"location": options.location} if options.location else {}),
    )
    if options.to:
        result.write.parquet(options.to)
    else:
        result.show(truncate=False)


def _run_warehouse_command(warehouse: Warehouse, options: Namespace) -> None:
    match options.command:
        case "set-up":
            warehouse.set_up()
        case "reset":
            jobs.reset(warehouse)
        case "stage":
            sources, selected_feeds = (
                _build_sources(warehouse, options),
                _SYSTEMS[options.system],
            )
            _print_load_reports(
                staging.stage(
                    warehouse,
                    sources,
                    selected_feeds,
                    options.limited,
                    options.on_violation,
                )
            )
        case "load":
            _print_load_reports(
                detail.load_detail(warehouse, on_violation=options.on_violation)
            )
        case "resync":
            sources = _build_sources(warehouse, options)
            _print_load_reports(
                [
                    staging.resync(warehouse, sources, feed)
                    for feed in feeds.ORDER_SYSTEM
                ]
            )
        case "replay":
            for spec in repairs.REPAIRABLE_TABLES:
                state_counts = (
                    repairs.replay(warehouse, spec).groupBy("new_state").count()
                )
                print(json.dumps({"table": spec.name, **dict(state_counts.collect())}))
        case "report":
            refreshed = marts.refresh_reports(
                warehouse,
                tariff=options.tariff,
                history=options.history,
                on_violation=options.on_violation,
            )
            for spec, counts in refreshed.items():
                print(json.dumps({"table": spec.name, **counts}))
        case "run":
            sources = _build_sources(warehouse, options)
            _print_load_reports(
                jobs.run_warehouse(
                    warehouse,
                    sources,
                    options.tariff,
                    options.history,
                    options.on_violation,
                )
            )
        case "stream" if options.once:
            layers.catch_up(warehouse, options.landing, _build_stream_settings(options))
        case "stream":
            layers.run_continuously(
                warehouse,
                options.landing,
                options.interval,
                _build_stream_settings(options),
            )
            warehouse.spark.streams.awaitAnyTermination()
        case "export":
            export_sales(StoredStarSchema(warehouse), options.to, options.month)
        case "erase":
            new_warehouse = erasure.erase_dormant(
                warehouse, options.dormant_since, options.to
            )
            print(
                json.dumps(
                    {
                        "continue_at": new_warehouse.location,
                        "expire": warehouse.location,
                    }
                )
            )
        case "audit":
            jobs.audit_detail_tables(warehouse).show(truncate=False)
            jobs.count_rejected_rows(warehouse).orderBy("table_name", "reason").show(
                1_000, truncate=False
            )
        case "compact":
            jobs.compact(warehouse, force=options.force)
            print("\n".join(jobs.superseded_folders(warehouse)))


def _build_sources(warehouse: Warehouse, options: Namespace) -> Sources:
    spark = warehouse.spark
    sources = (
        Sources.parquet(spark, options.extracts)
        if options.extracts
        else Sources(spark, {})
    )
    if not options.connections:
        return sources
    return sources.with_readers(
        settings.read_connections(options.connections, warehouse, options.on_violation)
    )


def _build_stream_settings(options: Namespace) -> layers.StreamSettings:
    return layers.StreamSettings(
        options.tariff, options.history, options.on_violation, options.max_batch_bytes
    )


def _print_load_reports(reports: Sequence[LoadReport]) -> None:
    for report in reports:
        print(
            json.dumps(
                {"table": report.table.name, "cursor": report.after, **report.counts},
                default=str,
            )
        )


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tiffin", description="An incremental food-delivery warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, requires_warehouse: bool = True
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        if requires_warehouse:
            command_parser.add_argument(
                "--warehouse",
                required=True,
                help="folder of the warehouse, on shared storage",
            )
        return command_parser

    add_command("set-up", "create the tables that do not exist yet")
    add_command("reset", "empty all tables and cursors")
    stage = add_command("stage", "copy new source rows into staging")
    resync = add_command("resync", "stage the documents that the time cursors missed")
    load = add_command("load", "load new staged rows into the detail layer")
    add_command(
        "replay",
        "repair rejected and waiting deliveries and sales, and load those that then pass",
    )
    report = add_command("report", "rebuild both reports")
    run = add_command("run", "stage, load, report and compact in one go")
    stream = add_command("stream", "keep all layers current from landed files")
    export = add_command("export", "write the wide sales table in monthly folders")
    erase = add_command(
        "erase", "write the warehouse anew without the personal data of dormant users"
    )
    add_command("audit", "show stored, waiting, dangling and rejected rows")
    compact = add_command(
        "compact",
        "compact tables that are due, and list the folders that can be expired",
    )
    add_command("jobs", "list the ready-made jobs", requires_warehouse=False)
    job = add_command(
        "job", "run one ready-made job on Parquet extracts", requires_warehouse=False
    )

    for subparser in (stage, resync, run, job):
        subparser.add_argument(
            "--extracts",
            required=subparser is job,
            help="folder with one <feed>.parquet per feed",
        )
    for subparser in (stage, resync, run):
        subparser.add_argument(
            "--connections", help="JSON file naming other sources for some feeds"
        )
    for subparser in (stage, resync, load, report, run, stream):
        subparser.add_argument(
            "--strict",
            dest="on_violation",
            action="store_const",
            const="fail",
            default="quarantine",
            help="fail on a bad row instead of quarantining it",
        )
    for subparser in (report, run, stream):
        subparser.add_argument(
            "--tariff",
            type=settings.read_tariff,
            default=marts.STANDARD_TARIFF,
            help="JSON file with other rates",
        )
    for subparser, history in (
        (report, "current"),
        (run, "current"),
        (stream, layers.LENIENT.history),
    ):
        subparser.add_argument(
            "--history",
            choices=["current", "all"],
            default=history,
            help="whether renames hide earlier orders",
        )
    stage.add_argument("--system", choices=_SYSTEMS, default="all")
    stage.add_argument(
        "--limited", action="store_true", help="take at most each feed's batch limit"
    )
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of Parquet files per feed",
    )
    stream.add_argument("--interval", default=layers.LOAD_INTERVAL)
    stream.add_argument(
        "--max-batch-bytes",
        type=int,
        default=layers.LENIENT.max_batch_bytes,
        help="cut a backlog into such batches",
    )
    stream.add_argument(
        "--once", action="store_true", help="stop when all landed files are processed"
    )
    export.add_argument("--to", required=True, help="folder of the export")
    export.add_argument(
        "--month",
        type=_parse_month,
        nargs="*",
        default=(),
        help="as YYYY-MM; all if left out",
    )
    erase.add_argument("--to", required=True, help="new folder of the warehouse")
    erase.add_argument(
        "--dormant-since",
        required=True,
        type=datetime.fromisoformat,
        help="as YYYY-MM-DD",
    )
    compact.add_argument(
        "--force",
        action="store_true",
        help="also compact the tables that are not due yet",
    )
    job.add_argument(
        "name",
        choices=catalog.all_jobs(),
        metavar="name",
        help="as listed by the command jobs",
    )
    job.add_argument(
        "--to", help="new folder for the result; without it the first rows are shown"
    )
    job.add_argument("--location", help="where the job keeps its own tables or model")
    return parser
