"""Strict-mode backfill of the streaming warehouse, with recovery for loads that fail on an invalid row."""

import logging
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import replace
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.joins import union_by_name
from tiffin.operators.quality import ConstraintViolation
from tiffin.session import run_concurrently, side_by_side
from tiffin.sources.feeds import ALL_FEEDS, Feed, Sources
from tiffin.streaming import layers
from tiffin.streaming.runner import read_landed
from tiffin.warehouse import layout, staging
from tiffin.warehouse.layout import TableSpec
from tiffin.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def strict_then_lenient(
    warehouse: Warehouse, spec: TableSpec, start: Callable[..., StreamingQuery]
) -> int | None:
    """Run a table's stream in strict mode until caught up, restarting in quarantine mode on a constraint violation.

    Returns the table's row count at the time of the failure, or None if the strict run succeeded.
    """
    strict_settings = replace(layers.STRICT, history="current")
    try:
        start(settings=strict_settings).awaitTermination()
        return None
    except StreamingQueryException as exc:
        if ConstraintViolation.__name__ not in str(exc):
            raise
    log.warning(
        "A bad row stopped the strict load of %s, which goes on with a quarantine.",
        spec.name,
    )
    rows_at_failure = warehouse.read(spec).count()
    start(
        settings=replace(strict_settings, on_violation="quarantine")
    ).awaitTermination()
    return rows_at_failure


def warehouse_strict_recovery(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Run a strict backfill and report which loads failed, with row counts at failure and after recovery.

    For each feed, the rows preceding the first invalid row are landed and staged before the rest.
    """
    warehouse = Warehouse(spark, location)
    sources = Sources.parquet(spark, source_dir)
    landing_dir = f"{warehouse.location}/landing"
    run_with_recovery = partial(strict_then_lenient, warehouse)
    warehouse.set_up()

    def stage_feed(feed: Feed) -> int | None:
        load, df = staging.LOADS[feed], sources.read(feed)
        first_invalid_pos = load.rejects(df).agg(F.min(feed.position)).first()[0]
        precedes_invalid = F.col(feed.position) < first_invalid_pos
        for i, batch_df in enumerate(
            [df]
            if first_invalid_pos is None
            else [df.filter(precedes_invalid), df.filter(~precedes_invalid)]
        ):
            batch_df.write.parquet(
                f"{landing_dir}/{feed.name}", mode="append" if i else "error"
            )
            start_stream = partial(
                layers.stream_staging,
                warehouse,
                feed,
                read_landed(spark, landing_dir, feed),
            )
            rows_at_failure = run_with_recovery(load.spec, start_stream)
        return rows_at_failure

    def load_after(
        dependencies: list[Future],
        spec: TableSpec,
        start: Callable[..., StreamingQuery],
    ) -> int | None:
        for future in dependencies:
            future.result()
        return run_with_recovery(spec, start)

    staging_results = run_concurrently(
        spark, *(partial(stage_feed, feed) for feed in ALL_FEEDS)
    )
    futures: dict[TableSpec, Future] = {}
    with side_by_side(spark) as submit:
        for spec in layout.DETAIL_TABLES:
            parent_futures = [futures[parent] for parent in spec.parents.values()]
            futures[spec] = submit(
                load_after,
                parent_futures,
                spec,
                partial(layers.catch_up_table, warehouse, spec),
            )
        detail_futures = list(futures.values())
        for spec in layout.REPORT_TABLES:
            futures[spec] = submit(
                load_after,
                detail_futures,
                spec,
                partial(layers.stream_reports, warehouse, specs=[spec]),
            )

    counts_at_failure = {
        staging.LOADS[feed].spec: row_count
        for feed, row_count in zip(ALL_FEEDS, staging_results)
    }
    counts_at_failure |= {spec: future.result() for spec, future in futures.items()}
    return union_by_name(
        warehouse.read(spec).agg(
            F.lit(spec.name).alias("table_name"),
            F.lit(row_count is not None).alias("failed"),
            F.lit(row_count).cast("bigint").alias("rows_at_failure"),
            F.count("*").alias("stored_rows"),
        )
        for spec, row_count in counts_at_failure.items()
    )
