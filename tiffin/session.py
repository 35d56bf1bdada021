"""Spark session configuration and helpers for running independent Spark jobs concurrently."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings required for correct results or skew handling. All can be changed on a running session.
REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key; otherwise the whole payload would fail to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Lookup joins rely on adaptive query execution to split partitions skewed by a hot key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables are highly compressed, so Spark would otherwise broadcast ones that are too large.
    "spark.sql.sources.fileCompressionFactor": "3",
}

# Settings that only take effect when the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # With the Spark UI disabled, nothing reads the retained plan, job and stage history.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.retainedJobs": "100",
    "spark.ui.retainedStages": "100",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression costs more than a small load itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One warehouse run compiles several hundred stages, and every later run needs the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MAX_CONCURRENT_STEPS = 32

log = logging.getLogger(__name__)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a configured Spark session. Omit `master` under spark-submit, which sets it."""
    builder = SparkSession.builder.appName("tiffin").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def labelled(spark: SparkSession, step: str) -> Iterator[None]:
    """Set the Spark job description to distinguish concurrent steps, and log the step's duration."""
    sc = spark.sparkContext
    start_time = time.monotonic()
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(step)
    try:
        yield
    except Exception as exc:
        exc.add_note(f"Failed step: {step}")
        raise
    finally:
        sc.setJobDescription(previous_description)
    log.info("%s took %.1f s", step, time.monotonic() - start_time)


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield `submit(step, *args)`, which runs a step on a thread in the caller's job group. Wait for all on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        yield lambda step, *args: pool.submit(
            inheritable_thread_target(spark)(step), *args
        )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Every step runs to completion even if another fails; the first failure is raised afterwards.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with side_by_side(spark) as submit:
        futures = [submit(step) for step in steps[1:]]
        first_result = steps[0]()
    return [first_result, *(future.result() for future in futures)]
