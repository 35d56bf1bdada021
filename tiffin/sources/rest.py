"""REST source that reads an offset-paginated JSON endpoint in parallel on the executors.

The endpoint only signals the end of the data with an empty page. Offset ranges are therefore fetched in
increasingly large waves of parallel tasks until one hits an empty page. All items before that offset are kept.
"""

import json
import re
import sys
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.times import literal
from tiffin.operators.joins import union_by_name
from tiffin.sources.feeds import Reader
from tiffin.workspace import make_scratch_path, make_unique_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a request's query parameters and returns a JSON array as text, or raises on failure.
Endpoint = Callable[[Mapping[str, str | int]], str]

# Offset pagination requires a stable sort order with new items last.
OLDEST_FIRST = {"sort_field": "date", "sort_direction": "asc"}

_ITEM_SCHEMA = "item_offset bigint, payload string"
_FIRST_WAVE_PAGES_PER_TASK = 16
_WAVE_GROWTH = 8
_ITEMS_PER_BATCH = 5_000
_WHITE_SPACE = re.compile(r"[ \t\r\n]*")


@dataclass(frozen=True)
class HttpEndpoint:
    """Sends GET requests to `url`. HTTP errors fail the task and, once Spark's retries are exhausted, the read."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60

    def __call__(self, params: Mapping[str, str | int]) -> str:
        separator = "&" if "?" in self.url else "?"
        request_url = self.url + separator + urllib.parse.urlencode(params)
        request = urllib.request.Request(request_url, headers=dict(self.headers))
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode("utf-8")


def read_pages(
    spark: SparkSession,
    endpoint: Endpoint,
    window: tuple[datetime, datetime] | None = None,
    first_offset: int = 0,
    page_limit: int | None = None,
    connections: int = 8,
    order: Mapping[str, str] = OLDEST_FIRST,
) -> DataFrame:
    """Return one row per item up to the first empty page, with its `item_offset` and raw JSON `payload`.

    Every request includes `order`, and `window` as `from` and `to`. The endpoint determines the page size. If
    `page_limit` is set, at most that many requests are made, sequentially. Fetched items are materialized, so
    actions on the result never call the endpoint again.
    """
    query_params = {
        **order,
        **dict(zip(("from", "to"), (bound.isoformat(" ") for bound in window or ()))),
    }
    scratch_dir = make_scratch_path(spark, "pages")

    def fetch_wave(starts: DataFrame, span: int, wave_stop: int) -> DataFrame:
        fetch = partial(
            _fetch_ranges, endpoint, query_params, span, wave_stop, page_limit
        )
        path = make_unique_path(scratch_dir, "wave")
        starts.mapInArrow(fetch, _ITEM_SCHEMA).write.parquet(path)
        return spark.read.schema(_ITEM_SCHEMA).parquet(path)

    if page_limit is not None:
        return fetch_wave(
            spark.range(first_offset, first_offset + 1, 1, 1), sys.maxsize, sys.maxsize
        ).dropna()

    page_size = max(
        len(_split_items(endpoint({**query_params, "offset": first_offset}))), 1
    )
    wave_dfs, wave_start, end_offset, span = (
        [],
        first_offset,
        sys.maxsize,
        page_size * _FIRST_WAVE_PAGES_PER_TASK,
    )
    while wave_start < end_offset:
        wave_stop = wave_start + span * connections
        wave_dfs.append(
            fetch_wave(
                spark.range(wave_start, wave_stop, span, connections), span, wave_stop
            )
        )
        first_empty_offset = (
            wave_dfs[-1]
            .filter(F.isnull("payload"))
            .agg(F.min("item_offset"))
            .first()[0]
        )
        if first_empty_offset is not None:
            end_offset = first_empty_offset
        wave_start, span = wave_stop, span * _WAVE_GROWTH
    return union_by_name(wave_dfs).filter(F.col("item_offset") < end_offset)


def paged_reader(spark: SparkSession, endpoint: Endpoint, **options) -> Reader:
    """Create a reader that resumes a paginated feed after the cursor. `options` are passed to `read_pages`."""

    def read(after: int, limit: int | None = None) -> DataFrame:
        fetched_at = literal(datetime.now(UTC).replace(tzinfo=None))
        read_options = options if limit is None else {**options, "page_limit": limit}
        items_df = read_pages(spark, endpoint, first_offset=after + 1, **read_options)
        return items_df.select(
            F.col("item_offset").alias("feed_offset"),
            fetched_at.alias("fetched_at"),
            "payload",
        )

    return read


def _fetch_ranges(
    endpoint: Endpoint,
    terms: Mapping[str, str],
    span: int,
    wave_stop: int,
    page_limit: int | None,
    starts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fetch each offset range, continuing past partial pages. An empty page yields one row with a null payload."""

    def iter_pages(offset: int, end_offset: int) -> Iterator[list[str | None]]:
        while offset < end_offset:
            page = _split_items(endpoint({**terms, "offset": offset}))[
                : end_offset - offset
            ]
            yield page or [None]
            offset += len(page) or end_offset

    for start in chain.from_iterable(batch.column(0).to_pylist() for batch in starts):
        items = chain.from_iterable(
            islice(iter_pages(start, min(start + span, wave_stop)), page_limit)
        )
        while payloads := list(islice(items, _ITEMS_PER_BATCH)):
            offsets = pa.array(range(start, start + len(payloads)), pa.int64())
            yield pa.record_batch(
                {"item_offset": offsets, "payload": pa.array(payloads, pa.string())}
            )
            start += len(payloads)


def _split_items(page: str) -> list[str]:
    """Split a JSON array into its elements, preserving the raw text of each."""
    elements = json.loads(page)
    if not isinstance(elements, list):
        raise ValueError("The endpoint did not answer with a JSON list.")
    decoder, items, end = json.JSONDecoder(), [], 0
    for _ in elements:
        after_separator = _WHITE_SPACE.match(page, end).end() + 1
        start = _WHITE_SPACE.match(page, after_separator).end()
        end = decoder.raw_decode(page, start)[1]
        items.append(page[start:end])
    return items
