"""Feed definitions for the three source systems, and a common interface for cursor-based incremental reads."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.times import literal
from tiffin.operators.batches import next_batch
from tiffin.session import configure

CursorValue = int | datetime

# Returns a feed's rows after the given cursor value, and possibly earlier ones. An optional limit caps the number
# of pages for a paginated feed. For other feeds it caps the number of rows, oldest first, plus any tied with the last.
Reader = Callable[[CursorValue, int | None], DataFrame]

# Initial cursor values, used before the first load.
BEFORE_FIRST_ID = -1
START_OF_HISTORY = datetime(2022, 1, 1)

# Rows per page when an extract is read in place of a paginated endpoint.
PAGE_SIZE = 50


@dataclass(frozen=True, eq=False)
class Feed:
    """A source table. The `cursor` column drives incremental loads; the `position` column records arrival order."""

    name: str
    columns: Mapping[str, str]
    cursor: str
    position: str
    start: CursorValue = BEFORE_FIRST_ID
    time: str | None = None

    def schema(self, *names: str) -> str:
        """Return the DDL schema string for the named columns, or for all columns by default."""
        return ", ".join(
            f"`{name}` {self.columns[name]}" for name in names or self.columns
        )


def _relational_feed(name: str, time: str | None = None, /, **columns: str) -> Feed:
    return Feed(
        name, {"id": "bigint", **columns}, cursor="id", position="id", time=time
    )


def _document_feed(name: str, /, **fields: str) -> Feed:
    columns = {
        "read_seq": "bigint",
        "_id": "string",
        **fields,
        "update_ts": "timestamp_ntz",
    }
    return Feed(
        name,
        columns,
        cursor="update_ts",
        position="read_seq",
        start=START_OF_HISTORY,
        time="update_ts",
    )


def _paged_feed(name: str) -> Feed:
    columns = {
        "feed_offset": "bigint",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    }
    return Feed(
        name, columns, cursor="feed_offset", position="feed_offset", time="fetched_at"
    )


BONUS_RANKS = _relational_feed(
    "bonus_ranks",
    name="string",
    bonus_percent="decimal(19,5)",
    min_payment_threshold="decimal(19,5)",
)
BONUS_USERS = _relational_feed("bonus_users", order_user_id="string")
BONUS_OUTBOX = _relational_feed(
    "bonus_outbox",
    "event_ts",
    event_ts="timestamp_ntz",
    event_type="string",
    event_value="string",
)
USER_DOCS = _document_feed(
    "user_docs", name="string", login="string", device_id="string"
)
RESTAURANT_DOCS = _document_feed(
    "restaurant_docs",
    name="string",
    menu="array<struct<_id string, name string, price decimal(24,10), category string>>",
)
ORDER_DOCS = _document_feed(
    "order_docs",
    date="timestamp_ntz",
    final_status="string",
    restaurant="struct<id string>",
    user="struct<id string>",
    statuses="array<struct<status string, dttm timestamp_ntz>>",
    order_items="array<struct<id string, name string, price decimal(14,2), quantity int>>",
    cost="decimal(14,2)",
    remark="string",
)
COURIER_FEED = _paged_feed("courier_feed")
DELIVERY_FEED = _paged_feed("delivery_feed")

BONUS_SYSTEM = (BONUS_RANKS, BONUS_USERS, BONUS_OUTBOX)
ORDER_SYSTEM = (USER_DOCS, RESTAURANT_DOCS, ORDER_DOCS)
DELIVERY_SYSTEM = (COURIER_FEED, DELIVERY_FEED)
ALL_FEEDS = BONUS_SYSTEM + ORDER_SYSTEM + DELIVERY_SYSTEM


class Sources:
    """A registry of readers, one per feed.

    A DataFrame read from a `repeatable` feed returns the same rows on every scan: true of files, not of live systems.
    """

    def __init__(
        self,
        spark: SparkSession,
        readers: Mapping[Feed, Reader],
        repeatable: Iterable[Feed] = (),
    ):
        self.spark = configure(spark)
        self.repeatable = frozenset(repeatable)
        self._readers = dict(readers)

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> "Sources":
        """Create sources that read the `<feed>.parquet` extracts in `folder`."""

        def read(feed: Feed, after: CursorValue, limit: int | None) -> DataFrame:
            df = spark.read.schema(feed.schema()).parquet(
                f"{folder}/{feed.name}.parquet"
            )
            if limit is None:
                return df
            new_df = df.filter(F.col(feed.cursor) > literal(after))
            return next_batch(
                new_df,
                feed.cursor,
                limit * (PAGE_SIZE if feed in DELIVERY_SYSTEM else 1),
                feed.position,
            )

        return cls(
            spark,
            {feed: partial(read, feed) for feed in ALL_FEEDS},
            repeatable=ALL_FEEDS,
        )

    def with_readers(self, readers: Mapping[Feed, Reader]) -> "Sources":
        """Return a copy with the readers of the given feeds overridden."""
        return Sources(
            self.spark,
            {**self._readers, **readers},
            self.repeatable.difference(readers),
        )

    def read(
        self, feed: Feed, after: CursorValue | None = None, limit: int | None = None
    ) -> DataFrame:
        """Read rows whose cursor value is strictly greater than `after`, which defaults to the feed's initial cursor.

        `limit` is passed to the source. It counts pages for a paginated feed, otherwise the oldest rows plus ties.
        """
        if feed not in self._readers:
            raise LookupError(f"No source is configured for {feed.name}.")
        after = feed.start if after is None else after
        return self._readers[feed](after, limit).filter(
            F.col(feed.cursor) > literal(after)
        )

    def as_of(self, cutoff: datetime, only: Iterable[Feed] = ALL_FEEDS) -> "Sources":
        """Return sources with the feeds in `only` as of just before `cutoff`, for backfills and restatements.

        A log is truncated before its first row at or after the cutoff, so late-arriving rows are excluded even if
        they have an earlier timestamp. Feeds without a time column are not filtered.
        """

        @cache
        def build_cutoff_filter(feed: Feed) -> Column:
            if feed.time is None:
                return F.lit(True)
            at_or_after_cutoff = F.col(feed.time) >= literal(cutoff)
            if feed.time == feed.cursor:
                return ~at_or_after_cutoff
            upper_bound = (
                self.read(feed)
                .filter(at_or_after_cutoff)
                .agg(F.min(feed.cursor))
                .first()[0]
            )
            return (
                F.lit(True) if upper_bound is None else F.col(feed.cursor) < upper_bound
            )

        def read(feed: Feed, after: CursorValue, limit: int | None) -> DataFrame:
            return self.read(feed, after, limit).filter(build_cutoff_filter(feed))

        return Sources(
            self.spark,
            self._readers | {feed: partial(read, feed) for feed in only},
            self.repeatable,
        )
