"""Data quality checks that validate incoming data against the warehouse's constraints before loading.

Invalid rows are written to quarantine tables under `location`; with `on_violation="fail"` they raise
`ConstraintViolation` instead. Quarantine tables retain rows from earlier runs, but each run reports only its own.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.json_values import json_type, field_type_for
from tiffin.functions.money import MONEY, total
from tiffin.operators import payloads, quality
from tiffin.operators.joins import lookup, union_by_name
from tiffin.operators.payloads import PROBLEM
from tiffin.operators.quality import VIOLATIONS, Field, OnViolation, Quarantine
from tiffin.session import run_concurrently
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.tables import write_table
from tiffin.warehouse import layout, mappings, records
from tiffin.warehouse.layout import TableSpec
from tiffin.warehouse.star import SourceStar
from tiffin.workspace import cut_lineage, make_scratch_path

DELIVERY_COLUMNS = (
    Field("delivery_id", "string"),
    Field("order_id", "string"),
    Field("courier_id", "string"),
    Field("order_ts", "timestamp_ntz"),
    Field("rate", "smallint"),
    Field("tip_sum", MONEY),
)


def json_canonical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each delivery payload as canonical JSON, with the earliest offset of an equivalent payload."""
    parsed = payloads.parse_objects(
        Sources.parquet(spark, source_dir).read(feeds.DELIVERY_FEED), "payload"
    )
    drafts = cut_lineage(
        payloads.draft_canonical(parsed, "payload", "canonical").drop("payload")
    )
    canonical = payloads.finish_canonical(drafts, "canonical").withColumn(
        "digest", F.sha2("canonical", 256)
    )
    first_offsets = canonical.groupBy("digest").agg(
        F.min("feed_offset").alias("same_as")
    )
    return lookup(canonical, first_offsets, ["digest"]).select(
        "feed_offset", "canonical", "same_as"
    )


def json_parse_strict(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    on_violation: OnViolation = "quarantine",
) -> DataFrame:
    """Return every payload that is not exactly one JSON object, including its raw text."""
    sources = Sources.parquet(spark, source_dir)
    events = sources.read(feeds.BONUS_OUTBOX).filter(
        F.col("event_type") == records.PAYMENT_EVENT
    )
    checked = quality.check_json(
        payloads.parse_payloads(_payload_texts(sources, events), "raw_text")
    )
    quarantine = Quarantine(spark, f"{_folder(spark, location)}/payloads")
    results = checked.select(
        "source_table", "position", PROBLEM, "raw_text", VIOLATIONS
    )
    quality.enforce_constraints(
        results, on_violation, quarantine, ["source_table", "position"]
    )
    return quarantine.records(results.drop(VIOLATIONS).schema, last_added=True).drop(
        "reasons"
    )


def payload_field_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile schema drift: the payload count and first and last seen times per top-level field and JSON type."""
    sources = Sources.parquet(spark, source_dir)
    events = records.filter_payment_events(
        sources.read(feeds.BONUS_OUTBOX)
    ).withColumnRenamed("event_id", "id")
    fields = payloads.parse_objects(_payload_texts(sources, events), "raw_text").select(
        "source_table",
        "seen_at",
        F.explode(payloads.cast_payload("map<string, variant>")).alias(
            "field_name", "value"
        ),
    )
    return fields.groupBy(
        "source_table", "field_name", json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("payloads"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )


def conform_schema(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    on_violation: OnViolation = "quarantine",
    columns: Sequence[Field] = DELIVERY_COLUMNS,
) -> DataFrame:
    """Parse each delivery payload into typed columns, listing those that fail validation in `bad_fields`.

    Each of `columns` is read from the JSON field of the same name. A column's default applies only when the field
    is missing from the payload, not when its value is null or cannot be cast.
    """
    output_dir = _folder(spark, location)
    names = [column.name for column in columns]
    feed = Sources.parquet(spark, source_dir).read(feeds.DELIVERY_FEED)
    field_types = {column.name: field_type_for(column.type) for column in columns}
    fields = payloads.read_fields(payloads.parse_objects(feed, "payload"), field_types)
    for name, spark_type, _, default in columns:
        if default is not None:
            default_if_missing = F.when(
                payloads.is_field_missing(name), F.lit(default).cast(spark_type)
            )
            fields = fields.withColumn(
                name, default_if_missing.otherwise(F.col(name).try_cast(spark_type))
            )
    checked = cut_lineage(
        quality.conform_to_schema(fields, columns).select(
            "feed_offset", *names, VIOLATIONS
        )
    )

    quarantine = Quarantine(spark, f"{output_dir}/rejected")
    valid = quality.enforce_constraints(
        checked, on_violation, quarantine, ["feed_offset"]
    )
    conforming = write_table(valid, f"{output_dir}/conforming")
    bad_fields = F.array_sort(
        F.transform("reasons", lambda reason: F.substring_index(reason, ":", -1))
    )
    rejected = quarantine.records(conforming.schema, last_added=True).withColumn(
        "bad_fields", F.concat_ws(",", bad_fields)
    )
    return conforming.withColumn("bad_fields", F.lit("")).unionByName(
        rejected.drop("reasons")
    )


def check_ranges(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    on_violation: OnViolation = "quarantine",
    rules: Mapping[TableSpec, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Count the incoming values that pass or fail each range rule. `rules` overrides the default rules per table."""
    output_dir = _folder(spark, location)
    read = Sources.parquet(spark, source_dir).read
    deliveries = records.get_latest_deliveries(
        read(feeds.DELIVERY_FEED), "rate", "tip_sum"
    )
    items = records.build_priced_items(read(feeds.BONUS_OUTBOX)).dropna(
        subset="item_pos"
    )
    inputs = {
        layout.STG_RANKS: (read(feeds.BONUS_RANKS), ["id"]),
        layout.PRODUCTS: (
            records.explode_menu_entries(
                records.get_latest_versions(read(feeds.RESTAURANT_DOCS))
            ),
            ["restaurant_key", "menu_pos"],
        ),
        layout.TIMESTAMPS: (
            records.extract_closing_statuses(
                records.get_latest_versions(read(feeds.ORDER_DOCS))
            ),
            ["order_key", "status_pos"],
        ),
        layout.DELIVERIES: (
            deliveries.select("delivery_id", "rate", total("tip_sum").alias("tip_sum")),
            ["delivery_id"],
        ),
        layout.SALES: (
            items.select(
                "event_id", "item_pos", "count", "price", *records.SALE_AMOUNTS
            ),
            ["event_id", "item_pos"],
        ),
    }

    def validate(spec: TableSpec, rows: DataFrame, identity: list[str]) -> DataFrame:
        rows = cut_lineage(rows)
        table_rules = (rules or {}).get(spec, spec.rules)
        quarantine = Quarantine(spark, f"{output_dir}/{spec.name}")
        quality.enforce_constraints(
            quality.check_rules(rows, table_rules), on_violation, quarantine, identity
        )
        return quality.rule_outcomes(rows, table_rules)

    return union_by_name(
        run_concurrently(
            spark, *(partial(validate, spec, *args) for spec, args in inputs.items())
        )
    )


def check_unique(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    on_violation: OnViolation = "quarantine",
) -> DataFrame:
    """Report duplicate account users, couriers, deliveries and order lines, with their first and last positions."""
    read = Sources.parquet(spark, source_dir).read

    def select_keys(
        rows: DataFrame,
        name: str,
        position: str,
        key_1: str,
        key_2: str = "''",
        item_pos: str = "0",
    ) -> DataFrame:
        keys = rows.selectExpr(f"'{name}'", key_1, key_2, position, item_pos)
        return keys.toDF("check_name", "key_1", "key_2", "position", "item_pos")

    items = records.parse_payment_items(read(feeds.BONUS_OUTBOX), "product_id")
    deliveries = records.parse_delivery_fields(read(feeds.DELIVERY_FEED), "delivery_id")
    occurrences = union_by_name(
        [
            select_keys(read(feeds.BONUS_USERS), "account_user", "id", "order_user_id"),
            select_keys(
                records.parse_courier_items(read(feeds.COURIER_FEED)),
                "courier_id",
                "feed_offset",
                "_id",
            ),
            select_keys(deliveries, "delivery_id", "feed_offset", "delivery_id"),
            select_keys(
                items,
                "order_product",
                "event_id",
                "order_key",
                "product_id",
                "item_pos",
            ),
        ]
    )
    key = ["check_name", "key_1", "key_2"]
    quarantine = Quarantine(spark, f"{_folder(spark, location)}/repeated")
    checked = quality.check_unique(cut_lineage(occurrences), key)
    quality.enforce_constraints(
        checked, on_violation, quarantine, ["check_name", "position", "item_pos"]
    )
    return (
        quarantine.records(occurrences.schema, last_added=True)
        .groupBy(*key)
        .agg(
            F.count("*").alias("copies"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )
    )


def check_foreign_keys(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    on_violation: OnViolation = "quarantine",
) -> DataFrame:
    """Count the incoming orphan rows and distinct missing parent keys for each foreign key in the model."""
    output_dir = _folder(spark, location)
    star = SourceStar.parquet(spark, source_dir)
    star.pin("timestamps", "orders")
    parents = {
        mappings.USER_FK: star.users,
        mappings.RESTAURANT_FK: star.restaurants,
        mappings.TIMESTAMP_FK: star.timestamps,
        mappings.COURIER_FK: star.couriers,
        mappings.PRODUCT_FK: star.products,
        mappings.ORDER: star.orders,
    }
    children = {
        "order": layout.ORDERS,
        "product": layout.PRODUCTS,
        "delivery": layout.DELIVERIES,
        "sale": layout.SALES,
    }

    def validate(child: str, spec: TableSpec) -> DataFrame:
        load = mappings.LOADS[spec]
        rows = star.accepted(spec)
        foreign_keys = {f"{child}_{fk.name}": fk for fk in load.references}
        for name, fk in foreign_keys.items():
            rows = quality.check_reference(rows, fk.key, parents[fk], fk.key, name)
        rows = cut_lineage(rows)
        quality.enforce_constraints(
            rows,
            on_violation,
            Quarantine(spark, f"{output_dir}/{spec.name}"),
            load.identity,
        )
        return _orphan_counts(rows, {name: fk.key for name, fk in foreign_keys.items()})

    return union_by_name(
        run_concurrently(
            spark, *(partial(validate, *child) for child in children.items())
        )
    )


def _orphan_counts(checked: DataFrame, fk_cols: Mapping[str, str]) -> DataFrame:
    """Return one row of orphan counts per relationship. `fk_cols` maps relationship names to foreign key columns."""
    orphan_keys = (
        F.when(quality.violates_rule(name), F.col(key)).alias(name)
        for name, key in fk_cols.items()
    )
    metrics = (
        F.struct(
            F.lit(name).alias("relationship"),
            F.expr("zeroifnull(sum(count)) AS child_rows"),
            F.expr(
                f"zeroifnull(sum(count) FILTER (WHERE {name} IS NOT NULL)) AS orphan_rows"
            ),
            F.count_distinct(name).alias("missing_keys"),
        )
        for name in fk_cols
    )
    return (
        checked.groupBy(*orphan_keys)
        .count()
        .agg(F.array(*metrics).alias("figures"))
        .select(F.inline("figures"))
    )


def _payload_texts(sources: Sources, events: DataFrame) -> DataFrame:
    """Union the raw JSON payloads from the given outbox events and both paginated feeds."""
    payload_dfs = [
        events.select(F.lit(feeds.BONUS_OUTBOX.name), "id", "event_ts", "event_value")
    ]
    for feed in feeds.DELIVERY_SYSTEM:
        payload_dfs.append(
            sources.read(feed).select(
                F.lit(feed.name), "feed_offset", "fetched_at", "payload"
            )
        )
    return union_by_name(
        df.toDF("source_table", "position", "seen_at", "raw_text") for df in payload_dfs
    )


def _folder(spark: SparkSession, location: str | None) -> str:
    return location or make_scratch_path(spark, "checks")
