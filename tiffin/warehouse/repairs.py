"""Data repair utilities: replay quarantined and pending records, and merge duplicate rows inserted by a loader."""

import string
from collections.abc import Mapping
from graphlib import TopologicalSorter
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.json_values import Repairs
from tiffin.operators.joins import lookup, union_by_name
from tiffin.operators.merge import OUTCOME, REJECTED, WAITING
from tiffin.operators.quality import (
    check_reference,
    flag_violations,
    require_unique,
    require_valid,
)
from tiffin.operators.ranking import latest_per_key
from tiffin.tables import Table
from tiffin.warehouse import detail, layout
from tiffin.warehouse.layout import TableSpec
from tiffin.warehouse.mappings import LOADS
from tiffin.warehouse.store import Warehouse
from tiffin.workspace import Scratch, cut_lineage

LOADED = "loaded"
REPAIRABLE_TABLES = (layout.DELIVERIES, layout.SALES)


def tidy_key(value: str) -> str:
    """Return a SQL expression that trims spaces and lowercases ASCII letters."""
    return f"translate(trim({value}), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def decimal_point(value: str) -> str:
    """Return a SQL expression that replaces the decimal comma in an amount such as 12,50 with a point."""
    return rf"regexp_replace({value}, r'\A([0-9]+),([0-9][0-9]?)\z', '$1.$2')"


def optional_amount(value: str) -> str:
    """Return a SQL expression that applies `decimal_point` and defaults nulls to 0."""
    return f"coalesce({decimal_point(value)}, '0')"


STANDARD_REPAIRS = MappingProxyType(
    {
        **dict.fromkeys(("order_id", "courier_id", "product_id"), tidy_key),
        **dict.fromkeys(("tip_sum", "bonus_payment", "bonus_grant"), optional_amount),
        "price": decimal_point,
    }
)


def replay(
    warehouse: Warehouse, spec: TableSpec, rules: Repairs = STANDARD_REPAIRS
) -> DataFrame:
    """Reprocess a table's rejected and pending records from their staged payloads, applying the repair rules.

    Returns each record with its `old_state` and `new_state`. Staging and cursors are not modified, so the replay
    can be retried with different rules. Replaying with the same rules is idempotent.
    """
    load = LOADS[spec]
    key_columns = list(LOADS[spec].identity)
    pending_df = detail.get_pending_table(warehouse, spec).read().select(key_columns)
    # A malformed payload is rejected as a whole and has no record to repair.
    rejected_df = (
        warehouse.quarantine(spec)
        .records(pending_df.schema)
        .select(key_columns)
        .dropna()
    )
    old_states = union_by_name(
        [
            pending_df.withColumn("old_state", F.lit(WAITING)),
            rejected_df.withColumn("old_state", F.lit(REJECTED)),
        ]
    )
    with Scratch(warehouse.spark) as scratch:
        replay_df = scratch.keep(latest_per_key(old_states, key_columns, ["old_state"]))
        # These records are spread across the full history, so key range pruning cannot narrow the payload lookup.
        lookup_keys = replay_df.select(key_columns[0]).toDF(*load.staged.key)
        staged_df = warehouse.table(load.staged).find(
            lookup_keys, load.staged.key, sparse=True
        )
        records = load.extract(staged_df, rules).join(
            replay_df, key_columns, "left_semi"
        )
        reprocessed_df = detail.reprocess_records(
            warehouse, spec, records, scratch
        ).rows.join(replay_df, key_columns)
        new_state = (
            F.when(F.col(OUTCOME).isin(REJECTED, WAITING), F.col(OUTCOME))
            .otherwise(LOADED)
            .alias("new_state")
        )
        return cut_lineage(
            reprocessed_df.select(
                *(column.name for column in load.record), "old_state", new_state
            )
        )


def get_id_mapping_table(table: Table) -> Table:
    """Return the `old_id` to `new_id` mapping table that `merge_duplicates` writes for `table`."""
    return Table(
        table.spark, f"{table.path}_ids", "old_id bigint, new_id bigint", ["old_id"]
    )


def merge_duplicates(
    business_keys: Mapping[Table, str],
    foreign_keys: Mapping[Table, Mapping[str, Table]],
) -> None:
    """Deduplicate dimensions whose updates were loaded as inserts, and remove the resulting join fan-out from facts.

    `business_keys` gives each dimension's business key. Rows sharing a key are merged under the lowest `id`, with the
    values of the highest. `foreign_keys` gives each table's foreign keys, which are remapped. Non-dimension tables keep
    only rows referencing the lowest `id`: every fact joined to that row once, so legitimate duplicates are preserved.

    No table is overwritten unless the results pass uniqueness and referential integrity checks. Child tables are
    overwritten first, so an interrupted repair is safe to rerun.
    """
    parents = {
        table: foreign_keys.get(table, {}).values()
        for table in (*business_keys, *foreign_keys)
    }
    sorted_tables = list(TopologicalSorter(parents).static_order())
    repaired_dfs = {}
    id_mappings = {}
    with Scratch(sorted_tables[0].spark) as scratch:
        for table in sorted_tables:
            df = table.read()
            if key := business_keys.get(table):
                require_unique(df, ["id"])
                require_valid(
                    flag_violations(df, {f"missing:{key}": f"`{key}` IS NULL"}),
                    table.path,
                )
                min_ids = df.groupBy(key).agg(F.min("id").alias("new_id"))
                id_mappings[table] = scratch.keep(
                    lookup(df, min_ids, [key]).selectExpr("id AS old_id", "new_id")
                )
                df = (
                    latest_per_key(df, [key], ["id"])
                    .join(min_ids, key)
                    .withColumn("id", F.col("new_id"))
                )
            df = flag_violations(df.drop("new_id"), {})
            for column, parent in foreign_keys.get(table, {}).items():
                if parent in id_mappings:
                    df = lookup(
                        df,
                        id_mappings[parent].withColumnRenamed("old_id", column),
                        [column],
                        "left",
                    )
                    if not key:
                        df = df.filter(
                            F.isnull("new_id") | (F.col("new_id") == F.col(column))
                        )
                    df = df.withColumn(column, F.coalesce("new_id", column)).drop(
                        "new_id"
                    )
                df = check_reference(
                    df, column, repaired_dfs[parent], "id", f"dangling:{column}"
                )
            repaired_dfs[table] = scratch.keep(df)
            require_valid(repaired_dfs[table], table.path)
            if key:
                require_unique(repaired_dfs[table], [key])
        for table, id_mapping in id_mappings.items():
            get_id_mapping_table(table).upsert(id_mapping)
        for table in reversed(sorted_tables):
            table.replace(repaired_dfs[table])
