"""Exact co-occurrence counts for frequent item pairs, without enumerating every pair in very large baskets.

Uses prefix filtering, as in set-similarity joins. A pair that occurs in `support` baskets occurs in at least
one that is not among the `support - 1` largest of either item. Each item's largest baskets can therefore be
excluded from candidate generation and checked afterwards, only for candidates from the other baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup, union_by_name
from tiffin.operators.ranking import top_per_group
from tiffin.workspace import cut_lineage


def frequent_pairs(
    basket_items: DataFrame, support: int, block_items: int = 128
) -> DataFrame:
    """Return the pairs `item_a < item_b` that co-occur in at least `support` baskets, with the count in `together`.

    `basket_items` has one row per `basket` and `item`, and is scanned several times. Baskets with more than
    `block_items` items count as large, and are split into blocks of about that size to distribute pair generation.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= support)
    )
    basket_items = lookup(basket_items, frequent_items, ["item"], "left_semi")
    large_baskets = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > block_items)
    )
    basket_items = cut_lineage(lookup(basket_items, large_baskets, ["basket"], "left"))

    large_basket_items = basket_items.filter(F.isnotnull("size"))
    largest_per_item = top_per_group(
        large_basket_items, ["item"], [F.desc("size"), "basket"], support - 1, "place"
    )
    excluded = largest_per_item.groupBy("item").agg(
        F.collect_list("basket").alias("withheld")
    )
    prefix_items = basket_items.join(largest_per_item, ["basket", "item"], "left_anti")
    pair_cols = ["item_a", "item_b"]
    prefix_counts = (
        _pairs(prefix_items, block_items)
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("together"))
    )

    candidates = prefix_counts
    for side in ("a", "b"):
        candidates = lookup(
            candidates,
            excluded.toDF(f"item_{side}", f"withheld_{side}"),
            [f"item_{side}"],
            "left",
        )
    excluded_baskets = F.array_union(
        *(F.coalesce(f"withheld_{side}", F.array()) for side in ("a", "b"))
    )
    viable_candidates = candidates.filter(
        F.col("together") + F.size(excluded_baskets) >= support
    )
    matches = viable_candidates.select(
        *pair_cols, F.explode(excluded_baskets).alias("basket")
    )
    for side in pair_cols:
        matches = lookup(
            matches,
            large_basket_items.select("basket", F.col("item").alias(side)),
            ["basket", side],
            "left_semi",
        )

    counts = prefix_counts.join(matches.groupBy(*pair_cols).count(), pair_cols, "left")
    totals = counts.select(
        *pair_cols, (F.col("together") + F.zeroifnull("count")).alias("together")
    )
    return totals.filter(F.col("together") >= support)


def _pairs(basket_items: DataFrame, block_items: int) -> DataFrame:
    """Generate one row for each item pair in each basket."""
    with_block_count = basket_items.withColumn(
        "blocks", F.coalesce(F.ceil(F.col("size") / block_items), F.lit(1))
    )
    blocks = with_block_count.groupBy(
        "basket", "blocks", F.pmod(F.xxhash64("item"), "blocks").alias("block")
    ).agg(F.collect_list("item").alias("items"))
    later_block = F.explode(F.sequence(F.col("block") + 1, F.col("blocks") - 1))
    cross_block = (
        blocks.filter("block + 1 < blocks")
        .select("basket", "items", later_block.alias("block"))
        .join(
            blocks.filter("blocks > 1").selectExpr(
                "basket", "block", "items AS partners"
            ),
            ["basket", "block"],
        )
    )
    same_block = blocks.selectExpr("items", "items AS partners", "true AS within")
    block_pairs = union_by_name([same_block, cross_block.select("items", "partners")])
    pairs = block_pairs.withColumn("one", F.explode("items")).withColumn(
        "other", F.explode("partners")
    )
    return pairs.filter("within IS NULL OR one < other").select(
        F.least("one", "other").alias("item_a"),
        F.greatest("one", "other").alias("item_b"),
    )
