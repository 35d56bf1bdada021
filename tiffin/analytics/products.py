"""Product analytics: best sellers, frequent products and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.money import ratio
from tiffin.operators.joins import lookup
from tiffin.operators.pairs import frequent_pairs
from tiffin.operators.ranking import top_per_group
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.warehouse import records
from tiffin.warehouse.star import SourceStar, StarSchema
from tiffin.workspace import cut_lineage


def rank_best_sellers(star: StarSchema, top_n: int = 3) -> DataFrame:
    """Return the `top_n` products by revenue per restaurant and month, with their revenue share."""
    keys = ["restaurant_key", "order_month"]
    sales = cut_lineage(star.monthly_product_sales)
    monthly_totals = sales.groupBy(*keys).agg(F.sum("revenue").alias("month_revenue"))
    ranked = top_per_group(
        sales, keys, [F.desc("revenue"), "product_key"], top_n, "place"
    ).join(monthly_totals, keys)
    share = ratio("revenue", "month_revenue").alias("revenue_share")
    return ranked.select(*keys, "place", "product_key", "revenue", "units", share)


def top_products_per_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top three products by revenue per restaurant and month."""
    return rank_best_sellers(SourceStar.parquet(spark, source_dir))


def find_co_purchased_pairs(outbox: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` orders, with their lift."""
    items = records.parse_payment_items(outbox, "product_id", "quantity").filter(
        "quantity > 0"
    )
    basket_items = cut_lineage(
        items.selectExpr("order_key AS basket", "product_id AS item")
        .dropna()
        .distinct()
    )
    total_baskets = basket_items.select("basket").distinct().count()
    basket_counts = basket_items.groupBy("item").count()
    pairs = frequent_pairs(basket_items, min_baskets).toDF(
        "product_a", "product_b", "baskets_both"
    )
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            basket_counts.toDF(f"product_{side}", f"baskets_{side}"),
            [f"product_{side}"],
        )
    lift = ratio("baskets_both", "baskets_a") * ratio(F.lit(total_baskets), "baskets_b")
    return pairs.select(
        "product_a",
        "product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def product_basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products frequently bought together, for bundles and recommendations."""
    return find_co_purchased_pairs(
        Sources.parquet(spark, source_dir).read(feeds.BONUS_OUTBOX)
    )


def find_frequent_products(outbox: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return products that account for more than `min_share` of all paid items.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    items = records.parse_payment_items(outbox, "product_id").dropna(
        subset="product_id"
    )
    counts = cut_lineage(
        items.groupBy("product_id").agg(F.count("*").alias("items_estimate"))
    )
    total_items = counts.agg(F.sum("items_estimate")).first()[0] or 0
    frequent_products = counts.filter(F.col("items_estimate") > min_share * total_items)
    return frequent_products.withColumn(
        "total_items", F.lit(total_items).cast("bigint")
    )


def approx_frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products that exceed a minimum share of all paid items."""
    return find_frequent_products(
        Sources.parquet(spark, source_dir).read(feeds.BONUS_OUTBOX)
    )
