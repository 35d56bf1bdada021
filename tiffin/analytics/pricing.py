"""Pricing analytics: charged versus menu prices, menu changes and their impact on revenue."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.money import money, ratio, sum_or_zero, total
from tiffin.functions.times import month_of
from tiffin.operators.history import close_versions
from tiffin.operators.joins import join_as_of, lookup
from tiffin.operators.quality import valid_rows
from tiffin.operators.ranking import latest_per_key
from tiffin.operators.running import with_adjacent_value
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.warehouse import records
from tiffin.warehouse.star import SourceStar, StarSchema
from tiffin.workspace import cut_lineage, checkpoint_to_parquet


def compare_charged_to_menu_prices(
    outbox: DataFrame, restaurant_versions: DataFrame
) -> DataFrame:
    """Compare each charged price with the menu price as of the payment timestamp."""
    items = records.parse_payment_items(outbox, "product_id", "price").dropna(
        subset=["product_id", "price"]
    )
    charges = items.select(
        "event_id",
        "item_pos",
        "product_id",
        money("price").alias("charged_price"),
        "event_ts",
    )
    menu_prices = close_versions(
        records.build_product_versions(restaurant_versions), ["product_key"]
    ).selectExpr(
        "product_key AS product_id",
        "product_price AS menu_price",
        "active_from AS price_since",
        "active_to",
    )
    matched = join_as_of(
        cut_lineage(charges),
        menu_prices,
        ["product_id"],
        at="event_ts",
        since="price_since",
    )
    is_active = F.expr("event_ts < active_to")
    compared = matched.withColumns(
        {name: F.when(is_active, F.col(name)) for name in ("menu_price", "price_since")}
    )
    return compared.withColumn(
        "price_gap", money(F.expr("charged_price - menu_price"))
    ).drop("event_ts", "active_to")


def sales_price_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the difference between each charged price and the menu price at payment time."""
    read = Sources.parquet(spark, source_dir).read
    return compare_charged_to_menu_prices(
        read(feeds.BONUS_OUTBOX), read(feeds.RESTAURANT_DOCS)
    )


def build_menu_change_log(restaurant_versions: DataFrame) -> DataFrame:
    """Return products added, removed or repriced between consecutive versions of each restaurant's menu."""

    def extract_key_and_price(entry: Column) -> Column:
        return F.struct(entry["_id"].alias("key"), money(entry["price"]).alias("price"))

    versions = records.deduplicate_versions(restaurant_versions).filter(
        F.isnotnull("menu")
    )
    menus = versions.select(
        "_id", "update_ts", F.transform("menu", extract_key_and_price)
    )
    digest = F.sha2(F.to_json("menu"), 256)
    menus = checkpoint_to_parquet(
        menus.toDF("restaurant_key", "at", "menu").withColumn("digest", digest), "menus"
    )
    menu_items = menus.join(_pair_menu_versions(menus), ["restaurant_key", "at"])
    menu_items = menu_items.select(
        "restaurant_key", "changed_at", "is_old", F.posexplode("menu")
    )

    # If a product appears more than once in a menu, keep its last entry.
    listing = F.struct("pos", "col.price")
    is_old = F.col("is_old")
    products = menu_items.groupBy(
        "restaurant_key", "changed_at", F.col("col.key").alias("product_key")
    ).agg(
        F.max(F.when(is_old, listing)).alias("old"),
        F.max(F.when(~is_old, listing)).alias("new"),
    )
    old_price = F.col("old.price")
    new_price = F.col("new.price")
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(~old_price.eqNullSafe(new_price), "repriced")
    )
    changes = products.withColumns(
        {"change": change_type, "old_price": old_price, "new_price": new_price}
    )
    return changes.dropna(subset=["product_key", "change"]).drop("old", "new")


def _pair_menu_versions(menus: DataFrame) -> DataFrame:
    """Return the timestamps of the old and new version for each menu change.

    The window runs over digests rather than full menus to limit its cost for restaurants with many versions.
    """
    versions = menus.select("restaurant_key", F.col("at").alias("changed_at"), "digest")
    paired = with_adjacent_value(
        versions,
        ["restaurant_key"],
        "changed_at",
        F.struct("changed_at", "digest"),
        "old",
    )
    unpivot_expr = "stack(2, old.changed_at, true, changed_at, false) AS (at, is_old)"
    return paired.filter("old.digest != digest").selectExpr(
        "restaurant_key", "changed_at", unpivot_expr
    )


def menu_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a change log of all menus from consecutive snapshots."""
    return build_menu_change_log(
        Sources.parquet(spark, source_dir).read(feeds.RESTAURANT_DOCS)
    )


def price_index(restaurant_versions: DataFrame) -> DataFrame:
    """Compute a chained menu price index (base 100) for each month with menu updates.

    A month's factor is the geometric mean of the price ratios of products that a restaurant listed at a positive
    price at the end of both that month and the previous one. New and delisted products do not affect it.
    """
    versions = restaurant_versions.filter(F.isnotnull("menu")).withColumn(
        "price_month", month_of("update_ts")
    )
    menus = cut_lineage(
        latest_per_key(versions, ["_id", "price_month"], ["update_ts", "read_seq"])
    )
    # There is one row per restaurant and month, so window partition size is bounded by the number of months.
    next_edit = F.lead("price_month").over(
        Window.partitionBy("_id").orderBy("price_month")
    )
    edits = menus.select(
        F.col("_id").alias("restaurant_key"),
        "price_month",
        next_edit.alias("next_edit"),
    )
    prices = valid_rows(records.build_product_records(menus)).filter(
        "product_price > 0"
    )
    prices = lookup(
        prices.withColumn("price_month", month_of("active_from")),
        edits,
        ["restaurant_key", "price_month"],
    )

    # Each menu supplies the closing prices for its own month and the opening prices for the next month with an edit.
    exploded = prices.selectExpr(
        "*",
        "posexplode(array_compact(array(price_month, next_edit))) AS (opens, month)",
    )
    closing, opening = (
        F.max_by("product_price", F.when(F.col("opens") == flag, F.col("menu_pos")))
        for flag in (0, 1)
    )
    changes = exploded.groupBy("restaurant_key", "product_key", "month").agg(
        closing.alias("new"), opening.alias("old")
    )
    monthly_changes = changes.groupBy(F.col("month").alias("price_month")).agg(
        F.count_if(F.isnull("old")).alias("new_products"),
        F.count_if(F.isnull("new")).alias("delisted_products"),
        F.count_if(F.expr("new != old")).alias("repriced_products"),
        F.sum(F.log(ratio("new", "old"))).alias("log_moves"),
    )
    cumulative_window = Window.orderBy("price_month")
    continuing_count = F.sum(F.expr("new_products - delisted_products")).over(
        cumulative_window
    ) - F.col("new_products")
    log_factor = F.zeroifnull(ratio("log_moves", "continuing_products"))
    return monthly_changes.withColumn("continuing_products", continuing_count).select(
        "price_month",
        *(f"{kind}_products" for kind in ("continuing", "new", "delisted", "repriced")),
        F.exp(log_factor).alias("month_factor"),
        (100 * F.exp(F.sum(log_factor).over(cumulative_window))).alias("price_index"),
    )


def menu_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure menu price inflation, controlling for changes in product mix."""
    return price_index(Sources.parquet(spark, source_dir).read(feeds.RESTAURANT_DOCS))


def decompose_revenue_change(star: StarSchema) -> DataFrame:
    """Decompose each restaurant's month-over-month revenue change into four additive components.

    For products with units sold in both months, `volume_effect` values the change in units at the previous month's
    mean price, and `price_effect` is the remainder. Other products count as `gained_products` or `lost_products`.
    The month in which a restaurant's revenue falls to zero is included, up to the last month with any sales.
    """
    month_keys = ["restaurant_key", "order_month"]
    exploded = star.monthly_product_sales.withColumn("shift", F.explode(F.lit([0, 1])))
    shifted = exploded.withColumn("order_month", F.add_months("order_month", "shift"))
    paired_sales = shifted.groupBy(*month_keys, "product_key").agg(
        *(
            F.sum(F.when(F.col("shift") == offset, F.col(measure))).alias(
                f"{prefix}{measure}"
            )
            for offset, prefix in enumerate(("", "previous_"))
            for measure in ("revenue", "units")
        )
    )
    # Value this month's units at last month's mean price. Integer division keeps the rounding to cents exact.
    revalued = F.expr(
        "((200 * previous_revenue * units + previous_units) div (2 * previous_units)) * 0.01"
    )
    sold_in_both_months = F.expr(
        "zeroifnull(units) > 0 AND zeroifnull(previous_units) > 0"
    )
    revenue = F.col("revenue")
    previous_revenue = F.col("previous_revenue")
    breakdown = paired_sales.groupBy(*month_keys).agg(
        sum_or_zero(previous_revenue).alias("previous_revenue"),
        sum_or_zero(F.when(sold_in_both_months, revalued - previous_revenue)).alias(
            "volume_effect"
        ),
        sum_or_zero(F.when(sold_in_both_months, revenue - revalued)).alias(
            "price_effect"
        ),
        sum_or_zero(F.when(~sold_in_both_months, revenue)).alias("gained_products"),
        sum_or_zero(F.when(~sold_in_both_months, -previous_revenue)).alias(
            "lost_products"
        ),
        F.sum(revenue).alias("revenue"),
    )
    breakdown = cut_lineage(breakdown)
    last_month = breakdown.dropna(subset="revenue").agg(F.max("order_month")).scalar()
    return breakdown.filter(F.col("order_month") <= last_month).withColumn(
        "revenue", total(F.zeroifnull("revenue"))
    )


def restaurant_revenue_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each restaurant's revenue change to price, volume and product mix."""
    return decompose_revenue_change(SourceStar.parquet(spark, source_dir))
