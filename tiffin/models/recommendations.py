"""Recommend restaurants a customer has not tried, based on orders by customers with the same favourite.

Customers are grouped into cohorts by their highest-affinity restaurant. The model is one ranked restaurant
list per cohort, plus a global fallback list. No customer-restaurant cross join is needed: for a customer
who has tried n restaurants, the top k recommendations are among the first n + k entries of each list.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.times import literal
from tiffin.models import DEFAULT_SPLIT, report_quality
from tiffin.operators.joins import lookup, union_by_name
from tiffin.operators.ranking import top_per_group
from tiffin.operators.running import with_row_number
from tiffin.sources import feeds
from tiffin.sources.feeds import Sources
from tiffin.tables import write_table
from tiffin.warehouse import records
from tiffin.workspace import cut_lineage, make_scratch_path

# Name of the list that ranks all restaurants by order count. Cohort lists are named "circle:<restaurant key>".
GLOBAL_LIST = "everyone"

_VISIT_KEY = ["user_key", "restaurant_key"]


def build_interactions(orders: DataFrame) -> DataFrame:
    """Count `orders` per customer and restaurant, adding the restaurant's `popularity` and the customer's cohort."""
    interactions = orders.groupBy(*_VISIT_KEY).agg(F.count("*").alias("orders"))
    popularity = interactions.groupBy("restaurant_key").agg(
        F.sum("orders").alias("popularity")
    )
    interactions = lookup(interactions, popularity, ["restaurant_key"])
    # Discount by popularity so that a widely used chain does not put every customer in the same cohort.
    affinity = F.struct(F.col("orders") / F.sqrt("popularity"), "restaurant_key")
    cohort = F.concat(F.lit("circle:"), F.max_by("restaurant_key", affinity))
    return lookup(
        interactions,
        interactions.groupBy("user_key").agg(cohort.alias("list")),
        ["user_key"],
    )


def rank_restaurants(interactions: DataFrame) -> DataFrame:
    """Build the model: the `rank` and `score` of each restaurant in each `list`.

    Within a cohort, a restaurant scores at least 1 per member who ordered from it, plus a log-scaled bonus for
    repeat orders. Popularity adds less than 1, so it only breaks ties and orders the fallback list.
    """
    popularity = F.max("popularity") / (F.max("popularity") + 1)
    votes = F.sum(F.floor(F.log2("orders")) + 1)
    cohort_scores = interactions.groupBy("list", "restaurant_key").agg(
        (votes + popularity).alias("score")
    )
    global_scores = interactions.groupBy(
        F.lit(GLOBAL_LIST).alias("list"), "restaurant_key"
    ).agg(popularity.alias("score"))
    scored = union_by_name([cohort_scores, global_scores]).withColumn(
        "descending_score", -F.col("score")
    )
    return with_row_number(
        scored, ["list"], ["descending_score", "restaurant_key"], "rank"
    ).drop("descending_score")


def recommend(
    interactions: DataFrame,
    rankings: DataFrame,
    top_k: int = 5,
    ranks_at_once: int = 1024,
) -> DataFrame:
    """Return the `top_k` restaurants for each customer, excluding those they have already tried.

    A guest account may have tried nearly every restaurant. To avoid skew, candidate ranks are distributed across
    tasks in chunks of `ranks_at_once`.
    """
    customers = interactions.groupBy("user_key", "list").agg(
        F.count("*").alias("tried")
    )
    customer_lists = customers.withColumn(
        "list", F.explode(F.array("list", F.lit(GLOBAL_LIST)))
    )
    chunk_start = F.col("first")
    max_rank = F.col("tried") + top_k
    chunks = customer_lists.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(ranks_at_once)))
    )
    ranks = F.sequence(chunk_start, F.least(chunk_start + ranks_at_once - 1, max_rank))
    user_ranks = chunks.repartition("user_key", "first").withColumn(
        "rank", F.explode(ranks)
    )
    candidates = (
        lookup(user_ranks, rankings, ["list", "rank"])
        .groupBy(*_VISIT_KEY)
        .agg(F.max("score").alias("score"))
    )
    unseen = candidates.join(interactions, _VISIT_KEY, "left_anti")
    top_candidates = top_per_group(
        unseen, ["user_key"], [F.desc("score"), "restaurant_key"], top_k, "place"
    )
    return top_candidates.select("user_key", "place", "restaurant_key", "score")


def hit_rates(
    recommendations: DataFrame,
    interactions: DataFrame,
    rankings: DataFrame,
    holdout: DataFrame,
) -> DataFrame:
    """Compute hit rates over customers who tried a new restaurant in the holdout period.

    A customer counts as a hit if any of those restaurants was recommended. The baseline recommends the most
    popular restaurants.
    """
    global_ranking = rankings.filter(F.col("list") == GLOBAL_LIST)
    new_interactions = (
        holdout.select(*_VISIT_KEY)
        .distinct()
        .join(interactions, _VISIT_KEY, "left_anti")
    )
    eval_df = lookup(new_interactions, global_ranking, ["restaurant_key"], "left_semi")
    for name, predictions in (
        ("hit", recommendations),
        ("baseline_hit", recommend(interactions, global_ranking)),
    ):
        eval_df = eval_df.join(
            predictions.select(*_VISIT_KEY, F.lit(1).alias(name)), _VISIT_KEY, "left"
        )
    hit_cols = ("hit", "baseline_hit")
    user_hits = (
        eval_df.fillna(0)
        .groupBy("user_key")
        .agg(*(F.max(name).alias(name) for name in hit_cols))
    )
    return user_hits.agg(
        F.count("*").alias("judged_users"),
        *(F.avg(name).alias(f"{name}_rate") for name in hit_cols),
    )


def restaurant_recommendations(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Recommend five untried restaurants to each customer, training on orders before `split`."""
    output_dir = location or make_scratch_path(spark, "recommendations")
    order_versions = Sources.parquet(spark, source_dir).read(feeds.ORDER_DOCS)
    orders = cut_lineage(
        records.closed_orders(order_versions, *_VISIT_KEY).select(*_VISIT_KEY, "date")
    )
    in_training = F.col("date") < literal(split)

    interactions = cut_lineage(build_interactions(orders.filter(in_training)))
    rankings = write_table(rank_restaurants(interactions), f"{output_dir}/model")
    recommendations = write_table(
        recommend(interactions, rankings), f"{output_dir}/recommendations"
    )
    report_quality(
        hit_rates(recommendations, interactions, rankings, orders.filter(~in_training)),
        output_dir,
    )
    return recommendations
