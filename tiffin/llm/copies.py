"""Corpus deduplication for statistics that must not be biased by duplicate texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm import jaccard
from tiffin.llm.frames import prefilter_by_bitmap, text_or_empty
from tiffin.operators.joins import lookup
from tiffin.workspace import Scratch


def text_key(text: str, lang: str) -> Column:
    """Return a 64-bit hash of the text and language to use as a deduplication key."""
    return F.xxhash64(text_or_empty(text), F.col(lang).cast("string"))


def distinct_texts(
    docs: DataFrame, text: str, lang: str, scratch: Scratch
) -> DataFrame:
    """Return one row per `text` and `lang`, with its `key` and near-duplicate `group`.

    Near-duplicates come from `jaccard.find_groups`. `group` is the smallest key among a text's near-duplicates in the
    same language, and the text with that key represents the group in counts.
    Only texts with exact or near-duplicates are shuffled and materialized. The rest are reread from `docs` on each use.
    """
    columns = {
        "key": text_key(text, lang),
        "lang": F.col(lang).cast("string"),
        "text": text_or_empty(text),
    }
    texts = docs.select(*(column.alias(name) for name, column in columns.items()))
    cluster_key = F.xxhash64("component_id", "lang").alias("family")
    members = scratch.keep(
        jaccard.find_groups(texts, doc_id="key").groupBy("key", cluster_key).count()
    )
    groups = lookup(
        members, members.groupBy("family").agg(F.min("key").alias("group")), ["family"]
    )
    groups = scratch.keep(groups.drop("family"))
    duplicate_keys = scratch.keep(
        groups.filter("count > 1 OR key != group").select("key")
    )
    deduplicated = scratch.keep(
        prefilter_by_bitmap(texts, duplicate_keys, "key")
        .dropDuplicates(["key"])
        .join(groups.drop("count"), "key")
    )
    return (
        prefilter_by_bitmap(texts, duplicate_keys, "key", "left_anti")
        .withColumn("group", F.col("key"))
        .unionByName(deduplicated)
    )


def select_group_representatives(texts: DataFrame) -> DataFrame:
    """Filter the output of `distinct_texts` to one representative per group."""
    return texts.filter(F.col("key") == F.col("group"))
