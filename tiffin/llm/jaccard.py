"""Exact Jaccard similarity self-join on word shingles, producing near-duplicate groups or pairs.

`signature_join` uses PartEnum signatures to put every pair of similar texts into a shared candidate group, and
`verification` compares the candidates. Exact duplicates are treated as one text throughout, and the results are joined
back to every row at the end.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.frames import (
    join_results,
    unused_column_name,
    materialize,
    stored_steps,
    text_or_empty,
    with_fields,
)
from tiffin.llm.partenum import PartEnum
from tiffin.llm.signature_join import find_candidate_groups
from tiffin.llm.verification import BLOCK_BYTES, CandidateVerifier, with_roots
from tiffin.operators.joins import lookup
from tiffin.workspace import Scratch

SHINGLE_WORDS = 5
SCHEME = PartEnum(percent=80)


class SimilarityLinks(NamedTuple):
    """Similar text pairs (`pairs`) and the documents annotated with their text ids (`members`)."""

    pairs: DataFrame
    members: DataFrame


def find_groups(
    docs: DataFrame,
    scheme: PartEnum = SCHEME,
    shingle_size: int = SHINGLE_WORDS,
    text: str = "text",
    doc_id: str = "doc_id",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `component_size`, replacing existing columns with those names.

    A text's shingle set holds its distinct sequences of `shingle_size` words, with A-Z lowercased. A shorter text forms
    a single shingle. Two rows are linked if their Jaccard similarity is at least the scheme's threshold.
    `component_id` is the smallest id in a row's connected component, and `component_size` is that component's row count.

    Null texts and texts without words have empty sets and no links. Every row is returned and grouped by its own text.
    Null ids are ignored when choosing `component_id`, so it is null only if all ids in the group are null. Texts and
    shingles are identified by 64-bit hashes.
    """
    groups = _compute_groups(docs, scheme, shingle_size, text, doc_id, block_bytes)
    groups = groups.selectExpr(
        "key",
        "size AS n_shingles",
        "first.id AS component_id",
        "rows AS component_size",
    )
    return _join_results_to_docs(
        docs, text, groups, component_id=F.col(doc_id), component_size=F.lit(1)
    )


def keep_one_per_group(
    docs: DataFrame,
    scheme: PartEnum = SCHEME,
    shingle_size: int = SHINGLE_WORDS,
    text: str = "text",
    doc_id: str = "doc_id",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each `find_groups` group. Adds no columns.

    Null ids sort last and ties are broken arbitrarily. Rows without words are all kept, since each is its own group.
    """
    groups = _compute_groups(
        docs, scheme, shingle_size, text, doc_id, block_bytes
    ).filter("size = 0 OR key = first.node")
    group_col = unused_column_name(docs, "group")

    def select_canonical(candidates: DataFrame) -> DataFrame:
        joined = join_results(
            docs,
            _node_id(text),
            candidates.select("key", F.struct("size", "first").alias(group_col)),
            "inner",
        )
        return joined.filter(
            (F.col(group_col)["size"] == 0)
            | F.col(doc_id).eqNullSafe(F.col(group_col)["first"]["id"])
        )

    # Only the few rows duplicated on both id and text need a second shuffle.
    has_ties = F.expr("size > 0 AND first.rows > 1")
    return (
        select_canonical(groups.filter(~has_ties))
        .union(select_canonical(groups.filter(has_ties)).dropDuplicates([group_col]))
        .drop(group_col)
    )


def find_links(
    docs: DataFrame,
    scheme: PartEnum = SCHEME,
    shingle_size: int = SHINGLE_WORDS,
    text: str = "text",
    doc_id: str = "doc_id",
    block_bytes: int = BLOCK_BYTES,
) -> SimilarityLinks:
    """Return all similarity links behind `find_groups`, without expanding exact duplicates into pairs.

    `pairs` has `text_id`, `other_text_id` and `jaccard` for each linked pair of distinct texts. `members` is `docs`
    with `text_id`, `n_shingles` and `n_links`, the number of other rows a row is linked to. Edge cases are handled as
    in `find_groups`. A group of n near duplicates has O(n^2) pairs, so prefer `find_groups` unless you need them.
    """
    texts = _select_texts(docs, text)
    with stored_steps(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        sizes, members = find_candidate_groups(texts, scheme, shingle_size, scratch)
        pairs = materialize(
            CandidateVerifier(
                texts, members, scheme.percent, shingle_size, block_bytes, scratch
            ).links(),
            "links",
        )
        nodes = scratch.keep(texts.groupBy("node").count().join(sizes, "node"))
        edges = pairs.select("node", "other").union(pairs.select("other", "node"))
        neighbour_counts = (
            lookup(edges, nodes, ["node"])
            .groupBy(F.col("other").alias("node"))
            .agg(F.sum("count").alias("rows"))
        )
        link_counts = nodes.join(neighbour_counts, "node", "left").selectExpr(
            "node AS key",
            "node AS text_id",
            "size AS n_shingles",
            "count - 1 + zeroifnull(rows) AS n_links",
        )
        members = _join_results_to_docs(
            docs, text, materialize(link_counts, "link-counts"), n_links=F.lit(0)
        )
    return SimilarityLinks(pairs.toDF("text_id", "other_text_id", "jaccard"), members)


def _node_id(text: str) -> Column:
    return F.xxhash64(text_or_empty(text))


def _select_texts(docs: DataFrame, text: str) -> DataFrame:
    return docs.select(_node_id(text).alias("node"), text_or_empty(text).alias("text"))


def _compute_groups(
    docs: DataFrame,
    scheme: PartEnum,
    shingle_size: int,
    text: str,
    doc_id: str,
    block_bytes: int,
) -> DataFrame:
    """Return each distinct text's `key`, shingle count (`size`), group minimum id (`first`) and group size (`rows`)."""
    texts = _select_texts(docs, text)
    with stored_steps(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        sizes, members = find_candidate_groups(texts, scheme, shingle_size, scratch)
        roots = CandidateVerifier(
            texts, members, scheme.percent, shingle_size, block_bytes, scratch
        ).roots()

        id_counts = docs.groupBy(
            _node_id(text).alias("node"), F.col(doc_id).alias("id")
        ).agg(F.count("*").alias("rows"))
        id_counts = id_counts.withColumn(
            "first", F.struct(F.isnull("id").alias("is_null"), "id", "node", "rows")
        )
        agg_exprs = (F.min("first").alias("first"), F.sum("rows").alias("rows"))
        nodes = scratch.keep(
            with_roots(
                id_counts.groupBy("node").agg(*agg_exprs).join(sizes, "node"), roots
            )
        )
        groups = lookup(
            nodes.drop("first", "rows"), nodes.groupBy("root").agg(*agg_exprs), ["root"]
        )
        return materialize(
            groups.select(F.col("node").alias("key"), "size", "first", "rows"),
            "near-duplicates",
        )


def _join_results_to_docs(
    docs: DataFrame, text: str, results_df: DataFrame, **empty_overrides: Column
) -> DataFrame:
    """Join per-text results to `docs`. Texts without words get `empty_overrides`, as even duplicates are not linked."""
    temp_col = unused_column_name(docs, "found")
    result = F.col(temp_col)
    fields = results_df.drop("key").columns
    empty_result = F.struct(
        *(empty_overrides.get(field, result[field]).alias(field) for field in fields)
    )
    joined = join_results(
        docs,
        _node_id(text),
        results_df.select("key", F.struct(*fields).alias(temp_col)),
    )
    return with_fields(
        joined, F.when(result["n_shingles"] == 0, empty_result).otherwise(result)
    ).drop(temp_col)
