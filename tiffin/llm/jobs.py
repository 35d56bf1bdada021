"""Report jobs that run each corpus operator over a full table from a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `pages` (page_id, url, html) and `embeddings` (vec_id,
embedding). Long outputs are reported as SHA-256 digests, so that two runs or two systems can be compared row by row.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import (
    byte_bpe,
    credentials,
    jaccard,
    lm_scoring,
    mixing,
    neighbours,
    pii,
    quality,
    token_counts,
    warc,
)
from tiffin.llm.frames import materialize, text_or_empty
from tiffin.llm.spans import count_spans, format_spans
from tiffin.workspace import make_scratch_path

ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# Source weights cycle through 3, 1, 2 in name order. The mix targets 1.5x the corpus size, at most two epochs per source.
MIX = {"weights": (3, 1, 2), "share": 1.5, "max_epochs": 2}


def read_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from `source_dir`."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the four core kinds, plus all spans ordered by kind."""
    kinds = [recogniser.kind for recogniser in pii.RECOGNISERS]
    core_kinds = [recogniser.kind for recogniser in pii.RECOGNISERS if recogniser.core]
    pii_df = pii.find_personal_data(read_table(spark, source_dir))
    return pii_df.select(
        "doc_id",
        *_span_report_columns(F.col("personal_data"), kinds, core_kinds, by_kind=True),
    )


def archive_round_trip(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and report each page's record."""
    pages = read_table(spark, source_dir, "pages")
    location = location or make_scratch_path(spark, "archives")
    warc.write_archives(pages, location)
    records = warc.read_archives(spark, location).select(
        F.url_decode(F.col("headers")[warc.PAGE_ID_FIELD])
        .cast(pages.schema["page_id"].dataType)
        .alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return warc.resolve_revisits(
        materialize(records, "archived-records"), "page_id", *payload_cols
    ).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_cols),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of the sources."""
    plan_df = mixing.plan_mix(read_table(spark, source_dir), **MIX)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the three `strong` kinds, plus all spans by position."""
    kinds = [rule.kind for rule in credentials.CREDENTIAL_RULES]
    strong_kinds = [rule.kind for rule in credentials.CREDENTIAL_RULES if rule.strong]
    secrets_df = credentials.find_secrets(read_table(spark, source_dir))
    return secrets_df.select(
        "doc_id",
        *_span_report_columns(F.col("secrets"), kinds, strong_kinds, by_kind=False),
    )


def nearest_vectors(
    spark: SparkSession, source_dir: str, relaxation: float = neighbours.RELAXATION
) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, source_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.filter(F.col("vec_id") % 50 == 0),
        5,
        relaxation,
    )


def encoding_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting its token count and digests of the token ids and decoded bytes."""
    tokenizer = byte_bpe.ByteBpe.load(
        resolve_vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir)
    )
    return byte_bpe.encode_and_decode(read_table(spark, source_dir), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's quality metrics, its language's perplexity band, and whether it passes the filter."""
    return quality.assess_quality(
        read_table(spark, source_dir).select("doc_id", "text", "lang")
    ).drop("text", "lang")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using five-word shingles and Jaccard similarity of at least 80%."""
    groups = jaccard.find_groups(read_table(spark, source_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a model trained on six sevenths of them, alongside a unigram baseline."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = read_table(spark, source_dir).withColumn("held_out", is_held_out)
    model = lm_scoring.fit(docs.filter("NOT held_out"))
    scored_df = lm_scoring.score(docs, model).withColumn(
        "train_tokens", F.lit(model.tokens).cast("long")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def token_lengths(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's length in bytes and tokens, and whether it exceeds the 2,048-token context window."""
    counter = token_counts.TokenCounter.load(
        resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return token_counts.count_tokens(read_table(spark, source_dir), counter).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


JOBS = (
    quality_report,
    near_duplicate_groups,
    personal_data_report,
    secret_report,
    language_model_scores,
    source_mix,
    encoding_round_trip,
    token_lengths,
    nearest_vectors,
    archive_round_trip,
)


def _span_report_columns(
    spans: Column, kinds: list[str], summary_kinds: list[str], by_kind: bool
) -> list[Column]:
    def sort_key(span: Column) -> tuple[Column, Column]:
        kind_rank = F.array_position(F.lit(kinds), span["kind"])
        return (kind_rank, span["start"]) if by_kind else (span["start"], kind_rank)

    return [
        *(count_spans(spans, kind).alias(f"n_{kind}") for kind in summary_kinds),
        F.sha2(
            format_spans(
                F.filter(spans, lambda span: span["kind"].isin(summary_kinds)), sort_key
            ),
            256,
        ).alias("base_sha256"),
        format_spans(spans, sort_key).alias("spans"),
    ]
