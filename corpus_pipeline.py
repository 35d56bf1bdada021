"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes a Spark session, the previous stage's output and the source table directory. Its output is checkpointed
to Parquet before the next stage starts, so an executor failure recomputes at most part of one stage, and an interrupted
run repeats at most one stage.

Usage: `python corpus_pipeline.py --tables <folder> --to <folder> [--stages <folder>]`.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import byte_bpe, jaccard, mixing, pii, quality
from tiffin.llm.frames import materialize_or_reuse, text_or_empty
from tiffin.llm.jobs import (
    ENCODING_VOCABULARY,
    MIX,
    read_table,
    resolve_vocabulary_path,
)
from tiffin.session import build_session, labelled
from tiffin.workspace import make_scratch_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, or with perplexity outside the range for their language."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group. Documents with no words are kept."""
    return jaccard.keep_one_per_group(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type. No rows are dropped, and null text remains null."""
    return _recompute_n_chars(pii.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep, truncate or drop documents to meet each source's budget. Documents with no words are dropped."""
    return _recompute_n_chars(mixing.mix(docs, **MIX))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and a flag for whether the tokens decode to the text. Null text yields no tokens."""
    vocabulary = byte_bpe.ByteBpe.load(resolve_vocabulary_path(ENCODING_VOCABULARY))
    encoded_df = byte_bpe.encode_and_decode(docs, vocabulary)
    round_trips = F.col("decoded") == text_or_empty("text").cast("binary")
    return encoded_df.withColumns(
        {"n_tokens": F.size("token_ids").cast("long"), "round_trips": round_trips}
    ).drop("decoded")


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Extra columns are preserved, and empty input yields empty output.

    Checkpoints are written under `location`, which defaults to a new path in the shared directory. Pass the location of
    an earlier run on the same files to resume after its last completed stage. Completed stages are not recomputed, so
    use a new location after changing a stage.
    """
    docs = read_table(spark, sf_dir)
    location = location or make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with labelled(spark, name):
            docs = materialize_or_reuse(
                lambda input_df: stage(spark, input_df, sf_dir),
                docs,
                f"{location}/{name}",
            )
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the pipeline from the command line, creating a Spark session if none is provided."""
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument(
        "--tables", required=True, help="folder with documents as Parquet"
    )
    parser.add_argument("--to", required=True, help="new folder for the result")
    parser.add_argument(
        "--stages",
        help="shared folder for the stages' results; name it again to resume a stopped run",
    )
    options = parser.parse_args(arguments)
    run(spark or build_session(), options.tables, options.stages).write.parquet(
        options.to
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    main()
