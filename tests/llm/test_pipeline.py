"""The email address in these tests is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = [generate_text(seed, 400) for seed in range(60)]
    texts[3] += " Write to ann@mail.example today."
    texts += [texts[0], texts[6] + " Thaner.", "buy now " * 200]
    docs = with_conflicting_columns(
        make_edge_case_documents(spark, texts), "kept", "taken", "token_ids"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    rows = result.collect()

    assert result.columns == [
        *docs.columns,
        "n_tokens",
        "round_trips",
    ] and preserves_extra_columns(rows)
    assert all(
        row.round_trips
        and row.n_tokens == len(row.token_ids)
        and row.n_chars == len(row.text)
        for row in rows
    )
    counts_by_doc_id = Counter(row.doc_id for row in rows if row.source == "s0")
    assert counts_by_doc_id == dict.fromkeys([*range(0, 60, 3), 900], 2)
    assert not {60, 61, 62} & {row.doc_id for row in rows}
    assert {row.text[-23:] for row in rows if row.doc_id == 3} == {
        "Write to [EMAIL] today."
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_each_stage_handles_edge_cases_in_isolation(spark):
    docs = make_edge_case_documents(spark)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "unused")
        assert (
            result.dtypes[: len(docs.columns)] == docs.dtypes and result.collect()
        ), name


@pytest.fixture
def marking_stages(monkeypatch) -> tuple[list[str], set[str]]:
    """Patch in three stub stages that append their names to the text column.

    Return the list of started stage names and a mutable set of stage names that should fail.
    """
    started_stages, failing_stages = [], set()

    def make_stage(name: str):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            suffix = (
                F.raise_error(F.lit("stopped")).cast("string")
                if name in failing_stages
                else F.lit(name)
            )
            return docs.withColumn("text", F.concat("text", suffix))

        return name, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abc")))
    return started_stages, failing_stages


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, marking_stages):
    started_stages, failing_stages = marking_stages
    with_conflicting_columns(documents(spark, ["x", "y"]), "_metadata").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = [
        "--tables",
        str(tmp_path),
        "--to",
        f"{tmp_path}/result",
        "--stages",
        f"{tmp_path}/stages",
    ]
    failing_stages.add("b")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv, spark)
    failing_stages.clear()
    corpus_pipeline.main(argv, spark)

    assert started_stages == ["a", "b", "b", "c"]
    assert sorted(
        row.text for row in spark.read.parquet(f"{tmp_path}/result").collect()
    ) == ["xabc", "yabc"]


def test_stage_checkpoints_are_reused_only_for_unchanged_input_files(
    spark, tmp_path, marking_stages
):
    def run_pipeline() -> list[str]:
        return sorted(
            row.text
            for row in corpus_pipeline.run(
                spark, str(tmp_path), f"{tmp_path}/stages"
            ).collect()
        )

    started_stages, _ = marking_stages
    documents(spark, ["x"]).write.parquet(f"{tmp_path}/documents.parquet")
    assert run_pipeline() == run_pipeline() == ["xabc"] and len(started_stages) == 3
    documents(spark, ["y"]).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    assert run_pipeline() == ["xabc", "yabc"] and len(started_stages) == 6
