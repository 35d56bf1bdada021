"""Test token encoding, decoding and counting against the reference libraries, tiktoken and tokenizers."""

import base64
import hashlib
import json
import random

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tiffin.llm import byte_bpe, jobs, token_counts
from tiffin.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tiffin.llm.token_counts import TokenCounter


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return ByteBpe.load(jobs.resolve_vocabulary_path(jobs.ENCODING_VOCABULARY))


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        jobs.resolve_vocabulary_path(jobs.ENCODING_VOCABULARY)
        .read_bytes()
        .splitlines(),
    )
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def make_edge_case_texts() -> list[str]:
    rng = random.Random(3)
    fragments = [
        *"abet  '\n\t.!019éßİΣσ日本😀̣́  \x1f",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(500)]
    long_runs = [
        "a" * 100_001,
        "x" + "=" * 9_000,
        " " * 3_000 + "a",
        "ab" * 2_000,
        "日本語" * 900,
    ]
    return [*texts, *long_runs, "".join(rng.choices("etaoinshr", k=20_000))]


def test_token_ids_match_tiktoken_and_decode_to_original_text(
    spark, vocabulary, library
):
    docs = with_conflicting_columns(
        make_edge_case_documents(spark, make_edge_case_texts()), "token_ids", "decoded"
    )
    rows = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == docs.count() and preserves_extra_columns(rows)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or ""), (
            row.text or ""
        )[:80]
        assert row.decoded == (row.text or "").encode()


def test_encode_and_decode_uses_one_udf_and_matches_separate_calls(
    spark, vocabulary, capsys
):
    docs = make_edge_case_documents(spark)
    result = byte_bpe.encode_and_decode(docs, vocabulary)
    result.explain()
    assert capsys.readouterr().out.count("round_trip(") == 1
    assert (
        result.collect()
        == byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect()
    )


@pytest.mark.parametrize("seed", range(5))
def test_encoding_with_shuffled_merge_ranks_matches_tiktoken(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(90)}
    )
    rng.shuffle(merged_tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    texts = [
        "".join(rng.choices("aabc", k=length))
        for length in [*range(1, 40), 255, 256, 257, 513, 3_000]
    ]
    assert ByteBpe(ranks).encode(pa.array(texts)).to_pylist() == make_tiktoken_encoding(
        ranks
    ).encode_ordinary_batch(texts)


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    df = spark.createDataFrame(
        [([0],), ([],), (None,), ([0, None],), ([-1],), ([10**6],)],
        "token_ids array<int>",
    )
    decoded = [
        row.decoded for row in byte_bpe.decode(df.coalesce(1), vocabulary).collect()
    ]
    assert decoded == [b"!", b"", None, None, None, None]


@pytest.mark.parametrize("name", [jobs.COUNTING_VOCABULARY, "byte_bpe_50k.json"])
def test_token_counts_match_reference_tokenizer(spark, name):
    path = jobs.resolve_vocabulary_path(name)
    tokenizer = Tokenizer.from_file(str(path))
    docs = with_conflicting_columns(
        make_edge_case_documents(spark, make_edge_case_texts()), "n_tokens"
    )
    rows = token_counts.count_tokens(docs, TokenCounter.load(path)).collect()
    assert len(rows) == docs.count() and preserves_extra_columns(rows)
    for row in rows:
        assert row.n_tokens == len(
            tokenizer.encode(row.text or "", add_special_tokens=False)
        ), (row.text or "")[:80]


def test_rejects_unsupported_pre_tokenizer():
    config = json.loads(
        jobs.resolve_vocabulary_path(jobs.COUNTING_VOCABULARY).read_text(
            encoding="utf-8"
        )
    )
    with pytest.raises(ValueError, match="pre-tokenizer"):
        TokenCounter(config | {"pre_tokenizer": {"type": "Whitespace"}})


def test_empty_input_returns_no_rows(spark, vocabulary):
    counter = TokenCounter.load(jobs.resolve_vocabulary_path(jobs.COUNTING_VOCABULARY))
    docs = documents(spark, [])
    assert token_counts.count_tokens(docs, counter).collect() == []
    assert (
        byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect() == []
    )


def test_reports_match_reference_libraries(spark, data_dir, library):
    tokenizer = Tokenizer.from_file(
        str(jobs.resolve_vocabulary_path(jobs.COUNTING_VOCABULARY))
    )
    source_dir = f"{data_dir}/sf0.01"
    expected_encodings = []
    expected_lengths = []
    for doc_id, text in fetch_sql_rows(
        source_dir, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
    ):
        token_ids, n_tokens = library.encode_ordinary(text), len(
            tokenizer.encode(text, add_special_tokens=False)
        )
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected_encodings.append((doc_id, len(token_ids), *digests))
        expected_lengths.append((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
    assert (
        sorted(jobs.encoding_round_trip(spark, source_dir).collect())
        == expected_encodings
    )
    assert sorted(jobs.token_lengths(spark, source_dir).collect()) == expected_lengths
