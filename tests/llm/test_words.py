"""Test word splitting, hashing and aggregation within a single task. The edge-case texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import generate_text
from tiffin.llm import block_sums, signature_join
from tiffin.llm.hash_arrays import FrequentEntries
from tiffin.llm.partenum import PartEnum
from tiffin.llm.shingles import ShingleSets
from tiffin.llm.words import Words, as_binary


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@pytest.mark.parametrize(
    "texts",
    [[], ["", " "], ["ab", "c", "", " é x\t\n\v\f\ry ", "\x08\x0e\x1f\0 ab", "ab"]],
)
def test_words_split_on_ascii_whitespace_and_text_boundaries(texts, kind):
    sliced = pa.array(["before", *texts, "after"], kind)[1:-1]
    expected = [text.encode().split() for text in texts]
    words = Words.of(sliced)
    assert [
        word.encode() for word in words.distinct.take(words.codes).to_pylist()
    ] == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert ShingleSets.of(sliced, 1).sizes.tolist() == [
        len(set(text_words)) for text_words in expected
    ]


def test_shingle_hashes_use_every_byte_and_only_long_words_are_hashed_individually(
    monkeypatch,
):
    words = {
        "a" * prefix_length + infix + "a" * suffix_length
        for prefix_length in range(42)
        for infix in ("", "b", "\0")
        for suffix_length in range(9)
    }
    words.remove("")
    individually_hashed = []
    original_digest = xxhash.xxh64_intdigest
    monkeypatch.setattr(
        xxhash,
        "xxh64_intdigest",
        lambda word, seed: individually_hashed.append(word)
        or original_digest(word, seed),
    )
    shingle_sets = ShingleSets.of(
        pa.array([" ".join(words), "\n".join(sorted(words)).upper()]), 1
    )
    assert shingle_sets.sizes.tolist() == [len(words)] * 2 and shingle_sets.overlaps()[
        0, 1
    ] == len(words)
    assert min(map(len, individually_hashed)) == 33


def test_node_id_is_emitted_once_per_batch_of_signatures(spark):
    scheme = PartEnum()
    shingle_sets = ShingleSets.of(
        pa.array([generate_text(0, 900), generate_text(1, 900)]), 5
    )
    no_hot_keys = FrequentEntries(
        spark.createDataFrame([], "hash long, count long, pivot long"),
        ["count", "pivot"],
    )
    *_, payload = signature_join._shard_signatures(
        np.array([7, 8]),
        shingle_sets,
        scheme,
        no_hot_keys,
        np.full(scheme.band_count(), 3),
    )
    signature_bytes, node_bytes = (
        len(b"".join(payload[name].to_pylist())) for name in ("signatures", "nodes")
    )
    assert signature_bytes == 4 * sum(
        len(scheme.signatures(shingle_sets, use_lower_band).values)
        for use_lower_band in (False, True)
    )
    assert node_bytes < signature_bytes / 10


def test_shard_aggregation_groups_only_duplicate_or_paired_hashes(monkeypatch):
    keys = np.array(
        [1 << 40, 2 << 40, 3 << 40, 2 << 40, 3 << 40 | 1, 4 << 40], np.uint64
    )
    counts = np.array([[1], [200], [300], [200], [5], [6]])
    sizes = np.array([3, 3])
    payload = {"keys": as_binary(keys, sizes), **block_sums._pack_counts(counts, sizes)}
    input_sizes = []
    original_grouped = block_sums.grouped
    monkeypatch.setattr(
        block_sums,
        "grouped",
        lambda hashes: input_sizes.append(len(hashes)) or original_grouped(hashes),
    )
    aggregated = block_sums._aggregate_shard(
        pa.table({"block": [1, 2], "model": [0, 0], "shard": [0, 0], **payload})
    )
    owned_sums, paired_sums = block_sums.unpack_block_sums(aggregated, len(keys))
    assert owned_sums.tolist() == [1, 400, 300, 0, 5, 6] and paired_sums.tolist() == [
        [0, 0, 5, 0, 300, 0]
    ]
    assert input_sizes == [4]
