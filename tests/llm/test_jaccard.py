import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
    generate_text,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tiffin.definitions import read_raw_definition
from tiffin.llm import jaccard, jobs
from tiffin.llm.partenum import PartEnum
from tiffin.llm.shingles import ShingleSets


def shingles(text: str | None, width: int = 5) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_groups(
    texts: list, threshold_percent: int = 80, width: int = 5
) -> list[set[int]]:
    """Return each text's connected component as a set of indices, using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(text, width) for text in texts]
    groups = [{i} for i in range(len(texts))]
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            for member in merged:
                groups[member] = merged
    return groups


def assert_groups_are_exact(
    rows: list, threshold_percent: int = 80, width: int = 5
) -> None:
    for row, group in zip(
        rows, brute_force_groups([row.text for row in rows], threshold_percent, width)
    ):
        min_doc_id = min(
            (
                rows[member].doc_id
                for member in group
                if rows[member].doc_id is not None
            ),
            default=None,
        )
        assert (row.component_id, row.component_size) == (min_doc_id, len(group))
        assert row.n_shingles == len(shingles(row.text, width))


def edited(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_texts() -> list[str]:
    """Generate texts for the near-duplicate tests.

    Covers a large loosely connected cluster, exact duplicates, a transitive chain across size bands, texts with a
    shared passage, and pairs at the similarity threshold.
    """
    rng = random.Random(6)
    chain_words = [f"w{n}" for n in range(400)]
    texts = [
        edited(generate_text(1, 120), rng.randrange(6), rng) for _ in range(300)
    ] + [generate_text(2, 40)] * 60
    texts += [" ".join(chain_words[: 4 + round(10 * 1.2**step)]) for step in range(20)]
    texts += [
        f"{generate_text(3, 70)} {generate_text(100 + n, rng.randint(1, 90))}"
        for n in range(150)
    ]
    for size in range(4, 60, 4):
        words = [f"t{size}-{n}" for n in range(4 + size * 5 // 4 + size % 8 // 4)]
        texts += [" ".join(words[: 4 + size]), " ".join(words).upper()]
    texts += ["a b", "A\tB", "a b c", "É", "é", "x " * 9, "x " * 5, "x " * 4]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_bytes", [jaccard.BLOCK_BYTES, 15_000])
def test_groups_match_brute_force(scattered, block_bytes):
    docs = make_edge_case_documents(scattered, make_near_duplicate_texts())
    rows = jaccard.find_groups(
        with_conflicting_columns(docs, "component_id", "size"), block_bytes=block_bytes
    ).collect()
    assert len(rows) == docs.count() and preserves_extra_columns(rows)
    assert_groups_are_exact(rows)


def test_links_match_brute_force(spark):
    links = jaccard.find_links(
        make_edge_case_documents(spark, make_near_duplicate_texts()), block_bytes=40_000
    )
    rows = links.members.collect()
    shingle_sets = {row.text_id: shingles(row.text) for row in rows}
    expected = {}
    for left, right in combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            union_size := len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            expected[left, right] = overlap / union_size
    assert sorted(links.pairs.collect()) == [
        (*pair, similarity) for pair, similarity in expected.items()
    ]
    edges = {
        *expected,
        *((right, left) for left, right in expected),
        *((text_id, text_id) for text_id in shingle_sets if shingle_sets[text_id]),
    }
    for row in rows:
        assert row.n_links == sum(
            (row.text_id, other.text_id) in edges for other in rows if other is not row
        )


def test_groups_dense_unigram_sets_with_custom_scheme(spark):
    rng = random.Random(7)
    texts = [
        " ".join(rng.sample([f"w{n}" for n in range(40)], rng.randint(1, 16)))
        for _ in range(500)
    ]
    scheme = PartEnum(percent=55, parts=4, omitted=2, surplus=1)
    assert_groups_are_exact(
        jaccard.find_groups(
            documents(spark, texts), scheme, 1, block_bytes=2_000
        ).collect(),
        55,
        1,
    )


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(surplus=1), PartEnum(90, 2, 0), PartEnum(50, 4, 2)]
)
def test_sets_at_threshold_share_signature_after_prefix_filtering(scheme):
    rng = np.random.default_rng(8)
    for union_size in [*range(1, 150), 1_000, 5_000]:
        elements = rng.integers(-(2**63), 2**63 - 1, union_size)
        n_differences = union_size * (100 - scheme.percent) // 100
        for n_right_only in {0, n_differences // 2}:
            pair = (
                elements[n_right_only:],
                elements[: union_size - n_differences + n_right_only],
            )
            shingle_sets, prefixes = ShingleSets(
                np.concatenate(pair), np.array([len(hashes) for hashes in pair])
            ), [set(), set()]
            signature_batches = [
                scheme.signatures(shingle_sets, below) for below in (False, True)
            ]
            signatures_by_row = [
                {
                    value
                    for batch in signature_batches
                    for value in batch.values[batch.rows == row]
                }
                for row in (0, 1)
            ]
            for batch in signature_batches:
                for row in (0, 1):
                    # Worst-case ordering: all shared signatures sort last.
                    values = sorted(
                        batch.values[batch.rows == row],
                        key=lambda value: (value in signatures_by_row[1 - row], value),
                    )
                    prefixes[row] |= set(values[: len(values) - batch.spare[row]])
            assert prefixes[0] & prefixes[1], (union_size, n_right_only)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = make_edge_case_documents(
        spark, make_near_duplicate_texts()[:150] + [generate_text(902, 60)]
    )
    docs = with_conflicting_columns(
        docs.union(docs.filter("doc_id IS NULL")), "size", "first"
    )
    rows = docs.orderBy(docs.doc_id.asc_nulls_last()).collect()
    deduplicated_df = jaccard.keep_one_per_group(docs)
    expected = [
        rows[i] for i in set(map(min, brute_force_groups([row.text for row in rows])))
    ]
    assert deduplicated_df.columns == docs.columns and Counter(
        deduplicated_df.collect()
    ) == Counter(expected)


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_empty_documents_form_singleton_groups(spark, texts):
    rows = (
        jaccard.find_groups(documents(spark, texts))
        .select("component_id", "n_shingles")
        .collect()
    )
    assert sorted(rows) == [(doc_id, 0) for doc_id in range(len(texts))]


def test_near_duplicate_groups_job_matches_reference_sql(spark, data_dir):
    expected = fetch_sql_rows(
        f"{data_dir}/sf0.01", read_raw_definition(jobs.near_duplicate_groups)
    )
    assert sorted(
        jobs.near_duplicate_groups(spark, f"{data_dir}/sf0.01").collect()
    ) == sorted(expected)
    assert any(row[3] > 1 for row in expected)
