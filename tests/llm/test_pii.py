"""All addresses, numbers and accounts here are synthetic, or are published examples of their formats."""

import hashlib
import random
import re

import pytest

from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tiffin.llm import jobs, pii


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def found(spark, texts: list[str]) -> list[list[tuple]]:
    rows = pii.find_personal_data(documents(spark, texts)).collect()
    return [
        [
            (span.kind, row.text[span.start : span.end], span.score)
            for span in row.personal_data
        ]
        for row in rows
    ]


def test_core_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "é",
        "😀",
        "\n",
        "1",
        "25",
        "256",
        "007",
        "x@y.z",
        "_",
        "1.2.3",
        "+49 30",
    ]
    fragments += ["4111111111111111", "4111 1111 ", "5550100"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(800)]
    rows = pii.find_personal_data(
        with_conflicting_columns(
            make_edge_case_documents(spark, texts), "personal_data"
        )
    ).collect()
    assert len(rows) == make_edge_case_documents(
        spark, texts
    ).count() and preserves_extra_columns(rows)
    for row in rows:
        spans = [
            tuple(span)[:3]
            for span in row.personal_data
            if span.kind in REFERENCE_RULES
        ]
        assert sorted(spans) == sorted(find_reference_spans(row.text)), row.text
    assert {
        span.kind for row in rows for span in row.personal_data
    } >= REFERENCE_RULES.keys()


def test_detection_uses_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 85)
        ],
        "IBAN BE68 5390 0754 7034 BIC X": [("iban", "BE68 5390 0754 7034", 100)],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "😀 SSN: 123-45-6789": [("ssn", "123-45-6789", 70)],
        "see 123-45-6789": [],
        "ssn 000-45-6789": [],
        "ssn" + " " * 50 + "123-45-6789": [],
        "Téléphone (202) 555-0143": [("local_phone", "(202) 555-0143", 65)],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 100)],
        "Amex 3782 822463 10005": [("short_card", "3782 822463 10005", 70)],
        "Amex 3782 822463 10006": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 50)],
        "4111111111111112 4111111111111111": [("listed_card", "4111111111111111", 60)],
        "at 2001:db8::8a2e:370:7334, 12:30:45": [
            ("ipv6", "2001:db8::8a2e:370:7334", 60)
        ],
    }
    assert dict(zip(cases, found(spark, list(cases)))) == cases


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "﻿😀 a@b.co﻿ é 10.0.0.1": "﻿😀 [EMAIL]﻿ é [IP]",
        "root@10.0.0.1 ok": "[EMAIL] ok",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    docs = with_conflicting_columns(documents(spark, list(cases)), "personal_data")
    redacted = pii.redact(docs)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.collect()] == list(cases.values())


def test_redaction_avoids_quadratic_time_on_long_runs_and_many_matches(spark):
    texts = [
        "7" * 400_000 + "@",
        "1 " * 200_000,
        "a@" + "b." * 100_000 + "c",
        "é 10.0.0.1 " * 30_000,
    ]
    redacted = [row.text for row in pii.redact(documents(spark, texts)).collect()]
    assert redacted == [*texts[:2], "[EMAIL]", "é [IP] " * 30_000]


@pytest.mark.parametrize("operator", [pii.find_personal_data, pii.redact])
def test_empty_input_returns_no_rows_and_plan_has_no_python_udf_or_shuffle(
    spark, operator, capsys
):
    result = operator(documents(spark, []))
    result.explain()
    assert result.collect() == [] and not re.search(
        "Python|Arrow|Exchange", capsys.readouterr().out
    )


def test_report_lists_core_spans_by_kind(spark, data_dir):
    texts = dict(
        fetch_sql_rows(f"{data_dir}/sf0.01", "SELECT doc_id, text FROM documents")
    )
    rows = jobs.personal_data_report(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        labels = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert row.spans.startswith(",".join(labels))
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
