"""Small test corpora. All texts are synthetic."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Mixed CASE É é İ ΟΔΟΣ ß",
    "no break spaces\x1cand\x85controls\x00",
    "﻿😀 𝔘𝔫𝔦 日本語のテキスト é é",
    "line\nline\n\n \n \nline\r\nline",
    "it's  we'LL   12345 ... <|endoftext|> <|ENDOFTEXT|>x<|startoftext|><|endoftext|>  \n",
]

_SYLLABLES = {
    "en": "th an er on re ing ed st ly ou",
    "de": "ch ei un ge ver keit ö tz au sch",
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, with shorter words occurring more often."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang].split()
    sentences = []
    while n_words:
        length = min(rng.randint(4, 14), n_words)
        words = (
            "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3, 4))))
            for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + rng.choice((". ", ". ", ".\n")))
        n_words -= length
    return "".join(sentences).strip()


def documents(
    spark: SparkSession, texts: list[str | None], lang: str | None = "en"
) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    rows = [
        (doc_id, text, lang, f"s{doc_id % 3}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def make_edge_case_documents(
    spark: SparkSession, texts: list[str | None] = ()
) -> DataFrame:
    """Combine `texts` with edge-case texts, nulls in every column, a very long text, and duplicate rows and ids."""
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}", 0)
        for doc_id, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    duplicate_row = (900, generate_text(900, 80), "en", "s0", 1)
    rows += [
        duplicate_row,
        duplicate_row,
        (900, generate_text(901, 70), "en", "s1", 1),
        (None, generate_text(902, 60), "en", "s1", 1),
        (None, generate_text(903, 90), None, None, None),
        (None, None, None, None, None),
        (904, generate_text(904, 150_000), "en", "s2", 1),
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names conflict with an operator's output and intermediate columns."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*EXTRA_COLUMNS, *output_columns))
    )


EXTRA_COLUMNS = (
    "key",
    "node",
    "count",
    "group",
    "a.b",
    "_own",
    "_own_key",
    "_Result",
    "_record",
    "_route",
    "_plan",
)


def preserves_extra_columns(rows: list) -> bool:
    """Return whether the extra columns from `with_conflicting_columns` are intact and all column names are unique."""
    names = [name.lower() for name in rows[0].__fields__]
    return len(set(names)) == len(names) and all(
        row[name] == "mine" for row in rows for name in EXTRA_COLUMNS
    )


def fetch_sql_rows(source_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in `source_dir` and return its rows."""
    conn = duckdb.connect()
    for table in ("documents", "pages", "embeddings", "labels"):
        conn.sql(f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'")
    return conn.sql(sql).fetchall()
