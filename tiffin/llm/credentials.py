"""Detect and redact secrets in text, including multi-part credentials.

A username, host or random-looking string is weak evidence on its own. Such candidates are reported only if the same
scope contains a complementary part: an identifier and its secret, or a secret and the endpoint that it grants access
to. Only offsets are shuffled, never texts or secret values.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.frames import (
    join_results,
    row_key,
    unused_column_name,
    materialize,
    text_or_empty,
)
from tiffin.llm.spans import let, mask_spans, matches, prefix_scan
from tiffin.operators.joins import union_by_name

MAX_PAIR_DISTANCE = 300

# A scope ends at a blank line, a section header such as `[staging]`, or a YAML document separator.
SCOPE_BREAK = r"\n[ \t\r]*+(?:\[[^\]\n]{1,80}\]|---)?[ \t\r]*+(?=\n)"

_ASSIGNMENT_OPERATOR = r"""["']? *+[:=] *+["']?"""


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule for one kind of candidate.

    `strong` matches are reported even without a partner. Every match must contain a character from `needs`, if set.
    """

    kind: str
    role: str
    pattern: str
    confirms: Callable[[Column], Column] = F.isnotnull
    needs: str = ""
    strong: bool = False


def _extract_assigned_value(setting: Column) -> Column:
    return F.regexp_replace(setting, f"^[A-Za-z_]++{_ASSIGNMENT_OPERATOR}", "")


def _has_long_value(setting: Column) -> Column:
    return F.length(_extract_assigned_value(setting)) >= 12


def _has_real_value(setting: Column) -> Column:
    return ~_extract_assigned_value(setting).rlike(
        r"(?i)^(?:[$<{%*]|x+$|your|(?:none|null|true|false|changeme|required)$)"
    )


def _is_weak_password(setting: Column) -> Column:
    return _has_real_value(setting) & ~setting.rlike(
        f"(?i)^passw(?:or)?d{_ASSIGNMENT_OPERATOR}[A-Za-z0-9+/_.=-]{{12}}"
    )


def _looks_random(value: Column) -> Column:
    has_diverse_chars = F.size(F.array_distinct(F.split(value, ""))) >= 16
    return (
        has_diverse_chars
        & value.rlike("[a-z]")
        & value.rlike("[A-Z]")
        & value.rlike("[0-9+/]")
    )


CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        "secret",
        f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}[A-Za-z0-9+/_.=-]++",
        _has_long_value,
        needs=":=",
        strong=True,
    ),
    CredentialRule("access", "identifier", "AKIA[A-Z0-9]{14,}+", strong=True),
    CredentialRule("hex", "secret", "[0-9a-f]{16,}+", strong=True),
    CredentialRule("session_access", "identifier", "ASIA[A-Z0-9]{16}(?![A-Z0-9])"),
    CredentialRule(
        "client_id",
        "identifier",
        rf"(?i:(?:client|app|key|account)_?s?id){_ASSIGNMENT_OPERATOR}[\w.-]{{6,}}+",
        _has_real_value,
        needs=":=",
    ),
    CredentialRule(
        "user",
        "identifier",
        rf"(?<![A-Za-z])(?i:user(?:_?(?:name|id))?|login|uid){_ASSIGNMENT_OPERATOR}[\w.@-]{{2,}}+",
        _has_real_value,
        needs=":=",
    ),
    CredentialRule(
        "url_user", "identifier", r"(?<=://)[\w.%-]++(?=:[^\s/@]++@)", needs="@"
    ),
    CredentialRule(
        "password",
        "secret",
        rf"""(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd){_ASSIGNMENT_OPERATOR}[^\s"',;&]{{4,}}+""",
        _is_weak_password,
        needs=":=",
    ),
    CredentialRule(
        "url_password",
        "secret",
        r"(?<=:)(?<=://[\w.%-]{1,64}:)[^\s/@]++(?=@)",
        _has_real_value,
        needs="@",
    ),
    CredentialRule(
        "bare_key",
        "secret",
        r"(?<![\w+/-])[\w+/-]{24,}+(?![\w+/-])={0,2}",
        _looks_random,
    ),
    CredentialRule(
        "endpoint",
        "endpoint",
        r"(?<![A-Za-z])(?i:(?:jdbc:[a-z]++|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|s3a?)://"
        rf"|(?:host(?:name)?|server|endpoint|url|uri){_ASSIGNMENT_OPERATOR})"
        r"""[^\s"',;?]{3,}+""",
        needs=":=",
    ),
)

# Pairs of kinds that together form a usable credential, or most of one.
COMPLEMENTS = {
    "access": ("assign", "bare_key", "endpoint"),
    "session_access": ("assign", "bare_key"),
    "client_id": ("assign", "bare_key", "hex"),
    "user": ("assign", "password"),
    "url_user": ("url_password",),
    "endpoint": ("assign", "password", "url_password"),
}


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    reach: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Scan each full text and add a `secrets` column of findings sorted by offset, replacing any existing one.

    A finding has `start`, `end`, `kind`, `role`, `strong` and `partners`. Partners are the complementary parts in the
    same scope within `reach` characters, plus the nearest of each complementary kind in that scope at any distance.
    `reach` therefore does not affect which findings are reported. Each kind is matched independently, leftmost first.

    Null and empty texts have no findings. All rows are preserved. Rows with null or duplicate ids are evaluated on
    their own text only, and duplicate rows get identical findings.
    """
    return _with_findings(docs, "secrets", text, doc_id, reach)


def redact(
    docs: DataFrame,
    roles: Sequence[str] = ("identifier", "secret"),
    text: str = "text",
    doc_id: str = "doc_id",
    reach: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Replace each `find_secrets` finding that has one of the `roles` with its kind, such as `[URL_PASSWORD]`.

    Weak candidates without a partner are not redacted. All rows, null texts and other columns are preserved.
    """
    findings_col = unused_column_name(docs, "found")
    spans_to_redact = F.filter(
        findings_col, lambda finding: finding["role"].isin(*roles)
    )
    redacted = let(
        spans_to_redact, lambda spans: mask_spans(F.make_valid_utf8(F.col(text)), spans)
    )
    return (
        _with_findings(docs, findings_col, text, doc_id, reach)
        .withColumn(text, redacted)
        .drop(findings_col)
    )


def _with_findings(
    docs: DataFrame, output_col: str, text: str, doc_id: str, reach: int
) -> DataFrame:
    if reach < 1:
        raise ValueError("reach must be at least 1.")
    key = row_key(doc_id, text)
    # An inner explode would make Spark infer a filter that scans each text a second time.
    candidates = docs.select(
        key.alias("key"), F.inline_outer(_candidates(text_or_empty(text)))
    )
    parts = materialize(
        candidates.filter(F.isnotnull("kind")).distinct(), "credential-parts"
    )
    with_partners = parts.join(
        _find_partners(parts, reach), ["key", "kind", "start"], "left"
    )
    finding = F.struct(
        "start",
        "end",
        "kind",
        "role",
        "strong",
        F.coalesce("partners", F.array()).alias("partners"),
    )
    reportable = with_partners.filter(F.col("strong") | F.isnotnull("partners"))
    findings = reportable.groupBy("key").agg(
        F.sort_array(F.collect_list(finding)).alias(output_col)
    )
    return join_results(docs, key, findings).withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def _candidates(text: Column) -> Column:
    """Return all validated matches in a text, each tagged with its scope id."""

    def match_rule(rule: CredentialRule) -> Column:
        valid_matches = F.filter(
            matches(text, rule.pattern, rule.needs),
            lambda match: rule.confirms(match["value"]),
        )
        labels = [
            F.lit(getattr(rule, name)).alias(name)
            for name in ("kind", "role", "strong")
        ]
        return F.transform(
            valid_matches,
            lambda m: F.struct(
                m["start"].alias("start"), m["end"].alias("end"), *labels
            ),
        )

    def assign_scopes(spans: Column) -> Column:
        scope_ids = prefix_scan(
            F.transform(spans, lambda span: (span["kind"] == "break").cast("int"))
        )
        scoped_spans = F.zip_with(
            spans, scope_ids, lambda span, scope_id: span.withField("scope", scope_id)
        )
        return F.filter(scoped_spans, lambda span: span["kind"] != "break")

    scope_breaks = match_rule(CredentialRule("break", "break", SCOPE_BREAK))
    return let(
        F.concat(*map(match_rule, CREDENTIAL_RULES)),
        lambda spans: F.when(
            F.size(spans) > 0,
            let(F.sort_array(F.concat(spans, scope_breaks)), assign_scopes),
        ),
    )


def _find_partners(parts: DataFrame, reach: int) -> DataFrame:
    """Find each part's complements in its scope: all within `reach`, plus the nearest of each kind at any distance."""
    complements = F.create_map(
        *(
            F.lit(value)
            for rule in CREDENTIAL_RULES
            for value in (rule.kind, _complements_of(rule.kind))
        )
    )
    queries = parts.withColumn("wanted", F.explode(complements[F.col("kind")]))
    partner = F.struct("start", "end", "kind").alias("partner")
    candidates = parts.select("key", "scope", F.col("kind").alias("wanted"), partner)
    pairs = union_by_name(
        [
            _join_within_distance(queries, candidates, reach),
            _find_nearest_partners(queries, candidates),
        ]
    )
    return pairs.groupBy("key", "kind", "start").agg(
        F.sort_array(F.collect_set("partner")).alias("partners")
    )


def _join_within_distance(
    queries: DataFrame, candidates: DataFrame, reach: int
) -> DataFrame:
    """Range-join parts using bins of `reach` characters. Each bin can hold only a few parts, which limits fan-out."""

    def explode_into_bins(parts: DataFrame, start: Column, end: Column) -> DataFrame:
        return parts.withColumn(
            "stretch",
            F.explode(F.sequence(F.floor(start / reach), F.floor(end / reach))),
        )

    queries = explode_into_bins(queries, F.col("start") - reach, F.col("end") + reach)
    candidates = explode_into_bins(
        candidates, F.col("partner.start"), F.col("partner.end")
    )
    return queries.join(candidates, ["key", "scope", "wanted", "stretch"]).filter(
        _partner_distance() <= reach
    )


def _find_nearest_partners(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find each part's nearest partner of each complementary kind.

    Parts of the same kind never overlap, so only the preceding and following candidates need to be compared.
    """
    window = Window.partitionBy("key", "scope", "wanted")
    neighbors = (
        F.last("partner", ignorenulls=True).over(window.orderBy(order("start")))
        for order in (F.asc, F.desc)
    )
    combined = union_by_name(
        [queries, candidates.withColumn("start", F.col("partner.start"))]
    )
    with_neighbors = combined.withColumn("sides", F.array(*neighbors)).filter(
        F.isnotnull("kind")
    )
    pairs = with_neighbors.withColumn("partner", F.explode(F.array_compact("sides")))
    nearest = F.min_by("partner", F.struct(_partner_distance(), "partner.start")).alias(
        "partner"
    )
    return pairs.groupBy("key", "scope", "wanted", "kind", "start").agg(nearest)


def _partner_distance() -> Column:
    return F.greatest(
        F.col("partner.start") - F.col("end"), F.col("start") - F.col("partner.end")
    )


def _complements_of(kind: str) -> list[str]:
    return [
        *COMPLEMENTS.get(kind, ()),
        *(other for other, kinds in COMPLEMENTS.items() if kind in kinds),
    ]
