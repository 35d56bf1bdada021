"""PII detection and redaction: regexes find candidate spans, validators check them, and context words adjust scores.

Everything runs as a single projection of built-in functions, with no Python UDFs or shuffles, so skew is not a concern.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.frames import text_or_empty
from tiffin.llm.spans import (
    SubstringFn,
    running_max_end,
    let,
    mask_spans,
    matches,
    with_substring_fn,
)

CONTEXT_CHARS = 40
CONTEXT_POINTS = 30
MIN_SCORE = 50

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of PII.

    A `pattern` match that passes the `confirms` validator gets a base `score` out of 100. A `supporting` word within
    `CONTEXT_CHARS` adds `CONTEXT_POINTS`, and a `doubting` word subtracts the same amount. A non-`core` span is dropped
    if it is nested in another span. Every match must contain one of the characters in `needs`.
    """

    kind: str
    pattern: str
    score: int
    confirms: Callable[[Column], Column] = F.isnotnull
    supporting: str = ""
    doubting: str = ""
    needs: str = ""
    core: bool = False


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, idx: Column) -> Column:
        value = digit.cast("int")
        return (
            F.when(idx % 2 == 0, value)
            .when(value < 5, value * 2)
            .otherwise(value * 2 - 9)
        )

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Return whether an IBAN has valid check digits (ISO 7064), ignoring spaces."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return let(
        _digits(value),
        lambda digits: F.when(F.length(digits) <= 19, passes_luhn(digits)),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def _is_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_ipv6(value: Column) -> Column:
    n_groups = F.size(F.array_remove(F.split(value, ":"), ""))
    n_double_colons = F.size(F.split(value, "::")) - 1
    return ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & (n_groups < 8)
    )


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def _iban_pattern() -> str:
    def pattern_for_length(length: int, countries: str) -> str:
        return (
            f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        )

    alternatives = "|".join(
        pattern_for_length(*entry) for entry in IBAN_COUNTRIES.items()
    )
    return f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{alternatives})(?![A-Za-z0-9])"


_CARD_CONTEXT_WORDS = {
    "supporting": "card credit debit visa mastercard amex karte kreditkarte carte tarjeta",
    "doubting": "order invoice tracking isbn imei serial",
}
_PHONE_CONTEXT_WORDS = {
    "supporting": "phone tel call mobile cell fax telefon téléphone teléfono",
    "doubting": "order invoice total isbn",
}
_HOST_CONTEXT_WORDS = {
    "supporting": "ip ipv6 address host client adresse dirección",
    "doubting": "version release section",
}

# Possessive quantifiers stop Java's regex engine from recursing on long runs, and lookbehinds stop it from rescanning
# them. Neither changes the matches. Core kinds have base scores high enough to reach MIN_SCORE in any context.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        90,
        supporting="email mail contact courriel correo",
        doubting="placeholder dummy",
        needs="@",
        core=True,
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        80,
        _is_ipv4,
        core=True,
        **_HOST_CONTEXT_WORDS,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        85,
        _is_card,
        core=True,
        **_CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        80,
        _is_phone,
        needs="+",
        core=True,
        **_PHONE_CONTEXT_WORDS,
    ),
    # Catches card numbers adjacent to other numbers, which `card` matches as a single run and rejects as too long.
    Recogniser(
        "listed_card",
        r"(?=[0-9])(?<!\w)[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?!\w)",
        60,
        _is_card,
        **_CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "short_card",
        r"(?=3)(?<!\w)[0-9]{4}([ -]?)[0-9]{6}\1[0-9]{4,5}(?!\w)",
        40,
        _is_card,
        needs="3",
        **_CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "iban",
        _iban_pattern(),
        85,
        passes_mod_97,
        supporting="iban account bank konto compte cuenta",
    ),
    Recogniser(
        "ssn",
        r"(?=[0-9])(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        40,
        _is_social_security_number,
        supporting="ssn social taxpayer",
        doubting="order invoice part",
        needs="-",
    ),
    Recogniser(
        "local_phone",
        r"(?=[(0-9])(?<![\w-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        35,
        **_PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}+(?![\w:])",
        60,
        _is_ipv6,
        needs=":",
        **_HOST_CONTEXT_WORDS,
    ),
)


def find_pii_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return spans scoring at least `min_score` as an array of (`kind`, `start`, `end`, `score`), sorted by start."""
    candidates = F.concat(
        *(
            _score_spans(text, recogniser, rank)
            for rank, recogniser in enumerate(recognisers)
        )
    )
    accepted = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, idx: span["core"] | (span["end"] > max_ends[idx])
            ),
        )

    fields = ("kind", "start", "end", "score")
    return F.transform(
        let(accepted, drop_nested_spans),
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Add or replace the `personal_data` column with the PII spans found in each full text.

    Each kind is matched independently, left to right, and a match that fails validation is not retried with a shorter
    span. Null and empty texts have no spans. All rows are preserved, and duplicate rows get identical spans.
    """
    return docs.withColumn(
        "personal_data", find_pii_spans(text_or_empty(text), recognisers, min_score)
    )


def redact(
    docs: DataFrame,
    text: str = "text",
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, e.g. `[EMAIL]`. Nulls and other columns are unchanged."""
    valid_text = F.make_valid_utf8(F.col(text))
    pii_spans = find_pii_spans(text_or_empty(text), recognisers, min_score)
    return docs.withColumn(
        text, let(pii_spans, lambda spans: mask_spans(valid_text, spans))
    )


def _score_spans(text: Column, recogniser: Recogniser, rank: int) -> Column:
    """Score one recogniser's validated matches. The resulting structs sort by start, then longest first, then rank."""

    def build_span(match: Column, substring: SubstringFn) -> Column:
        start, end = match["start"], match["end"]
        context = F.concat_ws(
            " ",
            substring(start - CONTEXT_CHARS, start),
            substring(end, end + CONTEXT_CHARS),
        )
        context_sign = _contains_any_word(
            context, recogniser.supporting
        ) - _contains_any_word(context, recogniser.doubting)
        return F.struct(
            start.alias("start"),
            (start - end).alias("shortness"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(recogniser.kind).alias("kind"),
            F.lit(recogniser.core).alias("core"),
            F.least(context_sign * CONTEXT_POINTS + recogniser.score, F.lit(100)).alias(
                "score"
            ),
        )

    def score_matches(valid_matches: Column) -> Column:
        spans = with_substring_fn(
            text,
            lambda substring: F.transform(
                valid_matches, lambda match: build_span(match, substring)
            ),
        )
        return F.when(F.size(valid_matches) > 0, spans).otherwise(F.array())

    candidates = matches(text, recogniser.pattern, recogniser.needs)
    return let(
        F.filter(candidates, lambda match: recogniser.confirms(match["value"])),
        score_matches,
    )


def _contains_any_word(context: Column, words: str) -> Column:
    if not words:
        return F.lit(0)
    return context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"
    ).cast("int")
