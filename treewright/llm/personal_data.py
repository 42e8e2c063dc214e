"""Personal data (PII) detection and masking using only column expressions, with no shuffles or Python UDFs.

A regex finds candidate spans, a validator such as a checksum verifies them, and context words adjust their score.
Patterns are possessive and anchored at the start of a run, so no input causes backtracking or recursion.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    floor,
    forall,
    format_string,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from treewright.llm.columns import bind, prefix_scan, text_or_empty

SPAN_TYPE = "struct<kind:string,start:int,end:int,score:double>"
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
# Masking splits a text into chunks of this many characters, so seeking to an offset never scans the whole text.
CHUNK_CHARS = 1024


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def is_card_number(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and a valid Luhn checksum."""
    return bind(
        _extract_digits(match),
        lambda digits: length(digits).between(14, 19) & _passes_luhn(digits),
    )


def is_iban(match: Column) -> Column:
    """Check that the match has a valid IBAN length and mod-97 checksum (ISO 13616)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "(.{4})(.*)", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def is_ip_address(match: Column) -> Column:
    """Check that no octet of the match exceeds 255."""
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def is_phone_number(match: Column) -> Column:
    """Check that the match has 10 to 15 digits."""
    return length(_extract_digits(match)).between(10, 15)


def is_social_security_number(match: Column) -> Column:
    """Check that the match has valid SSN area, group and serial numbers."""
    return ~match.rlike(r"\A(?:000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``pattern`` is matched left to right without overlap. Matches that fail the ``confirm`` validator are dropped,
    not retried. Context words in ``support`` raise the ``score`` and those in ``doubt`` lower it. A ``fallback``
    span is reported only if no other span covers it. Texts that do not contain ``trigger`` are skipped.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    support: tuple[str, ...] = ()
    doubt: tuple[str, ...] = ()
    fallback: bool = False
    trigger: str = ""


# Context words for each kind in English, German, French and Spanish, plus negative words that suggest a non-PII number.
EMAIL_WORDS = ("email", "mail", "contact", "kontakt", "courriel", "correo")
IP_WORDS = ("ip", "address", "host", "client", "login", "adresse", "dirección")
CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "kreditkarte",
    "carte",
    "tarjeta",
)
PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
BANK_WORDS = ("iban", "account", "bank", "konto", "compte", "cuenta")
SOCIAL_SECURITY_WORDS = ("ssn", "social security", "taxpayer")
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "build",
    "section",
    "order",
    "invoice",
    "serial",
    "isbn",
    "tracking",
)

EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN_PATTERN = (
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
)
SOCIAL_SECURITY_PATTERN = r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"
CARD_SHAPE_PATTERN = r"[0-9](?<!\w.)[0-9]{3}(?:[0-9]{10,15}|(?:[ .-][0-9]{4}){3})(?!\w)"
PHONE_SHAPE_PATTERN = r"(?=[+(0-9])(?<!\w)(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?!\w)"

# The first four score high enough to be reported in any context. The last two are format-based fallbacks for card and
# phone numbers the greedy patterns miss: those adjacent to another number, and phone numbers without a country code.
RECOGNIZERS = (
    Recognizer("email", EMAIL_PATTERN, 0.9, None, EMAIL_WORDS, trigger="@"),
    Recognizer("ip", IP_PATTERN, 0.7, is_ip_address, IP_WORDS, NEGATIVE_CONTEXT_WORDS),
    Recognizer(
        "card", CARD_PATTERN, 0.8, is_card_number, CARD_WORDS, NEGATIVE_CONTEXT_WORDS
    ),
    Recognizer(
        "phone",
        PHONE_PATTERN,
        0.7,
        is_phone_number,
        PHONE_WORDS,
        NEGATIVE_CONTEXT_WORDS,
        trigger="+",
    ),
    Recognizer("iban", IBAN_PATTERN, 0.8, is_iban, BANK_WORDS, NEGATIVE_CONTEXT_WORDS),
    Recognizer(
        "ssn",
        SOCIAL_SECURITY_PATTERN,
        0.4,
        is_social_security_number,
        SOCIAL_SECURITY_WORDS,
        trigger="-",
    ),
    Recognizer(
        "card_like",
        CARD_SHAPE_PATTERN,
        0.6,
        is_card_number,
        CARD_WORDS,
        NEGATIVE_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "phone_like",
        PHONE_SHAPE_PATTERN,
        0.5,
        None,
        PHONE_WORDS,
        NEGATIVE_CONTEXT_WORDS,
        fallback=True,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Append ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each match scoring at least ``min_score``.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by recognizer order,
    and spans of different kinds may overlap. Null or empty text has no spans. Rows are processed independently.
    """
    return docs.withColumn(
        "spans", _detect_spans(text_or_empty(), recognizers, min_score)
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder for its kind, e.g. ``<EMAIL>``.

    Overlapping spans are merged and use the first span's kind. All other text is unchanged, and nulls are preserved.
    """
    text = col("text")
    masked = bind(
        _detect_spans(text_or_empty(), recognizers, min_score),
        lambda spans: when(size(spans) == 0, text).otherwise(_mask_spans(text, spans)),
    )
    return docs.withColumn("text", masked)


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    candidates = flatten(
        array_compact(
            array(*(_find_matches(text, r, i) for i, r in enumerate(recognizers)))
        )
    )
    kinds = lit([r.kind for r in recognizers])
    is_fallback = lit([r.fallback for r in recognizers])

    def drop_covered_fallbacks(spans: Column) -> Column:
        return bind(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda x, i: ~is_fallback[x.no] | (x.end > max_ends[i])
            ),
        )

    detected = bind(
        sort_array(F.filter(candidates, lambda span: span.score >= min_score)),
        drop_covered_fallbacks,
    )
    return transform(
        detected, lambda x: struct(kinds[x.no], x.start, x.end, x.score)
    ).cast(f"array<{SPAN_TYPE}>")


def _find_matches(text: Column, recognizer: Recognizer, recognizer_idx: int) -> Column:
    """Return the validated matches with their offsets and scores, or null if the pattern does not match."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            width = lit(CONTEXT_CHARS)
            context = concat_ws(" ", right(gaps[i], width), left(gaps[i + 1], width))
            fields = {
                "start": end - length(matches[i]),
                "no": lit(recognizer_idx),
                "end": end,
                "score": _score_match(context, recognizer),
            }
            span = struct(*(value.alias(name) for name, value in fields.items()))
            return (
                when(recognizer.confirm(matches[i]), span)
                if recognizer.confirm
                else span
            )

        ends = prefix_scan(
            transform(matches, lambda match, i: length(gaps[i]) + length(match)), add
        )
        return array_compact(transform(ends, build_span))

    def build_spans_or_null(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            bind(
                split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return when(text.contains(recognizer.trigger), bind(matches, build_spans_or_null))


def _score_match(context: Column, recognizer: Recognizer) -> Column:
    score = lit(recognizer.score)
    for words, adjustment in (
        (recognizer.support, POSITIVE_CONTEXT_BONUS),
        (recognizer.doubt, -NEGATIVE_CONTEXT_PENALTY),
    ):
        if words:
            context_pattern = (
                rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
            )
            score += when(context.rlike(context_pattern), adjustment).otherwise(0.0)
    return F.round(least(score, lit(1.0)), 2)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset among the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans.end, 0), greatest)


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                floor(offset / CHUNK_CHARS).cast("int") for offset in (start, end)
            )
            joined_chunks = array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return substring(joined_chunks, start % CHUNK_CHARS + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            mask = format_string("<%s>", upper(span.kind))
            return when(
                span.start >= max_ends[i],
                concat(slice_text(max_ends[i], span.start), mask),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    chunks_expr = regexp_extract_all(text, lit(f"(?s).{{1,{CHUNK_CHARS}}}+"), 0)
    return bind(
        chunks_expr,
        lambda chunks: bind(
            _running_max_end(spans),
            lambda max_ends: build_masked_text(chunks, max_ends),
        ),
    )
