"""Detect and redact personally identifiable information (PII).

A regex finds candidate spans, a validator accepts or rejects each, and context words raise or lower
its score. Everything is a single column expression over the text, so no shuffle is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from careledger.llm import validators
from careledger.llm.columns import let, null_to_empty, prefix_scan

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one PII type.

    `pattern` is a Java regular expression that must not match the empty string. As a prefilter, it only runs
    on texts with `at_least` or more characters from `needs`, so every valid match must meet that minimum.
    `cues` and `counter_cues` are positive and negative context words, matched case-insensitively as whole words.
    """

    kind: str
    pattern: str
    needs: str
    score: float
    cues: Sequence[str]
    counter_cues: Sequence[str] = ()
    validator: Callable[[Column], Column] | None = None
    at_least: int = 1


_DIGITS = "0123456789"
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_REFERENCE_CONTEXT_WORDS = ("order", "invoice", "serial", "isbn", "tracking", "sku")

# Possessive quantifiers stop Java from recursing once per character, and lookbehinds stop it from retrying
# at every position of a long run. Neither changes what matches. The first five types reach `MIN_SCORE` in
# any context. The last two have no checksum and require a context word.
RECOGNISERS = (
    Recogniser(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        score=0.9,
        cues=("email", "mail", "contact", "kontakt", "courriel", "correo"),
    ),
    Recogniser(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs=_DIGITS,
        score=0.75,
        cues=("ip", "address", "host", "client", "server"),
        counter_cues=("version", "release", "build", "section"),
        validator=validators.is_ip_address,
        at_least=4,
    ),
    Recogniser(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        needs=_DIGITS,
        score=0.8,
        cues=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "kreditkarte",
            "carte",
            "tarjeta",
        ),
        counter_cues=_REFERENCE_CONTEXT_WORDS,
        validator=validators.is_card_number,
        at_least=13,
    ),
    Recogniser(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        needs="+",
        score=0.75,
        cues=_PHONE_CONTEXT_WORDS,
        counter_cues=_REFERENCE_CONTEXT_WORDS,
        validator=validators.is_phone_number,
    ),
    Recogniser(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        needs=_DIGITS,
        score=0.9,
        cues=("iban", "account", "bank", "konto", "compte", "cuenta"),
        validator=validators.is_iban,
        at_least=2,
    ),
    Recogniser(
        kind="ssn",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        needs=_DIGITS,
        score=0.3,
        cues=("ssn", "social security"),
        counter_cues=_REFERENCE_CONTEXT_WORDS,
        validator=validators.is_social_security_number,
        at_least=9,
    ),
    Recogniser(
        kind="local_phone",
        pattern=r"(?<![0-9+])(?<![0-9][ .(/-])(?<![0-9] \()\(?[0-9]{2,5}+\)?(?:[ ./-][0-9]{2,8}+){1,4}+(?![0-9])",
        needs=_DIGITS,
        score=0.3,
        cues=_PHONE_CONTEXT_WORDS,
        counter_cues=_REFERENCE_CONTEXT_WORDS,
        validator=validators.is_phone_number,
        at_least=9,
    ),
)


def find_spans(
    text: Column | str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in a text as an array ordered by recogniser, then by position.

    Each span has a `kind`, a `score` from 0 to 1, a `start` and an exclusive `end` in code points, and the
    UTF-8 offsets `byte_start` and `byte_end`. Matches of one type are leftmost and non-overlapping, and
    substrings of a rejected match are not retried. Spans of different types may overlap. Null and empty
    texts have no spans. Invalid UTF-8 is treated as U+FFFD.
    """
    strip_pattern = _negated_class_pattern(
        "".join(recogniser.needs for recogniser in recognisers)
    )

    def apply_recognisers(valid_text: Column) -> Column:
        # Extract the prefilter characters in one pass, so patterns that cannot match skip their own scan.
        prefilter_chars = regexp_replace(valid_text, strip_pattern, "")
        spans_by_recogniser = let(
            prefilter_chars,
            lambda chars: array(
                *[
                    _find_recogniser_spans(valid_text, chars, recogniser)
                    for recogniser in recognisers
                ]
            ),
        )
        return F.filter(
            flatten(array_compact(spans_by_recogniser)),
            lambda span: span["score"] >= min_score,
        )

    return let(make_valid_utf8(null_to_empty(text)), apply_recognisers)


def redacted(text: Column | str, spans: Column) -> Column:
    """Replace each span with a tag such as `[EMAIL]`. Overlapping spans are merged under the first span's tag.

    A text without spans, including null, is returned unchanged.
    """
    text = col(text) if isinstance(text, str) else text

    def to_sort_key(span: Column) -> Column:
        start, end = span["byte_start"], span["byte_end"]
        return struct(
            start.alias("start"),
            (-end).alias("longest_first"),
            end.alias("end"),
            span["kind"].alias("kind"),
        )

    def apply_redactions(sorted_spans: Column) -> Column:
        text_bytes = make_valid_utf8(text).cast("binary")
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        redacted_text = let(
            text_bytes,
            lambda data: let(
                max_ends, lambda ends: _replace_spans(data, sorted_spans, ends)
            ),
        )
        return when(size(sorted_spans) > 0, redacted_text).otherwise(text)

    return let(sort_array(transform(spans, to_sort_key)), apply_redactions)


def redact_documents(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Redact `text` in every row, keeping duplicates. If present, `n_chars` is adjusted by the change in length."""
    temp_col = "_" * max(map(len, docs.columns)) + "redacted"
    redacted_df = docs.withColumn(
        temp_col, redacted("text", find_spans("text", recognisers, min_score))
    )
    if "n_chars" in docs.columns:
        adjusted_n_chars = col("n_chars") + coalesce(
            length(temp_col) - length("text"), lit(0)
        )
        redacted_df = redacted_df.withColumn("n_chars", adjusted_n_chars)
    return redacted_df.withColumn("text", col(temp_col)).drop(temp_col)


def _negated_class_pattern(characters: str) -> str:
    """Build a regex that matches one or more characters not in `characters`."""
    return (
        "[^"
        + "".join(rf"\x{{{ord(character):x}}}" for character in sorted(set(characters)))
        + "]+"
    )


def _find_recogniser_spans(
    text: Column, prefilter_chars: Column, recogniser: Recogniser
) -> Column:
    """Return one recogniser's validated spans, or null if the prefilter rejects the text or nothing matches."""

    def to_spans(matches: Column) -> Column:
        gaps = split(text, recogniser.pattern)
        return when(
            size(matches) > 0,
            let(gaps, lambda gaps: _validate_matches(matches, gaps, recogniser)),
        )

    passes_prefilter = (
        length(
            regexp_replace(
                prefilter_chars, _negated_class_pattern(recogniser.needs), ""
            )
        )
        >= recogniser.at_least
    )
    return when(
        passes_prefilter,
        let(regexp_extract_all(text, lit(recogniser.pattern), 0), to_spans),
    )


def _validate_matches(matches: Column, gaps: Column, recogniser: Recogniser) -> Column:
    """Build a scored span for each valid match.

    Offsets and context come from the gaps between matches, which avoids rescanning the text.
    """

    def compute_end_offsets(length_func: Callable[[Column], Column]) -> Column:
        return prefix_scan(
            transform(
                matches, lambda match, i: length_func(gaps[i]) + length_func(match)
            )
        )

    def build_span(end: Column, i: Column) -> Column:
        match = matches[i]
        context = concat_ws(
            " ",
            right(gaps[i], lit(CONTEXT_CHARS)),
            left(gaps[i + 1], lit(CONTEXT_CHARS)),
        )
        span = struct(
            lit(recogniser.kind).alias("kind"),
            (end["chars"] - length(match)).alias("start"),
            end["chars"].alias("end"),
            _score(context, recogniser).alias("score"),
            (end["bytes"] - octet_length(match)).alias("byte_start"),
            end["bytes"].alias("byte_end"),
        )
        return when(recogniser.validator(match), span) if recogniser.validator else span

    end_offsets = arrays_zip(
        compute_end_offsets(length).alias("chars"),
        compute_end_offsets(octet_length).alias("bytes"),
    )
    return array_compact(transform(end_offsets, build_span))


def _score(context: Column, recogniser: Recogniser) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        alternatives = "|".join(rf"\Q{word}\E" for word in words)
        return (
            context.rlike(rf"(?iU)\b(?:{alternatives})\b").cast("int")
            if words
            else lit(0)
        )

    adjustment = CONTEXT_BONUS * contains_any(
        recogniser.cues
    ) - NEGATIVE_CONTEXT_PENALTY * contains_any(recogniser.counter_cues)
    return F.round(
        greatest(least(recogniser.score + adjustment, lit(1.0)), lit(0.0)), 4
    )


def _replace_spans(text_bytes: Column, spans: Column, max_ends: Column) -> Column:
    """Replace the sorted spans in `text_bytes` with tags. `max_ends` is the running maximum of their end offsets."""

    def build_segment(span: Column, i: Column) -> Column:
        prev_end = coalesce(get(max_ends, i - 1), lit(0))
        gap = substring(text_bytes, prev_end + 1, span["start"] - prev_end).cast(
            "string"
        )
        return when(
            span["start"] >= prev_end,
            concat(gap, lit("["), upper(span["kind"]), lit("]")),
        )

    suffix = substr(text_bytes, element_at(max_ends, -1) + 1).cast("string")
    return concat(array_join(transform(spans, build_segment), ""), suffix)
