"""Tests for PII detection and redaction against Python regexes. All addresses and numbers are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, length

from careledger.llm import pii
from tests.llm.corpus import documents, collect_retained_rows, make_edge_case_rows

FRAGMENTS = (
    *(
        "a@b.c",
        "jo.9@mail.example.com",
        "_x@y-z.org",
        "@",
        ".",
        "-",
        "+",
        " ",
        "  ",
        "\n",
        "é",
        "\U0001f600",
        "x",
    ),
    *(
        "1.2.3.4",
        "255.0.00000000000255.9",
        "256.1.1.1",
        "99999999999.1.1.1",
        "7",
        "12",
        "(030)",
        "+1 (202) 555-0143",
    ),
    *(
        "4111111111111111",
        "4111 1111-1111 1111",
        "4111111111111112",
        "4222222222222",
        "+49301234567",
    ),
)


def luhn(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def scan(spark):
    spans_col = pii.find_spans("text").alias("spans")

    def detect_and_redact(texts):
        spans_df = documents(spark, enumerate(texts)).select(
            "doc_id", "text", spans_col
        )
        return sorted(
            spans_df.withColumn("clean", pii.redacted("text", col("spans"))).collect()
        )

    return detect_and_redact


def test_spans_and_redactions_match_reference_detectors(scan):
    rng = random.Random(0)
    for row in scan(
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(3000)]
    ):
        assert [span[:3] for span in row.spans if span.kind in REFERENCE_DETECTORS] == [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, row.text)
            if is_valid(match[0])
        ]
        redacted_prefix, offset = "", 0
        for span in sorted(
            row.spans, key=lambda span: (span.start, -span.end, span.kind)
        ):
            redacted_prefix += (
                f"{row.text[offset : span.start]}[{span.kind.upper()}]"
                if span.start >= offset
                else ""
            )
            offset = max(offset, span.end)
        assert row.clean == redacted_prefix + row.text[offset:]


def test_detection_uses_checksums_and_context(scan):
    cases = {
        "to DE89 3704 0044 0532 0130 00 EUR": "to [IBAN] EUR",
        "GB82WEST12345698765432.": "[IBAN].",
        "GB83WEST12345698765432.": "GB83WEST12345698765432.",
        "SSN: 219-09-9999": "SSN: [SSN]",
        "SSN: 666-09-9999": "SSN: 666-09-9999",
        "part 219-09-9999": "part 219-09-9999",
        "TÉLÉPHONE 01 23 45 67 89": "TÉLÉPHONE [LOCAL_PHONE]",
        "call (202) 555-0143": "call [LOCAL_PHONE]",
        "call about order 202-555-0143": "call about order 202-555-0143",
        "recall 202-555-0143": "recall 202-555-0143",
    }
    assert [row.clean for row in scan(cases)] == list(cases.values())
    scores = [
        row.spans[0].score
        for row in scan(["version 10.0.0.1", "at 10.0.0.1", "10.0.0.1 is the server"])
    ]
    assert scores == [0.55, 0.75, 1.0]


def test_detects_shortest_matches_in_texts_without_other_digits(scan):
    cases = {
        "a@b.c": "[EMAIL]",
        "1.2.3.4": "[IP]",
        "4222222222222": "[CARD]",
        "+123456789": "[PHONE]",
        "ssn 219-09-9999": "ssn [SSN]",
        "tel 030 123456": "tel [LOCAL_PHONE]",
    }
    assert [row.clean for row in scan(cases)] == list(cases.values())


def test_custom_recogniser_can_require_regex_metacharacters(spark):
    badge_recogniser = pii.Recogniser(
        "badge", r"\^[a-z]+\]", needs="^]", score=1.0, cues=(), at_least=2
    )
    docs_df = documents(spark, [(1, "wears ^abc] today"), (2, "wears ^abc today")])
    assert collect_retained_rows(pii.redact_documents(docs_df, [badge_recogniser])) == [
        (1, "wears [BADGE] today"),
        (2, "wears ^abc today"),
    ]


def test_long_inputs_avoid_stack_overflow_and_quadratic_runtime(scan):
    texts = [
        "1" * 500_000,
        "a" * 500_000 + "@",
        "a@b" + ".c" * 200_000,
        "+1" + " " * 500_000,
        "é a@b.c " * 20_000,
    ]
    rows = scan(texts)
    assert [len(row.spans) for row in rows] == [0, 0, 1, 0, 20_000]
    assert rows[-1].clean == "é [EMAIL] " * 20_000


def test_redaction_preserves_unrelated_rows_and_columns(spark):
    docs_df = documents(
        spark, [*make_edge_case_rows(), (11, "mail a@example.org")]
    ).withColumn("n_chars", length("text"))
    redacted_df = pii.redact_documents(docs_df)
    assert collect_retained_rows(redacted_df.drop("n_chars")) == [
        *make_edge_case_rows(),
        (11, "mail [EMAIL]"),
    ]
    assert (
        redacted_df.dtypes == docs_df.dtypes
        and redacted_df.filter("n_chars != length(text)").isEmpty()
    )
