import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from careledger.functions import days, dunning, money
from careledger.functions.hashing import pseudonym
from careledger.functions.values import payer
from tests import oracle


def evaluate(spark, *expressions):
    return tuple(spark.range(1).select(*expressions).first())


def test_day_numbers_use_1801_epoch(spark):
    decoded = evaluate(
        spark,
        *[days.to_date(lit(day_number)) for day_number in (0, 61726, 70000, 81737)],
    )
    assert decoded == (
        date(1801, 1, 1),
        date(1970, 1, 1),
        date(1992, 8, 27),
        date(2024, 10, 15),
    )
    assert days.day_number(date(2024, 10, 15)) == 81737


def test_month_start_crosses_year_boundaries():
    assert days.month_start(date(2024, 2, 29), -3) == date(2023, 11, 1)
    assert days.month_start(date(2024, 12, 31), 1) == date(2025, 1, 1)


@pytest.mark.parametrize(
    ("text", "charset", "expected"),
    [
        ("", "UTF-8", "CF83E1357EEFB8BDF1542850D66D8007"),
        ("abc", "UTF-8", "DDAF35A193617ABACC417349AE204131"),
        ("Müller", "UTF-8", "0800986DECAD25467186E03D19B66FD6"),
        ("Müller", "ISO-8859-1", "8A810DCF4AF51D12B8ACD7B63C53E05A"),
        ("Müller", "UTF-16LE", "71E3BCFC32375BF2681B800752176A00"),
        (None, "UTF-8", None),
    ],
)
def test_pseudonym_matches_known_hashes(spark, text, charset, expected):
    assert evaluate(spark, pseudonym(lit(text), charset=charset)) == (expected,)


def test_pseudonym_hashes_salt_and_full_text_and_preserves_null(spark):
    long_text = "x" * 20_000 + "😀"
    actual = evaluate(
        spark,
        pseudonym(lit(long_text), "s:"),
        pseudonym(lit(None), "s:"),
        pseudonym(lit(42)),
    )
    assert actual == (oracle.pseudonym("s:" + long_text), None, oracle.pseudonym("42"))


def test_ticks_match_decimal_half_up_rounding(spark):
    rng = random.Random(0)
    values = [rng.randrange(-(10**10), 10**10) / 10**5 for _ in range(3000)] + [
        1.00005,
        -0.00005,
        0.1 + 0.2,
    ]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    for value, via_ticks, direct in df.select(
        "x", money.ticks_to_euros(money.ticks("x")), money.amount("x")
    ).collect():
        assert (
            via_ticks
            == direct
            == Decimal(repr(value)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        )


def test_total_matches_decimal_sum(spark):
    amounts = [
        (1, Decimal("999999.9999")),
        (1, Decimal("999999.9999")),
        (1, None),
        (2, Decimal("-0.0001")),
        (3, None),
    ]
    sums = (
        spark.createDataFrame(amounts, f"key int, x {money.AMOUNT}")
        .groupBy("key")
        .agg(money.total("x"), F.sum("x"))
    )
    assert sums.dtypes[1][1] == sums.dtypes[2][1]
    assert all(via_ticks == direct for _, via_ticks, direct in sums.collect())


def test_amount_raises_on_overflow(spark):
    with pytest.raises(PySparkException):
        evaluate(spark, money.amount(lit(1e6)))


@pytest.mark.parametrize(
    ("current", "previous", "expected"),
    [
        (23, 40, 0.58 - 1),
        (-23, 40, -0.58 - 1),
        (201, 200, 1.01 - 1),
        (1, 0, None),
        (None, 1, None),
        (1, None, None),
    ],
)
def test_growth_rate_rounds_half_away_from_zero(spark, current, previous, expected):
    assert evaluate(spark, money.growth_rate(lit(current), lit(previous))) == (
        expected,
    )


def test_payer_codes_are_matched_exactly(spark):
    labels = evaluate(
        spark, *[payer(lit(code)) for code in ("P", "K", "Z", "k", "P ", None)]
    )
    assert labels == ("PKV", "GKV", "Sonstige", "unknown", "unknown", "unknown")


@pytest.mark.parametrize(
    ("slots", "repaired", "level"),
    [
        ((0, 0, 0), (None, None, None), 0),
        ((1, 0, None), (1, None, None), 1),
        ((0, 2, 0), (2, None, None), 1),
        ((0, 0, 3), (3, None, 3), 1),
        ((1, 2, 0), (1, 2, None), 2),
        ((1, 0, 3), (1, 3, None), 2),
        ((None, 2, 3), (2, None, 3), 2),
        ((1, 2, 3), (1, 2, 3), 3),
        ((1, 1, 3), (1, None, 3), 2),
        ((1, 2, 2), (1, 2, None), 2),
        ((1, 2, 1), (1, 2, 1), 2),
    ],
)
def test_repaired_reminder_days_and_reminder_level(spark, slots, repaired, level):
    invoice = spark.createDataFrame(
        [slots], ", ".join(f"{name} int" for name in dunning.REMINDER_SLOTS)
    )
    assert invoice.select(
        *dunning.repaired_reminder_days(), dunning.reminder_level()
    ).first() == (*repaired, level)
