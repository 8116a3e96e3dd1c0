"""Checksum and range validation for candidate identifiers matched by regex."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from careledger.llm.columns import let


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (1 + index_from_right % 2)
        return when(value > 9, value - 9).otherwise(value)

    def is_valid(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda a, b: a + b,
        )
        return length(digits).between(13, 19) & (checksum % 10 == 0)

    return let(_extract_digits(match), is_valid)


def is_iban(match: Column) -> Column:
    """Check the IBAN length and mod-97 checksum (first four characters moved to the end, A-Z mapped to 10-35)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def is_ip_address(match: Column) -> Column:
    """Check that every octet is at most 255."""
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Check the US SSN rules: no all-zero group, and no area number of 666 or 900-999."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")
