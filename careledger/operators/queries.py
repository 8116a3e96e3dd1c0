"""Queries that run each privacy and cleansing step in isolation on the relevant source columns.

They let a data steward inspect the effect of a single step on real records, alongside the record id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careledger.functions.days import FIRST_PLAUSIBLE_DAY
from careledger.functions.dunning import REMINDER_SLOTS
from careledger.functions.values import COUNTRY_CODES, PAYER_LABELS
from careledger.operators import cleansing, privacy
from careledger.sources.parquet import read_table

EXAMPLE_SALT = "study-7:"

STAFF_DIRECTORY_COLUMNS = (
    "nr",
    "kurzname",
    "name",
    "ort",
    "qualifikation",
    "sollzeit",
    "ausgeschieden",
)


def pseudonymize(
    spark: SparkSession, folder: str, salt: str = EXAMPLE_SALT
) -> DataFrame:
    """Return patient pseudonyms per prescription: unsalted in two encodings, and salted for sharing.

    The UTF-16 pseudonym matches the hash that a database computes natively on its Unicode columns.
    """
    identifiers = read_table(spark, folder, "rezept").selectExpr(
        "nr AS receipt_id",
        "pat_name AS name_utf8",
        "pat_name AS name_utf16",
        "pat_name AS name_salted",
        "pat_geburtsdatum AS birth_salted",
        "pat_versichertennummer AS number_salted",
    )
    return (
        identifiers.transform(privacy.pseudonymize, ["name_utf8"])
        .transform(privacy.pseudonymize, ["name_utf16"], charset="UTF-16LE")
        .transform(
            privacy.pseudonymize,
            ["name_salted", "birth_salted", "number_salted"],
            salt=salt,
        )
    )


def pseudonymize_where(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoice recipients, with individuals pseudonymized and insurers left in plaintext."""
    recipients = read_table(spark, folder, "rechnung").select("id", "kas_ik", "name")
    return privacy.pseudonymize_where(recipients, ["name"], col("kas_ik") == "")


def generalize_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the patient's birth date with the birth year on each invoice line."""
    birth_dates = read_table(spark, folder, "rechnzeile").select(
        "nr", "pat_geburtsdatum"
    )
    return privacy.generalize_birth_year(
        birth_dates, "pat_geburtsdatum", "pat_geburtsjahr"
    )


def suppress_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return a staff directory without passwords, bank details, birth dates or notes."""
    return privacy.suppress_columns(
        read_table(spark, folder, "mitarbeiter"), STAFF_DIRECTORY_COLUMNS
    )


def decode_day_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the dates of each prescription. Unset dates become 1801-01-01."""
    date_columns = ["datum", "behandlungsbeginn", "zuz_datum", "changedate"]
    return cleansing.decode_day_numbers(
        read_table(spark, folder, "rezept").select("nr", *date_columns), date_columns
    )


def decode_guarded_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the session and modification dates of each appointment. Placeholders become null."""
    return (
        read_table(spark, folder, "termin")
        .select("nr", "datum", "changedate")
        .transform(
            cleansing.decode_guarded_dates, ["datum"], min_valid=FIRST_PLAUSIBLE_DAY
        )
        .transform(cleansing.decode_guarded_dates, ["changedate"], missing=0)
    )


def blanks_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoice and insurer of each prescription, with blank strings converted to null."""
    string_columns = ["rec_nummer", "kas_ik", "kas_name"]
    return cleansing.blanks_to_null(
        read_table(spark, folder, "rezept").select("nr", *string_columns),
        string_columns,
    )


def cast_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each invoice is a supplementary bill and whether it is known to have been sent."""
    return (
        read_table(spark, folder, "rechnung")
        .select("id", "nachberechnung", "versendet")
        .transform(cleansing.cast_flags, ["nachberechnung"])
        .transform(cleansing.cast_flags, ["versendet"], default=False)
    )


def cast_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the amounts of each invoice to exact decimals. The instalment is null if none was paid."""
    amount_columns = ["betrag", "mwst", "kuerzung"]
    return (
        read_table(spark, folder, "rechnung")
        .select("id", *amount_columns, "teilzahlung")
        .transform(cleansing.cast_amounts, amount_columns)
        .transform(cleansing.cast_amounts, ["teilzahlung"], zero_is_null=True)
    )


def map_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Map the country and payer type codes of each invoice to labels."""
    return (
        read_table(spark, folder, "rechnung")
        .select("id", "land", "art")
        .transform(cleansing.map_codes, "land", COUNTRY_CODES)
        .transform(cleansing.map_codes, "art", PAYER_LABELS)
    )


def repair_dunning_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first, second and third reminder date of each invoice, shifted left to fill empty slots."""
    reminders = read_table(spark, folder, "rechnung").select("id", *REMINDER_SLOTS)
    return cleansing.repair_dunning_dates(reminders, REMINDER_SLOTS)


def derive_patient_age(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the patient's age in the year of the prescription for each invoice line."""
    return (
        read_table(spark, folder, "rechnzeile")
        .select("nr", "rez_datum", "pat_geburtsdatum")
        .transform(privacy.generalize_birth_year, "pat_geburtsdatum", "pat_geburtsjahr")
        .transform(cleansing.decode_day_numbers, ["rez_datum"])
        .transform(cleansing.derive_patient_age, "rez_datum", "pat_geburtsjahr")
    )
