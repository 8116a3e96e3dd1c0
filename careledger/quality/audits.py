"""Audits for source data quality issues that distort the marts but are not caught by the data tests."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, when
from pyspark.sql.types import StringType

from careledger.functions.days import to_date
from careledger.functions.dunning import reminder_days, repaired_reminder_days
from careledger.functions.money import AMOUNT, ticks_to_euros, ticks
from careledger.functions.values import blank_to_null, zero_to_null
from careledger.models.visits import filter_prescribed_visits

# Maps each foreign key column to the column it references.
FOREIGN_KEYS = {
    "termin.rez_nr": "rezept.nr",
    "rechnung.rez_nr": "rezept.nr",
    "rechnzeile.rez_nr": "rezept.nr",
    "rezept.rec_nummer": "rechnung.nummer",
    "rechnzeile.rec_nummer": "rechnung.nummer",
    "termin.mit_kurzname": "mitarbeiter.kurzname",
    "rezept.mit_kurzname": "mitarbeiter.kurzname",
}


def orphan_report(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, str] = FOREIGN_KEYS
) -> DataFrame:
    """Count the unset, matched and orphaned rows and the distinct orphaned values for each foreign key."""

    def select_key_values(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        is_string = isinstance(tables[table].schema[column].dataType, StringType)
        return tables[table].select(
            (blank_to_null if is_string else zero_to_null)(column).alias("value")
        )

    parent_values = {
        name: select_key_values(name).distinct().withColumn("found", lit(True))
        for name in set(foreign_keys.values())
    }
    reports = [
        select_key_values(foreign_key)
        .groupBy("value")
        .count()
        .join(parent_values[parent_key], "value", "left")
        .selectExpr(
            f"'{foreign_key}' AS link",
            "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS unset_rows",
            "coalesce(sum(count) FILTER (WHERE found), 0) AS matched_rows",
            "coalesce(sum(count) FILTER (WHERE value IS NOT NULL AND found IS NULL), 0) AS orphan_rows",
            "count_if(value IS NOT NULL AND found IS NULL) AS orphan_values",
        )
        for foreign_key, parent_key in foreign_keys.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def duplicate_appointments(appointments: DataFrame) -> DataFrame:
    """Find duplicate visits by prescription, day, employee and gross value, and compute their excess value."""
    gross_ticks = when(col("brutto").isNotNull(), ticks("brutto")).alias("value")
    return (
        filter_prescribed_visits(appointments)
        .groupBy(
            "receipt_id",
            "day",
            blank_to_null("mit_kurzname").alias("employee_short"),
            gross_ticks,
        )
        .agg(count("*").alias("entries"), F.min("nr").alias("first_appointment_id"))
        .filter(col("entries") > 1)
        .select(
            "receipt_id",
            to_date("day").alias("appointment_date"),
            "employee_short",
            ticks_to_euros("value").cast(AMOUNT).alias("gross_value"),
            "entries",
            "first_appointment_id",
            ticks_to_euros(col("value") * (col("entries") - 1)).alias("excess_value"),
        )
    )


def dunning_repair_audit(invoices: DataFrame) -> DataFrame:
    """Count invoices by their pattern of populated reminder slots, such as '011', before and after staging.

    `doubled` counts the invoices whose first and third reminder dates are equal after the repair.
    """

    def build_slot_pattern(days: list[Column]) -> Column:
        return concat(*[when(day.isNull(), "0").otherwise("1") for day in days])

    repaired_days = repaired_reminder_days()
    patterns = invoices.select(
        build_slot_pattern(reminder_days()).alias("raw_pattern"),
        build_slot_pattern(repaired_days).alias("repaired_pattern"),
        (repaired_days[0] == repaired_days[2]).alias("doubled"),
    )
    return patterns.groupBy("raw_pattern", "repaired_pattern").agg(
        count("*").alias("invoices"), count_if("doubled").alias("doubled")
    )
