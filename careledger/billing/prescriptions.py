"""Prescription revenue analytics: referring doctors and the prescription-to-cash cycle."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from careledger.functions.days import (
    day_number,
    is_plausible,
    month_of,
    plausible_day,
    to_date,
    year_of,
)
from careledger.functions.money import ticks_to_euros, ticks
from careledger.functions.values import payer
from careledger.models.visits import visits
from careledger.operators.skew import salted_join

# Maps each prescription milestone to the output column for the average number of days to reach it.
MILESTONES = {
    "treated": "days_to_treatment",
    "invoiced": "days_to_invoice",
    "paid": "days_to_payment",
}


def prescription_to_cash(
    receipts: DataFrame, appointments: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Count treated, invoiced and paid prescriptions per issue month and payer, with average days to each milestone."""
    first_visits = (
        visits(appointments).groupBy("receipt_id").agg(F.min("day").alias("treated"))
    )
    invoice_days = (
        invoices.filter(col("nummer") != "")
        .groupBy(col("nummer").alias("rec_nummer"))
        .agg(
            F.min(plausible_day("datum")).alias("invoiced"),
            F.min(plausible_day("eingangsdatum")).alias("paid"),
        )
    )
    issued_receipts = receipts.filter(is_plausible("datum")).selectExpr(
        "nr AS receipt_id", "rec_nummer", "datum", "art"
    )
    receipt_milestones = salted_join(
        issued_receipts, invoice_days, "rec_nummer", "left"
    )
    receipt_milestones = salted_join(
        receipt_milestones, first_visits, "receipt_id", "left", key_rows=issued_receipts
    )
    return receipt_milestones.groupBy(
        month_of("datum").alias("receipt_month"), payer("art").alias("payer")
    ).agg(
        count("*").alias("receipts"),
        *[count(milestone).alias(milestone) for milestone in MILESTONES],
        *[
            avg(col(milestone) - col("datum")).alias(days_col)
            for milestone, days_col in MILESTONES.items()
        ],
    )


def incomplete_receipts_by_month(receipts: DataFrame) -> DataFrame:
    """Count prescriptions billed before completion, and their unused treatments, per month and payer."""
    unused_treatments = when(
        col("termine") < col("soll"), col("soll").cast("bigint") - col("termine")
    )
    return (
        receipts.filter(col("rec_nummer") != "")
        .groupBy(month_of("datum").alias("receipt_month"), payer("art").alias("payer"))
        .agg(
            count("*").alias("invoiced_receipts"),
            count(unused_treatments).alias("incomplete_receipts"),
            (count(unused_treatments) / count("*")).alias("incomplete_share"),
            coalesce(F.sum(unused_treatments), lit(0)).alias("lost_treatments"),
        )
    )


def late_treatment_starts(
    receipts: DataFrame, appointments: DataFrame, as_of: date
) -> DataFrame:
    """Return statutory prescriptions that miss their treatment start deadline, with the value of their visits.

    The insurer may reject these prescriptions in full. The status is 'started_late', 'booked_late'
    (first visit after `as_of`) or 'not_started' (no visits and the deadline has passed).
    """
    as_of_day = day_number(as_of)
    deadlines = (
        receipts.filter(
            (col("art") == "K") & is_plausible("ablaufdatum") & (col("nr") != 0)
        )
        .groupBy(col("nr").alias("receipt_id"))
        .agg(F.max("ablaufdatum").alias("deadline"))
    )
    courses = (
        visits(appointments)
        .groupBy("receipt_id")
        .agg(F.min("day").alias("first"), F.sum(ticks("brutto")).alias("value"))
    )
    status = when(col("first") <= as_of_day, "started_late").when(
        col("first") > as_of_day, "booked_late"
    )
    return (
        deadlines.join(courses, "receipt_id", "left")
        .select(
            "receipt_id",
            to_date("deadline").alias("start_by"),
            to_date("first").alias("first_visit_date"),
            (coalesce("first", lit(as_of_day)) - col("deadline")).alias("days_late"),
            status.otherwise("not_started").alias("status"),
            ticks_to_euros(zeroifnull("value")).alias("value_at_risk"),
        )
        .filter(col("days_late") > 0)
    )


def top_referrers(receipts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top doctors by prescription value per site and year, with their share of the total.

    Spark keeps only the first `top_n` rows per group in each task before shuffling for the ranking,
    so a site with many doctors does not create a skewed partition.
    """
    group_cols = ["site", "receipt_year"]
    doctor_totals = (
        receipts.withColumnsRenamed({"ik": "site", "arz_nummer": "doctor_number"})
        .filter(
            (col("site") != "") & (col("doctor_number") != "") & is_plausible("datum")
        )
        .groupBy("site", year_of("datum").alias("receipt_year"), "doctor_number")
        .agg(count("*").alias("receipts"), F.sum(ticks("brutto")).alias("value"))
    )
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("value"), "doctor_number")
    )
    return (
        doctor_totals.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(
            doctor_totals.groupBy(*group_cols).agg(F.sum("value").alias("site_value")),
            group_cols,
        )
        .select(
            *group_cols,
            "place",
            "doctor_number",
            "receipts",
            ticks_to_euros("value").alias("gross_value"),
            try_divide("value", "site_value").alias("value_share"),
        )
    )
