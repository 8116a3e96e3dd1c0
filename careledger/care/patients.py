"""Patient-level analytics across prescriptions: episodes, retention and distinct counts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    lit,
    months_between,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from careledger.functions.days import (
    day_bucket,
    day_number,
    month_of,
    reporting_periods,
    to_date,
)
from careledger.functions.money import ticks_to_euros, ticks
from careledger.functions.values import payer
from careledger.models.visits import map_receipts_to_patients, visits
from careledger.operators.skew import salted_join

EPISODE_GAP_DAYS = 84

# A sketch with 2^14 entries is exact up to that many patients and has a standard error of 0.8% above that.
SKETCH_BITS = 14


def patient_episodes(
    appointments: DataFrame, receipts: DataFrame, max_gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Sessionize each patient's visits into episodes separated by gaps longer than `max_gap_days`.

    Visits are first sessionized per prescription, usually producing a single session. A patient's
    sessions within `max_gap_days` of each other are then merged into an episode.
    """
    agg_exprs = [
        F.max("last").alias("last"),
        F.sum("visits").alias("visits"),
        F.sum("value").alias("value"),
    ]
    visit_buckets = (
        visits(appointments)
        .withColumns({"last": col("day"), "visits": lit(1), "value": ticks("brutto")})
        .groupBy("receipt_id", day_bucket("day", max_gap_days + 1))
        .agg(F.min("day").alias("first"), *agg_exprs)
    )
    sessions = (
        _sessionize_periods(visit_buckets, "receipt_id", max_gap_days)
        .groupBy("receipt_id", "spell")
        .agg(F.min("first").alias("first"), *agg_exprs)
        .withColumn(
            "paused_on",
            lag("last").over(Window.partitionBy("receipt_id").orderBy("spell")),
        )
        .join(map_receipts_to_patients(receipts), "receipt_id")
    )
    # Pre-aggregate to one row per patient and date pair to limit skew from patients with many prescriptions.
    patient_periods = sessions.groupBy("patient_id", "first", "paused_on").agg(
        count("*").alias("runs"), *agg_exprs
    )
    already_counted = col("paused_on") >= F.min("first").over(
        Window.partitionBy("patient_id", "spell")
    )
    return (
        _sessionize_periods(patient_periods, "patient_id", max_gap_days)
        .withColumn("receipts", when(already_counted, 0).otherwise(col("runs")))
        .groupBy("patient_id", col("spell").cast("int").alias("episode_number"))
        .agg(
            to_date(F.min("first")).alias("first_date"),
            to_date(F.max("last")).alias("last_date"),
            F.sum("visits").alias("visits"),
            F.sum("receipts").alias("receipts"),
            ticks_to_euros(F.sum("value")).alias("gross_value"),
        )
    )


def _sessionize_periods(
    periods: DataFrame, key_col: str, max_gap_days: int
) -> DataFrame:
    """Add session number `spell`, incremented when `first` is more than `max_gap_days` after every preceding `last`."""
    window = Window.partitionBy(key_col).orderBy("first")
    max_prev_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_session_flag = when(col("first") - max_prev_end <= max_gap_days, 0).otherwise(1)
    return periods.withColumn("opens", new_session_flag).withColumn(
        "spell", F.sum("opens").over(window)
    )


def patient_cohort_retention(
    appointments: DataFrame, receipts: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly patient retention up to `as_of`, with cohorts defined by the month of first visit."""
    patient_months = (
        _get_treatment_months(
            visits(appointments).filter(col("day") <= day_number(as_of))
        )
        .join(map_receipts_to_patients(receipts), "receipt_id")
        .select("patient_id", "month")
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("patient_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    counts = patient_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("patients")
    )
    cohort_size = F.max("patients").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", col("patients") / cohort_size)


def approx_distinct_patients(receipts: DataFrame, appointments: DataFrame) -> DataFrame:
    """Estimate the number of distinct patients treated per payer by month, by year and overall.

    Monthly sketches are merged for the longer periods. A merged theta sketch keeps the smallest
    patient hashes, so the estimate is unaffected by row order or duplicates.
    """
    valid_receipts = receipts.filter(col("pat_adr_nr") != 0)
    patients = valid_receipts.select(
        col("nr").alias("receipt_id"), "pat_adr_nr", payer("art").alias("payer")
    )
    monthly_sketches = (
        salted_join(
            patients.distinct(),
            _get_treatment_months(visits(appointments)),
            "receipt_id",
            key_rows=patients,
        )
        .groupBy("month", "payer")
        .agg(theta_sketch_agg("pat_adr_nr", SKETCH_BITS).alias("sketch"))
    )
    return (
        monthly_sketches.withColumn("period", explode(reporting_periods("month")))
        .groupBy("period", "payer")
        .agg(
            theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias(
                "patients_estimate"
            )
        )
    )


def _get_treatment_months(visits_df: DataFrame) -> DataFrame:
    return visits_df.select("receipt_id", month_of("day").alias("month")).distinct()
