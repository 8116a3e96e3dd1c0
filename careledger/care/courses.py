"""Treatment course analytics per prescription: progress, interruptions, timing and overlaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    count,
    equal_null,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    sequence,
    size,
    struct,
    when,
)

from careledger.checkpoints import materialize
from careledger.functions.days import day_bucket, is_plausible, to_date, year_of
from careledger.functions.money import ticks_to_euros, ticks
from careledger.functions.values import payer
from careledger.models.visits import (
    filter_prescribed_visits,
    map_receipts_to_patients,
    visits,
)
from careledger.operators.ordered import ScanSpec, scan_in_order
from careledger.operators.skew import salted_join
from careledger.operators.summaries import histogram_quantiles

MAX_INTERRUPTION_DAYS = 14
OVERLAP_BIN_DAYS = 32


def treatment_interruptions(
    appointments: DataFrame, max_gap_days: int = MAX_INTERRUPTION_DAYS
) -> DataFrame:
    """Find gaps longer than `max_gap_days` between a prescription's consecutive visits.

    A gap is `excused` if any visit on the day treatment resumes has a reason code.
    """
    excused_day = when(col("azhunterbrechung") != "", col("day"))
    visit_buckets = (
        filter_prescribed_visits(appointments)
        .groupBy("receipt_id", day_bucket("day", max_gap_days + 1))
        .agg(
            F.min("day").alias("first"),
            F.max("day").alias("last"),
            F.min(excused_day).alias("first_excused"),
        )
    )
    prev_visit_day = lag("last").over(Window.partitionBy("receipt_id").orderBy("first"))
    gaps = visit_buckets.select(
        "receipt_id",
        to_date(prev_visit_day).alias("visit_date"),
        to_date("first").alias("next_visit_date"),
        (col("first") - prev_visit_day).alias("gap_days"),
        equal_null("first", "first_excused").alias("excused"),
    )
    return gaps.filter(col("gap_days") > max_gap_days)


def receipt_progress(appointments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Number each prescription's visits, compute their running value and flag those beyond the prescribed count.

    Each prescription is unioned in as a header row with a null day, which sorts before its visits. The scan
    that numbers the visits also propagates the prescribed count, so they need one shuffle and no join.
    """
    headers = receipts.groupBy(col("nr").alias("receipt_id")).agg(
        expr("coalesce(max(soll), 0) AS soll")
    )
    visits_df = visits(appointments).select("receipt_id", "day", "nr", "brutto")
    unioned = visits_df.unionByName(headers, allowMissingColumns=True).filter(
        isnotnull("receipt_id")
    )
    sum_exprs = {
        "visit_number": isnotnull("day").cast("int"),
        "value": ticks("brutto"),
        "prescribed": col("soll"),
    }
    numbered = scan_in_order(
        unioned,
        ["receipt_id"],
        ScanSpec(["day", "nr", "brutto"], sum_exprs),
        key_rows=visits_df,
    )
    return numbered.filter(isnotnull("day") & isnotnull("prescribed")).select(
        "receipt_id",
        "visit_number",
        col("nr").alias("appointment_id"),
        to_date("day").alias("appointment_date"),
        ticks_to_euros("value").alias("running_value"),
        expr("prescribed > 0 AND visit_number > prescribed AS beyond_prescribed"),
    )


def visit_lag_quantiles(receipts: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return the p50, p90 and p99 days from prescription issue to each visit, per year and payer.

    Lags are whole days, so their histogram is as compact as a quantile sketch and gives exact results.
    """
    group_cols = ["receipt_year", "payer"]
    issued_receipts = (
        receipts.filter(is_plausible("datum"))
        .groupBy(col("nr").alias("receipt_id"), "datum", payer("art").alias("payer"))
        .agg(count("*").alias("copies"), year_of("datum").alias("receipt_year"))
    )
    joined = salted_join(
        visits(appointments).select("receipt_id", "day"), issued_receipts, "receipt_id"
    )
    lags = joined.groupBy(*group_cols, (col("day") - col("datum")).alias("lag")).agg(
        F.sum("copies").alias("count")
    )
    percentiles = {"p50_days": 50, "p90_days": 90, "p99_days": 99}
    return histogram_quantiles(
        lags, group_cols, "lag", "count", percentiles, F.sum("count").alias("visits")
    )


def overlapping_receipts(appointments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find pairs of prescriptions for the same patient whose treatment periods overlap by at least one day.

    Two periods overlap if one starts within the other. A binned range join compares each period only
    with those starting in a bin it spans, rather than with all of the patient's prescriptions.
    """
    # The collect_set size is bounded by the number of calendar days, regardless of the visit count.
    courses = materialize(
        visits(appointments)
        .groupBy("receipt_id")
        .agg(
            collect_set("day").alias("days"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
        .join(map_receipts_to_patients(receipts), "receipt_id")
        .select(
            "patient_id", struct("first", "receipt_id", "last", "days").alias("course")
        )
    )
    start_bin, end_bin = (
        day_bucket(f"course.{bound}", OVERLAP_BIN_DAYS) for bound in ("first", "last")
    )
    course_bins = courses.select(
        "patient_id", explode(sequence(start_bin, end_bin)).alias("slot"), "course"
    )
    course_starts = courses.select(
        "patient_id", start_bin.alias("slot"), col("course").alias("later")
    )
    return (
        salted_join(
            course_bins, course_starts, ["patient_id", "slot"], right_repeats=True
        )
        .filter(
            "(course.first, course.receipt_id) < (later.first, later.receipt_id) AND later.first <= course.last"
        )
        .select(
            least("course.receipt_id", "later.receipt_id").alias("receipt_id"),
            greatest("course.receipt_id", "later.receipt_id").alias("other_receipt_id"),
            "patient_id",
            to_date("later.first").alias("overlap_start"),
            to_date(least("course.last", "later.last")).alias("overlap_end"),
            size(array_intersect("course.days", "later.days"))
            .cast("bigint")
            .alias("shared_visit_days"),
        )
    )
