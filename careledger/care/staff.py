"""Employee performance and workload metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    lit,
    trim,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from careledger.checkpoints import materialize
from careledger.functions.days import day_bucket, to_date
from careledger.functions.money import ticks_to_euros, ticks
from careledger.functions.values import to_boolean
from careledger.models.visits import visits
from careledger.operators.ordered import rank_descending

WORKLOAD_DAYS = 28


def employee_scorecard(appointments: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute bookings, cancellations, revenue and revenue rank for every employee in either table.

    Short names are entered manually, so they are trimmed and matched case-insensitively.
    """
    appointment_stats = appointments.groupBy(col("mit_kurzname").alias("kurzname")).agg(
        count("ausgefallen").alias("booked"),
        count_if(to_boolean("ausgefallen")).alias("cancelled"),
        F.sum(when(col("ausgefallen") == 0, ticks("brutto"))).alias("value"),
    )
    booked, cancelled, value = (
        zeroifnull(F.sum(name)) for name in ("booked", "cancelled", "value")
    )
    totals = (
        appointment_stats.unionByName(
            employees.select("kurzname", "nr"), allowMissingColumns=True
        )
        .filter(trim("kurzname") != "")
        .groupBy(upper(trim("kurzname")).alias("employee_short"))
        .agg(
            F.max("nr").alias("employee_id"),
            booked.alias("booked"),
            cancelled.alias("cancelled"),
            try_divide(cancelled, booked).alias("cancellation_rate"),
            ticks_to_euros(value).alias("gross_value"),
        )
    )
    return rank_descending(materialize(totals), "gross_value", "revenue_rank")


def rolling_workload(appointments: DataFrame) -> DataFrame:
    """Compute rolling 28-day counts of visits and distinct prescriptions per employee and day worked.

    A prescription becomes active on the first visit after a gap of at least 28 days and expires 28 days
    after the last visit before the next such gap. The distinct count is therefore a running sum of starts
    minus expirations, which avoids exploding each visit into the 28 windows that contain it.
    """
    staff_visits = (
        visits(appointments)
        .withColumnRenamed("mit_kurzname", "employee_short")
        .filter("employee_short != ''")
    )
    daily_counts = (
        staff_visits.selectExpr(
            "employee_short", "day", "1 AS visits", "0 AS starts", "0 AS ends"
        )
        .unionByName(
            _get_active_period_bounds(staff_visits).withColumn("visits", lit(0))
        )
        .groupBy("employee_short", "day")
        .agg(*[F.sum(name).alias(name) for name in ("visits", "starts", "ends")])
    )
    cumulative_window = Window.partitionBy("employee_short").orderBy("day")
    expired_window = cumulative_window.rangeBetween(
        Window.unboundedPreceding, -WORKLOAD_DAYS
    )

    def rolling_count(added_col: str, removed_col: str) -> Column:
        return F.sum(added_col).over(cumulative_window) - coalesce(
            F.sum(removed_col).over(expired_window), lit(0)
        )

    return daily_counts.select(
        "employee_short",
        to_date("day").alias("work_date"),
        "visits",
        rolling_count("visits", "visits").alias("visits_28d"),
        rolling_count("starts", "ends").alias("receipts_28d"),
    )


def _get_active_period_bounds(staff_visits: DataFrame) -> DataFrame:
    """Return the first and last day of each active period per employee and prescription (gaps and islands)."""
    receipt_window = Window.partitionBy("employee_short", "receipt_id").orderBy("first")

    def boundary_or_null(day: str, adjacent_day: Column) -> Column:
        return when(
            F.abs(col(day) - adjacent_day.over(receipt_window)) < WORKLOAD_DAYS, None
        ).otherwise(col(day))

    return (
        staff_visits.filter(col("receipt_id") != 0)
        .groupBy("employee_short", "receipt_id", day_bucket("day", WORKLOAD_DAYS))
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
        .withColumn("started", boundary_or_null("first", lag("last")))
        .withColumn("ended", boundary_or_null("last", lead("first")))
        .selectExpr(
            "employee_short",
            "stack(2, started, 1, 0, ended, 0, 1) AS (day, starts, ends)",
        )
        .filter(isnotnull("day"))
    )
