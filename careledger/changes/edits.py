"""Reports on appointment changes since a snapshot, which a full refresh would not capture."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    unix_seconds,
)

from careledger.changes.log import is_deletion, get_latest_upserts
from careledger.functions.days import day_number, is_plausible, month_of, plausible_day
from careledger.functions.money import ticks_to_euros, ticks
from careledger.functions.values import to_boolean
from careledger.operators.skew import salted_join

SECONDS_PER_DAY = 24 * 3600


def revenue_restatements(appointments: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the snapshot's monthly revenue from non-cancelled appointments and restate it from the change log.

    Appointments are entered, rescheduled and repriced weeks later, so a month's revenue can differ from
    the figure originally reported. Moving an appointment between months is a decrease in one and an
    increase in the other. Appointments whose month and value stay the same are not counted as changed.
    """

    def get_signed_revenue(rows: DataFrame, sign: int) -> DataFrame:
        month = month_of(plausible_day("datum")).alias("appointment_month")
        return rows.filter(col("ausgefallen") == 0).select(
            "nr", month, (sign * ticks("brutto")).alias("value")
        )

    reversals = salted_join(
        get_signed_revenue(appointments, -1),
        log.select("nr").distinct(),
        "nr",
        "left_semi",
    )
    deltas = (
        reversals.unionByName(get_signed_revenue(get_latest_upserts(log, "nr"), 1))
        .groupBy("nr", "appointment_month")
        .agg(F.sum("value").alias("difference"))
        .selectExpr("appointment_month", "0L AS reported", "difference")
    )
    reported = get_signed_revenue(appointments, 1).selectExpr(
        "appointment_month", "value AS reported", "0L AS difference"
    )
    return (
        reported.unionByName(deltas)
        .groupBy("appointment_month")
        .agg(
            ticks_to_euros(F.sum("reported")).alias("reported_value"),
            count_if(col("difference") != 0).alias("changed_appointments"),
            ticks_to_euros(F.sum(greatest("difference", lit(0)))).alias("increases"),
            ticks_to_euros(F.sum(least("difference", lit(0)))).alias("decreases"),
            ticks_to_euros(F.sum("reported") + F.sum("difference")).alias(
                "restated_value"
            ),
        )
    )


def cancellation_notice(appointments: DataFrame, log: DataFrame) -> DataFrame:
    """Aggregate cancellations since the snapshot and their lost revenue by days of notice.

    Slots cancelled at short notice can rarely be rebooked. `notice_days` is measured from the UTC date
    of the first change that marks an appointment with a valid date as cancelled. It is negative if that
    change was made after the appointment date.
    """
    change_day = floor(unix_seconds("changed_at") / SECONDS_PER_DAY) + day_number(
        date(1970, 1, 1)
    )
    first_cancellations = (
        log.filter(
            isnotnull("nr")
            & ~is_deletion()
            & to_boolean("ausgefallen")
            & is_plausible("datum")
        )
        .groupBy("nr")
        .agg(
            min_by(col("datum") - change_day, "change_id")
            .cast("int")
            .alias("notice_days"),
            min_by(ticks("brutto"), "change_id").alias("value"),
        )
    )
    already_cancelled = (
        appointments.filter(to_boolean("ausgefallen")).select("nr").distinct()
    )
    return (
        first_cancellations.join(already_cancelled, "nr", "left_anti")
        .groupBy("notice_days")
        .agg(
            count("*").alias("cancellations"),
            ticks_to_euros(F.sum("value")).alias("lost_value"),
        )
    )
