"""Accounts receivable: outstanding balances and payment behaviour of invoice recipients and patients."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lead,
    least,
    lit,
    product,
    sequence,
    struct,
    try_divide,
    when,
)

from careledger.functions.days import (
    FIRST_PLAUSIBLE_DAY,
    day_number,
    is_plausible,
    month_of,
    plausible_day,
    to_date,
    year_of,
)
from careledger.functions.dunning import reminder_days, reminder_level
from careledger.functions.money import ticks_to_euros, ticks
from careledger.functions.values import blank_to_null, payer, zero_to_null
from careledger.operators.skew import salted_join
from careledger.operators.summaries import histogram_quantiles

# Maximum days overdue (inclusive) for each ageing bucket. Anything older is 'over_90'.
AGING_BUCKETS = {"not_due": 0, "1-30": 30, "31-60": 60, "61-90": 90}


def exclude_cancellation_invoices(invoices: DataFrame) -> DataFrame:
    """Filter out invoices that cancel another invoice."""
    return invoices.filter(blank_to_null("stornonummer").isNull())


def filter_active_invoices(invoices: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the `candidates` that are neither cancellations nor cancelled by a row in `invoices`."""
    cancelled_numbers = (
        invoices.filter(col("stornonummer") != "")
        .selectExpr("stornonummer AS nummer")
        .distinct()
    )
    return salted_join(
        exclude_cancellation_invoices(candidates),
        cancelled_numbers,
        "nummer",
        "left_anti",
    )


def receivables_aging(invoices: DataFrame, as_of: date) -> DataFrame:
    """Return unpaid amounts per recipient and ageing bucket, net of instalments, deductions and write-offs."""
    balance = (
        ticks("betrag")
        - ticks("teilzahlung")
        - ticks("kuerzung")
        - ticks("abschreibung")
    )
    unpaid = (
        invoices.filter(zero_to_null("eingangsdatum").isNull())
        .withColumn("rest", balance)
        .filter("rest > 0")
    )

    bucket = when(isnull("overdue"), "no_due_date")
    for label, max_days in AGING_BUCKETS.items():
        bucket = bucket.when(col("overdue") <= max_days, label)
    return (
        filter_active_invoices(invoices, unpaid)
        .withColumn("overdue", day_number(as_of) - zero_to_null("faelligkeitsdatum"))
        .groupBy(
            col("emp_nr").alias("recipient_id"),
            bucket.otherwise("over_90").alias("bucket"),
        )
        .agg(
            count("*").alias("invoices"),
            ticks_to_euros(F.sum("rest")).alias("open_amount"),
            F.max("overdue").alias("max_days_overdue"),
        )
    )


def receivables_daily_balance(invoices: DataFrame, as_of: date) -> DataFrame:
    """Return the count and face value of unpaid invoices at the end of each day up to `as_of`.

    Each invoice is added to the balance on its issue date and subtracted on its payment date,
    so it produces at most two delta rows regardless of how long it was open.
    """
    as_of_day = day_number(as_of)
    issue_day = col("datum")
    payment_day = zero_to_null("eingangsdatum")
    issue_delta = when(payment_day <= issue_day, 0).otherwise(1)
    deltas = array(
        struct(issue_day.alias("day"), issue_delta.alias("step")),
        struct(
            when(payment_day > issue_day, payment_day).alias("day"),
            lit(-1).alias("step"),
        ),
    )
    daily_deltas = (
        filter_active_invoices(invoices, invoices.filter(is_plausible("datum")))
        .select(ticks("betrag").alias("amount"), inline(deltas))
        .filter(col("day") <= as_of_day)
        .groupBy("day")
        .agg(
            F.sum("step").alias("invoices"),
            F.sum(col("step") * col("amount")).alias("amount"),
        )
    )
    # An unpartitioned window is safe here because there is at most one row per calendar day.
    day_window = Window.orderBy("day")
    balances = daily_deltas.select(
        sequence("day", lead("day", default=as_of_day + 1).over(day_window) - 1).alias(
            "days"
        ),
        F.sum("invoices").over(day_window).alias("open_invoices"),
        ticks_to_euros(F.sum("amount").over(day_window)).alias("open_amount"),
    )
    forward_filled = balances.withColumn("day", explode("days"))
    return forward_filled.select(
        to_date("day").alias("balance_date"), "open_invoices", "open_amount"
    )


def dunning_funnel(invoices: DataFrame) -> DataFrame:
    """Count invoices that reached each reminder level, and those paid after a reminder, by month and recipient type."""
    level = col("level")
    paid_after_reminder = zero_to_null("eingangsdatum") >= least(*reminder_days())
    return (
        exclude_cancellation_invoices(invoices)
        .withColumn("level", reminder_level())
        .groupBy(
            month_of("datum").alias("invoice_month"),
            col("art").alias("invoice_recipient_type"),
        )
        .agg(
            count("*").alias("invoices"),
            count_if(level >= 1).alias("reminded_once"),
            count_if(level >= 2).alias("reminded_twice"),
            count_if(level >= 3).alias("reminded_thrice"),
            count_if(paid_after_reminder).alias("paid_after_reminder"),
        )
    )


def insurer_payment_scorecard(invoices: DataFrame) -> DataFrame:
    """Return the exact median and p90 days to payment, and the deduction rate, per insurer and year."""
    insurer_invoices = invoices.filter((col("kas_ik") != "") & is_plausible("datum"))
    delay = when(
        col("eingangsdatum") >= col("datum"), col("eingangsdatum") - col("datum")
    )
    delay_histogram = (
        filter_active_invoices(invoices, insurer_invoices)
        .groupBy(
            col("kas_ik").alias("ik_number"),
            year_of("datum").alias("invoice_year"),
            delay.alias("delay"),
        )
        .agg(
            count("*").alias("count"),
            F.sum(ticks("kuerzung")).alias("cut"),
            F.sum(ticks("betrag")).alias("due"),
        )
    )
    scorecard = histogram_quantiles(
        delay_histogram,
        ["ik_number", "invoice_year"],
        "delay",
        "count",
        {"median_days": 50, "p90_days": 90},
        F.sum("count").alias("invoices"),
        expr("sum(IF(delay IS NULL, 0, count)) AS paid_invoices"),
        try_divide(F.sum("cut"), F.sum("due")).alias("deduction_share"),
    )
    return scorecard.select(
        "ik_number",
        "invoice_year",
        "invoices",
        "paid_invoices",
        "median_days",
        "p90_days",
        "deduction_share",
    )


def payment_curve(invoices: DataFrame, as_of: date) -> DataFrame:
    """Estimate each payer's cumulative share of invoices paid by days since issue, for cash flow planning.

    Averaging only paid invoices ignores the slowest ones, while counting recent invoices as unpaid
    has the opposite bias. This uses the Kaplan-Meier estimator, with invoices still open on `as_of`
    right-censored at their age on that date. Returns one row per payer and delay with a payment.
    """
    as_of_day = day_number(as_of)
    eligible_invoices = invoices.filter(
        col("datum").between(FIRST_PLAUSIBLE_DAY, as_of_day) & (ticks("betrag") > 0)
    )
    payment_day = when(
        col("eingangsdatum").between(FIRST_PLAUSIBLE_DAY, as_of_day),
        col("eingangsdatum"),
    )
    days_open = greatest(coalesce(payment_day, lit(as_of_day)) - col("datum"), lit(0))
    delay_window = Window.partitionBy("payer").orderBy("days_since_issue")
    open_count = F.sum("invoices").over(
        Window.partitionBy("payer").orderBy(desc("days_since_issue"))
    )
    return (
        filter_active_invoices(invoices, eligible_invoices)
        .groupBy(payer("art").alias("payer"), days_open.alias("days_since_issue"))
        .agg(count("*").alias("invoices"), count(payment_day).alias("paid_invoices"))
        .select(
            "payer",
            "days_since_issue",
            open_count.alias("open_invoices"),
            "paid_invoices",
        )
        .withColumn(
            "paid_share",
            1
            - product(1 - col("paid_invoices") / col("open_invoices")).over(
                delay_window
            ),
        )
        .filter(col("paid_invoices") > 0)
    )


def copayments_outstanding(receipts: DataFrame) -> DataFrame:
    """Return each patient's outstanding co-payments and flat fees on statutory prescriptions.

    An overpayment on one prescription does not offset the balance of another.
    """
    balance = ticks("zuzahlung") + ticks("pauschale") - ticks("zuz_betrag")
    return (
        receipts.filter((col("art") == "K") & (balance > 0))
        .groupBy(col("pat_adr_nr").alias("patient_id"))
        .agg(
            count("*").alias("receipts"),
            ticks_to_euros(F.sum(balance)).alias("open_amount"),
            to_date(F.min(plausible_day("datum"))).alias("oldest_receipt_date"),
            F.max("zuz_mahnung").alias("reminders"),
        )
    )
