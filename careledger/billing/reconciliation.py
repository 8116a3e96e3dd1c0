"""Reconciliation checks across invoices, invoice lines, prescriptions and appointments.

Tables are unioned and aggregated by their shared key, so duplicate keys cannot cause join fan-out.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from careledger.functions.money import TICKS_PER_EURO, amount, ticks_to_euros, ticks
from careledger.functions.values import blank_to_null, zero_to_null
from careledger.operators.graphs import find_paths_to_roots

ONE_CENT = TICKS_PER_EURO // 100


def invoice_line_reconciliation(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each invoice number's header amount with its net line total minus one flat fee per prescription."""
    headers = invoices.select(
        col("nummer").alias("invoice_number"),
        lit(1).alias("headers"),
        ticks("betrag").alias("stated"),
    )
    claims = lines.groupBy(col("rec_nummer").alias("invoice_number"), "rez_nr").agg(
        count("*").alias("lines"),
        (F.sum(ticks("netto")) - F.max(ticks("pauschale"))).alias("itemised"),
    )
    status = (
        when(_sum_or_zero("headers") == 0, "no_header")
        .when(_sum_or_zero("lines") == 0, "no_lines")
        .when(_sum_or_zero("headers") > 1, "ambiguous")
        .when(F.abs(F.sum("stated") - F.sum("itemised")) <= ONE_CENT, "match")
        .otherwise("mismatch")
    )
    return (
        _union_by_name(headers, claims)
        .filter(col("invoice_number") != "")
        .groupBy("invoice_number")
        .agg(
            _sum_or_zero("headers").alias("header_rows"),
            _sum_or_zero("lines").alias("line_rows"),
            ticks_to_euros(F.sum("stated")).alias("header_amount"),
            ticks_to_euros(F.sum("itemised")).alias("line_amount"),
            status.alias("status"),
        )
    )


def invoice_receipt_link_audit(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Count invoices per recipient type by whether the header's prescription ID matches the invoice lines.

    The verdict is 'unset' (no ID on the header), 'only' (the only prescription billed), 'among' (one of
    several billed), 'wrong' (not billed) or 'no_lines' (no lines with a prescription ID).
    """
    billed_receipts = (
        lines.filter((col("rec_nummer") != "") & (col("rez_nr") != 0))
        .selectExpr("rec_nummer AS nummer", "rez_nr", "true AS billed")
        .distinct()
    )
    header_counts = invoices.groupBy(
        "nummer", zero_to_null("rez_nr").alias("rez_nr"), "art"
    ).count()
    match_counts = (
        header_counts.join(billed_receipts, ["nummer", "rez_nr"], "left")
        .groupBy("nummer", "art", "billed", isnull("rez_nr").alias("unset"))
        .agg(F.sum("count").alias("count"))
        .join(
            billed_receipts.groupBy("nummer").agg(count("*").alias("receipts")),
            "nummer",
            "left",
        )
    )
    verdict = (
        when(col("unset"), "unset")
        .when(isnull("receipts"), "no_lines")
        .when(isnull("billed"), "wrong")
        .when(col("receipts") == 1, "only")
        .otherwise("among")
    )
    grouped = match_counts.groupBy(
        col("art").alias("invoice_recipient_type"), verdict.alias("verdict")
    )
    return grouped.agg(F.sum("count").alias("invoices"))


def treatment_billing_reconciliation(
    receipts: DataFrame, appointments: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compare each prescription's recorded totals with its appointments and invoice lines.

    Includes every prescription referenced in any of the three inputs, even if only by a cancelled appointment.
    A positive `unbilled_value` is revenue that was earned but not billed.
    """
    recorded_values = receipts.selectExpr(
        "nr AS receipt_id", "termine", "brutto AS recorded"
    )
    delivered_value = when(col("ausgefallen") == 0, ticks("brutto"))
    appointment_values = appointments.select(
        col("rez_nr").alias("receipt_id"), delivered_value.alias("held")
    )
    billed_values = lines.select(
        col("rez_nr").alias("receipt_id"), ticks("brutto").alias("billed")
    )
    return (
        _union_by_name(recorded_values, appointment_values, billed_values)
        .filter(col("receipt_id") != 0)
        .groupBy("receipt_id")
        .agg(
            F.max("termine").alias("recorded_appointments"),
            amount(F.max("recorded")).alias("recorded_value"),
            count("held").alias("calendar_appointments"),
            ticks_to_euros(_sum_or_zero("held")).alias("calendar_value"),
            ticks_to_euros(_sum_or_zero("billed")).alias("billed_value"),
            ticks_to_euros(_sum_or_zero("held") - _sum_or_zero("billed")).alias(
                "unbilled_value"
            ),
        )
    )


def invoice_correction_chains(invoices: DataFrame) -> DataFrame:
    """Trace each invoice number to its original invoice and compute the running amount along the chain.

    A cancellation's parent is the invoice it cancels, and a reissued invoice's parent is the cancellation.
    `in_loop` flags invoice numbers whose chain never reaches a root.
    """
    parent_number = coalesce(
        F.min(blank_to_null("stornonummer")), F.min(blank_to_null("rec_nummer"))
    )
    nodes = (
        invoices.filter(col("nummer") != "")
        .groupBy(col("nummer").alias("node"))
        .agg(parent_number.alias("parent"), F.sum(ticks("betrag")).alias("weight"))
    )
    return find_paths_to_roots(nodes).select(
        col("node").alias("invoice_number"),
        col("root").alias("root_number"),
        col("depth").cast("int"),
        ticks_to_euros("total").alias("running_amount"),
        isnull("root").alias("in_loop"),
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _sum_or_zero(col_name: str) -> Column:
    return coalesce(F.sum(col_name), lit(0))
