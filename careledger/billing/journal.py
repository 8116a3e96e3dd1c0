"""Double-entry bookkeeping for invoices, payments and write-offs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from careledger.functions.days import plausible_day, to_date
from careledger.functions.money import TOTAL, ticks_to_euros, ticks, total


def postings(invoices: DataFrame) -> DataFrame:
    """Return one row per non-zero posting. Debits are positive, and each event's postings sum to zero.

    Every invoice row is posted, including duplicates and cancellations. Instalments are not posted.
    Placeholder dates produce a null `posting_date`.
    """

    def build_entries(
        day_col: str, condition: Column, **amounts: Column
    ) -> list[Column]:
        return [
            when(
                condition,
                struct(
                    col(day_col).alias("day"),
                    lit(account).alias("account"),
                    amount.alias("amount"),
                ),
            )
            for account, amount in amounts.items()
        ]

    due, vat, deduction, write_off = map(
        ticks, ("betrag", "mwst", "kuerzung", "abschreibung")
    )
    entries = array(
        *build_entries(
            "datum", lit(True), receivables=due, vat=-vat, revenue=vat - due
        ),
        *build_entries(
            "eingangsdatum",
            col("eingangsdatum") != 0,
            receivables=-due,
            deductions=deduction,
            bank=due - deduction,
        ),
        *build_entries(
            "abschreibungsdatum",
            col("abschreibungsdatum") != 0,
            receivables=-write_off,
            write_offs=write_off,
        ),
    )
    nonzero_postings = invoices.select(
        col("id").alias("invoice_id"), inline(entries)
    ).filter("amount != 0")
    return nonzero_postings.select(
        "invoice_id",
        to_date(plausible_day("day")).alias("posting_date"),
        "account",
        ticks_to_euros("amount").alias("amount"),
    )


def account_balances(journal: DataFrame) -> DataFrame:
    """Return posting count, debit, credit and running balance per account and month. Undated postings sort first."""
    amount = col("amount")
    monthly_totals = journal.groupBy(
        "account", trunc("posting_date", "month").alias("posting_month")
    ).agg(
        count("*").alias("postings"),
        total(greatest(amount, lit(0))).alias("debit"),
        total(greatest(-amount, lit(0))).alias("credit"),
    )
    window = Window.partitionBy("account").orderBy("posting_month")
    return monthly_totals.withColumn(
        "balance", F.sum(col("debit") - col("credit")).over(window).cast(TOTAL)
    )
