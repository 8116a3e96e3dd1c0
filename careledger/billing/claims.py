"""Invoice line analytics: insurer billing, patient case mix and frequently billed combinations."""

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    nullif,
    product,
    size,
    try_divide,
    when,
    zeroifnull,
)

from careledger.checkpoints import materialize
from careledger.functions.days import is_plausible, month_of, year_of
from careledger.functions.hashing import pseudonym
from careledger.functions.money import ticks_to_euros, ticks
from careledger.functions.values import blank_to_null, zero_to_null
from careledger.operators.skew import salted_join

MAX_AGE = 119


def insurer_net_billing(lines: DataFrame) -> DataFrame:
    """Return the amount due from each insurer per prescription month.

    A claim consists of the lines for one prescription on one invoice. Its flat fee is repeated on
    every line but deducted from the net amount only once.
    """
    claims = (
        lines.filter(col("kas_ik") != "")
        .groupBy("kas_ik", "rec_nummer", "rez_nr")
        .agg(
            month_of(F.max("rez_datum")).alias("receipt_month"),
            F.sum(ticks("brutto")).alias("gross"),
            F.sum(ticks("netto")).alias("net"),
            F.max(ticks("pauschale")).alias("fee"),
        )
    )
    return claims.groupBy(col("kas_ik").alias("ik_number"), "receipt_month").agg(
        count("*").alias("claims"),
        ticks_to_euros(F.sum("gross")).alias("total_gross"),
        ticks_to_euros(F.sum("net")).alias("total_net"),
        ticks_to_euros(F.sum("fee")).alias("flat_rate"),
        ticks_to_euros(F.sum("net") - F.sum("fee")).alias("amount_due"),
    )


def price_volume_mix(lines: DataFrame) -> DataFrame:
    """Return billed totals and year-over-year price and volume effects per service and prescription year.

    `volume_effect` is the change in quantity at the prior year's average price, and `price_effect` is the
    remaining change in euros. Both are null if no quantity was billed in the prior year.
    """
    yearly_totals = (
        lines.filter((col("lei_nummer") != "") & is_plausible("rez_datum"))
        .groupBy(
            col("lei_nummer").alias("service"),
            year_of("rez_datum").alias("receipt_year"),
        )
        .agg(
            zeroifnull(F.sum("anzahl")).alias("quantity"),
            ticks_to_euros(F.sum(ticks("brutto"))).alias("total_gross"),
        )
    )
    prev_year_window = (
        Window.partitionBy("service").orderBy("receipt_year").rangeBetween(-1, -1)
    )
    quantity = col("quantity")
    gross = col("total_gross")
    prev_quantity = F.max(quantity).over(prev_year_window)
    prev_gross = F.max(gross).over(prev_year_window)
    volume_term = (quantity - prev_quantity) * prev_gross
    price_term = gross * prev_quantity - quantity * prev_gross
    return yearly_totals.withColumns(
        {
            "volume_effect": try_divide(volume_term.cast("double"), prev_quantity),
            "price_effect": try_divide(price_term.cast("double"), prev_quantity),
        }
    )


def age_band() -> Column:
    """Return the patient's age on a raw invoice line, floored to the decade, or null if outside 0 to `MAX_AGE`."""
    age = year_of("rez_datum") - col("pat_geburtsjahr")
    return when(age.between(0, MAX_AGE), age - age % 10)


def billing_by_age_and_diagnosis(
    invoices: DataFrame, raw_lines: DataFrame
) -> DataFrame:
    """Aggregate patients, prescriptions and billed value by ten-year age band and diagnosis.

    `raw_lines` comes from the raw layer, so patients are counted by pseudonym. As in the accounting
    fact table, a line counts once per invoice header with the same number. Amounts are weighted by
    the header count to avoid join fan-out.
    """
    header_counts = invoices.groupBy(col("nummer").alias("rec_nummer")).agg(
        count("*").alias("headers")
    )
    cases = raw_lines.select(
        "rec_nummer",
        age_band().alias("age_band"),
        blank_to_null("dia_diagnose").alias("diagnosis"),
        nullif("pat_name", pseudonym(lit(""))).alias("patient"),
        zero_to_null("rez_nr").alias("receipt"),
        ticks("brutto").alias("gross"),
    )
    return (
        salted_join(cases, header_counts, "rec_nummer")
        .groupBy("age_band", "diagnosis")
        .agg(
            count_distinct("patient").alias("patients"),
            count_distinct("receipt").alias("receipts"),
            ticks_to_euros(F.sum(col("gross") * col("headers"))).alias("total_gross"),
        )
    )


def frequent_diagnoses(
    lines: DataFrame, min_share: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Return (diagnosis, service, insurer) combinations found on at least `min_share` of the complete lines.

    All three columns come from catalogues with bounded cardinality, so partial aggregation gives
    an exact `rows_estimate` at a cost comparable to a sketch.
    """
    select_exprs = [
        "dia_diagnose AS diagnosis",
        "lei_nummer AS service",
        "kas_ik AS ik_number",
    ]
    complete_lines = lines.selectExpr(*select_exprs).filter(
        "diagnosis != '' AND service != '' AND ik_number != ''"
    )
    counts = complete_lines.groupBy(complete_lines.columns).agg(
        count("*").alias("rows_estimate")
    )
    counts_with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("rows_estimate")).scalar()
    )
    return counts_with_total.filter(
        _meets_min_share("rows_estimate", col("total_rows"), min_share)
    )


def service_bundles(
    lines: DataFrame, min_support: Fraction = Fraction(5, 1000)
) -> DataFrame:
    """Find sets of two or more services billed together on at least `min_support` of all prescriptions.

    `lift` is the ratio of observed support to the support expected if the services were independent.
    """
    items = materialize(
        lines.filter("rez_nr != 0 AND lei_nummer != ''")
        .select("rez_nr", "lei_nummer")
        .distinct()
    )
    receipt_count = lit(items.select("rez_nr").distinct().count())

    # Infrequent services cannot appear in a frequent itemset. Pruning them bounds basket size by the
    # number of frequent services, even for a prescription with many mistyped codes.
    frequent_services = (
        items.groupBy("lei_nummer")
        .count()
        .filter(_meets_min_share("count", receipt_count, min_support))
    )
    frequent_items = salted_join(
        items, frequent_services.select("lei_nummer"), "lei_nummer", "left_semi"
    )
    baskets = materialize(
        frequent_items.groupBy("rez_nr")
        .agg(collect_list("lei_nummer").alias("items"))
        .select("items")
    )

    # FPGrowth rounds its floating-point threshold up, so lower it slightly and apply the exact filter afterwards.
    fp_growth = FPGrowth(minSupport=float(min_support) * (1 - 1e-9))
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(
        _meets_min_share("freq", receipt_count, min_support)
    )
    bundle_items = itemsets.filter(size("items") > 1).select(
        array_sort("items").alias("bundle"),
        "freq",
        explode("items").alias("lei_nummer"),
    )
    support = try_divide("freq", receipt_count)
    return (
        bundle_items.join(frequent_services, "lei_nummer")
        .groupBy("bundle", "freq")
        .agg(product(try_divide("count", receipt_count)).alias("by_chance"))
        .select(
            array_join("bundle", "+").alias("services"),
            size("bundle").alias("service_count"),
            col("freq").alias("receipts"),
            support.alias("support"),
            (support / col("by_chance")).alias("lift"),
        )
    )


def _meets_min_share(count_col: str, total: Column, min_share: Fraction) -> Column:
    return (
        col(count_col) * min_share.denominator
        >= total.cast("bigint") * min_share.numerator
    )
