"""Detect anomalous invoice lines for review before they lead to payer deductions."""

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    ln,
    log1p,
    try_divide,
    when,
)

from careledger.billing.claims import age_band
from careledger.checkpoints import materialize
from careledger.functions.money import ticks_to_euros, ticks
from careledger.operators.skew import salted_join
from careledger.operators.summaries import histogram_quantiles
from careledger.session import run_concurrently

# Ratios at which each score reaches 1: price above or below the median, quantity above the 95th
# percentile, and expected to observed frequency of a service for the diagnosis or age band.
PRICE_FACTOR = 1.5
QUANTITY_FACTOR = 2
RARITY_FACTOR = 10

PRICE_GROUP = ["tariff", "service"]
CASE_GROUP = ["service", "diagnosis", "age_band"]
UNKNOWN_AGE = -1


def billing_anomalies(raw_lines: DataFrame) -> DataFrame:
    """Score each raw invoice line for price, quantity and service anomalies.

    `anomaly_score` is the maximum of the three scores. If it is at least 1, `review_reason` names the cause.
    `excess_value` is the amount billed above the median price. Baselines are medians and counts
    over all lines, which are robust to outliers. Missing values score 0.
    """
    lines = raw_lines.select(
        col("nr").alias("invoice_line_item_id"),
        col("rec_nummer").alias("invoice_number"),
        col("rez_nr").alias("receipt_id"),
        col("tar_name").alias("tariff"),
        col("lei_nummer").alias("service"),
        coalesce("dia_diagnose", lit("")).alias("diagnosis"),
        coalesce(age_band(), lit(UNKNOWN_AGE)).alias("age_band"),
        when(isnotnull("einzelpreis"), F.abs(ticks("einzelpreis"))).alias("price"),
        col("anzahl").alias("quantity"),
        coalesce("faktor", lit(1.0)).alias("factor"),
    )
    baselines, service_rarity = run_concurrently(
        lines.sparkSession,
        lambda: materialize(_compute_baselines(lines)),
        lambda: materialize(_compute_service_rarity(lines)),
    )
    enriched = salted_join(lines, baselines, PRICE_GROUP, "left")
    enriched = salted_join(enriched, service_rarity, CASE_GROUP, "left", key_rows=lines)

    scores = {
        "price": F.abs(log1p("price") - log1p("usual_price")) / log(PRICE_FACTOR),
        "quantity": ln(try_divide(F.abs("quantity"), "high_quantity"))
        / log(QUANTITY_FACTOR),
        "service": ln("rarity") / log(RARITY_FACTOR),
    }
    scored = enriched.withColumns(
        {f"{name}_score": greatest(score, lit(0.0)) for name, score in scores.items()}
    )
    max_score = greatest(*[f"{name}_score" for name in scores])
    reason = coalesce(
        *[when(col(f"{name}_score") == max_score, name) for name in scores]
    )
    return scored.select(
        "invoice_line_item_id",
        "invoice_number",
        "receipt_id",
        *PRICE_GROUP,
        "quantity",
        ticks_to_euros("price").alias("unit_price"),
        ticks_to_euros("usual_price").alias("usual_unit_price"),
        ticks_to_euros(
            expr("CAST(rint((price - usual_price) * quantity * factor) AS BIGINT)")
        ).alias("excess_value"),
        *[f"{name}_score" for name in scores],
        max_score.alias("anomaly_score"),
        when(max_score >= 1, reason).alias("review_reason"),
    )


def _compute_baselines(lines: DataFrame) -> DataFrame:
    """Compute the median price and p95 quantity per tariff and service, using absolute values for cancellations."""
    counts = lines.groupBy(
        *PRICE_GROUP, "price", F.abs("quantity").alias("quantity")
    ).count()

    def compute_quantile(value_col: str, output_col: str, percentile: int) -> DataFrame:
        histogram = counts.groupBy(*PRICE_GROUP, value_col).agg(
            F.sum("count").alias("count")
        )
        return histogram_quantiles(
            histogram, PRICE_GROUP, value_col, "count", {output_col: percentile}
        )

    return compute_quantile("price", "usual_price", 50).join(
        compute_quantile("quantity", "high_quantity", 95), PRICE_GROUP
    )


def _compute_service_rarity(lines: DataFrame) -> DataFrame:
    """Compute the ratio of a service's overall frequency to its frequency within a diagnosis or age band.

    The window functions run over counts per combination of catalogue entries, not over individual lines.
    """
    case_counts = lines.groupBy(*CASE_GROUP).count()

    def count_by(*partition_cols: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*partition_cols))

    overall_share = count_by("service") / case_counts.agg(F.sum("count")).scalar()

    def compute_rarity(dimension: str, sentinel: str | int) -> Column:
        return when(
            col(dimension) != sentinel,
            overall_share * count_by(dimension) / count_by("service", dimension),
        )

    max_rarity = greatest(
        compute_rarity("diagnosis", ""), compute_rarity("age_band", UNKNOWN_AGE)
    )
    return case_counts.select(*CASE_GROUP, max_rarity.alias("rarity"))
