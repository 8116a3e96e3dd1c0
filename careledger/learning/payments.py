"""Predict late payment risk for invoices."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, log2, rint, when

from careledger.checkpoints import materialize
from careledger.functions.days import day_number, is_plausible, plausible_day, to_date
from careledger.functions.money import ticks
from careledger.functions.values import zero_to_null
from careledger.learning.risk import RiskModel, with_target_encoding

MODEL = RiskModel(
    outcome="was_late",
    categories=["art", "kas_ik", "weeks_to_pay"],
    numbers=["size", "track_record"],
)

# Target encoding prior for new recipients: a late payment rate of 1 in 3, weighted as four invoices.
USUAL_RATE, USUAL_WEIGHT = 1 / 3, 4


def build_payment_examples(invoices: DataFrame, start: date, as_of: date) -> DataFrame:
    """Build examples from uncancelled claims due before `as_of`. Target encoding uses only those due before `start`."""
    due_day = col("faelligkeitsdatum")
    claims = invoices.filter(
        (ticks("betrag") > 0)
        & ~col("zustand").eqNullSafe("S")
        & is_plausible(due_day)
        & (due_day < day_number(as_of))
    )
    examples = claims.select(
        col("id").alias("invoice_id"),
        due_day.alias("day"),
        zero_to_null("emp_nr").alias("recipient_id"),
        coalesce(zero_to_null("eingangsdatum") > due_day, lit(True)).alias("was_late"),
        "art",
        "kas_ik",
        floor((due_day - plausible_day("datum")) / 7).alias("weeks_to_pay"),
        rint(log2(col("betrag") + 1)).alias("size"),
    )
    known_outcome = when(col("day") < day_number(start), col(MODEL.outcome))
    return with_target_encoding(
        examples, "recipient_id", known_outcome, USUAL_RATE, USUAL_WEIGHT
    )


def late_payment_risk(
    invoices: DataFrame, start: date, as_of: date, model_path: str
) -> DataFrame:
    """Score invoices due on or after `start`. If no saved model exists, train one on earlier invoices."""
    examples = materialize(build_payment_examples(invoices, start, as_of))
    in_scoring_period = col("day") >= day_number(start)
    MODEL.train_unless_stored(examples.filter(~in_scoring_period), model_path)
    scored = MODEL.score(examples.filter(in_scoring_period), model_path)
    return scored.select(
        "invoice_id", to_date("day").alias("due_date"), "was_late", "risk"
    )
