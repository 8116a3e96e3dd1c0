"""Predict appointment cancellation risk."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, month, weekday

from careledger.checkpoints import materialize
from careledger.functions.days import day_number, is_plausible, to_date
from careledger.functions.values import to_boolean, zero_to_null
from careledger.learning.risk import RiskModel, with_target_encoding
from careledger.operators.skew import salted_join

MODEL = RiskModel(
    outcome="was_cancelled",
    categories=[
        "kennzeichen",
        "teletherapie",
        "art",
        "hausbesuch",
        "heilmittelbereich",
        "weekday",
        "month",
        "decade",
    ],
    numbers=["track_record"],
)

# Target encoding prior for new patients: a cancellation rate of 1 in 8, weighted as ten appointments.
USUAL_RATE, USUAL_WEIGHT = 0.125, 10

DAYS_PER_DECADE = 3652.5


def build_cancellation_examples(
    appointments: DataFrame, receipts: DataFrame, as_of: date
) -> DataFrame:
    """Build labelled examples from appointments with valid dates, using only features known before each date."""
    receipt_features = receipts.groupBy(col("nr").alias("rez_nr")).agg(
        *[
            F.min(name).alias(name)
            for name in ("art", "hausbesuch", "heilmittelbereich")
        ],
        F.min(zero_to_null("pat_adr_nr")).alias("patient_id"),
        F.min(zero_to_null("pat_geburtsdatum")).alias("born"),
    )
    labelled = appointments.filter(
        isnotnull("ausgefallen")
        & is_plausible("datum")
        & (col("datum") <= day_number(as_of))
    )
    examples = salted_join(labelled, receipt_features, "rez_nr", "left").withColumns(
        {
            "appointment_id": col("nr"),
            "day": col("datum"),
            "was_cancelled": to_boolean("ausgefallen"),
            "weekday": weekday(to_date("datum")),
            "month": month(to_date("datum")),
            "decade": floor((col("datum") - col("born")) / DAYS_PER_DECADE),
        }
    )
    examples = materialize(
        examples.select(
            "appointment_id", "day", "patient_id", MODEL.outcome, *MODEL.categories
        )
    )
    return with_target_encoding(
        examples, "patient_id", col(MODEL.outcome), USUAL_RATE, USUAL_WEIGHT
    )


def cancellation_risk(
    appointments: DataFrame,
    receipts: DataFrame,
    start: date,
    as_of: date,
    model_path: str,
) -> DataFrame:
    """Score appointments on or after `start`. If no saved model exists, train one on earlier appointments."""
    examples = materialize(build_cancellation_examples(appointments, receipts, as_of))
    in_scoring_period = col("day") >= day_number(start)
    MODEL.train_unless_stored(examples.filter(~in_scoring_period), model_path)
    scored = MODEL.score(examples.filter(in_scoring_period), model_path)
    return scored.select(
        "appointment_id",
        to_date("day").alias("appointment_date"),
        "was_cancelled",
        "risk",
    )
