"""Segment patients by their appointment history."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    ln,
    stddev_pop,
)

from careledger.checkpoints import materialize
from careledger.functions.days import FIRST_PLAUSIBLE_DAY, day_number
from careledger.functions.values import to_boolean
from careledger.models.visits import map_receipts_to_patients


def patient_segments(
    appointments: DataFrame, receipts: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Return each patient's appointment count, cancellation rate and recency, with the resulting k-means segment.

    Features are standardised so that they have equal weight. Segment ids are arbitrary.
    """
    patients = materialize(_build_patient_features(appointments, receipts, as_of))
    features = [ln("appointments"), col("cancelled_share"), col("days_since_last")]
    means, stddevs = patients.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(features, means, stddevs, strict=True)
        if stddev
    ]
    if not scaled:
        return patients.withColumn("segment", lit(0))

    feature_vector = array_to_vector(array(*scaled))
    # Deduplicate identical features into weighted rows, so iteration cost grows much more slowly than the table.
    weighted = (
        patients.groupBy(patients.columns[1:])
        .count()
        .withColumn("features", feature_vector)
    )
    model = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=50,
        tol=0.01,
        seed=1,
    ).fit(weighted)
    return model.transform(patients.withColumn("features", feature_vector)).drop(
        "features"
    )


def _build_patient_features(
    appointments: DataFrame, receipts: DataFrame, as_of: date
) -> DataFrame:
    as_of_day = day_number(as_of)
    cancelled_count = count_if(to_boolean("ausgefallen"))
    return (
        appointments.filter(
            isnotnull("ausgefallen")
            & col("datum").between(FIRST_PLAUSIBLE_DAY, as_of_day)
        )
        .groupBy(col("rez_nr").alias("receipt_id"))
        .agg(
            count("*").alias("booked"),
            cancelled_count.alias("missed"),
            F.max("datum").alias("last"),
        )
        .join(map_receipts_to_patients(receipts), "receipt_id")
        .groupBy("patient_id")
        .agg(
            F.sum("booked").alias("appointments"),
            (F.sum("missed") / F.sum("booked")).alias("cancelled_share"),
            (as_of_day - F.max("last")).alias("days_since_last"),
        )
    )
