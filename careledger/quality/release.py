"""Build a k-anonymous extract of billed services for external analysts."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, pmod, struct, substring

from careledger.checkpoints import materialize
from careledger.functions.money import amount
from careledger.functions.values import blank_to_null
from careledger.models.raw import extract_invoice_line_items
from careledger.operators.skew import salted_join

MIN_GROUP_SIZE = 5


class Release(NamedTuple):
    """The rows that can be shared externally and the count of suppressed rows."""

    rows: DataFrame
    withheld: int


def build_research_extract(
    invoice_lines: DataFrame, k: int = MIN_GROUP_SIZE
) -> Release:
    """Generalise named patients' invoice lines to the first level at which at least `k` patients share a profile.

    Level 1 suppresses status and insurer, level 2 also rounds the birth year down to its decade, and level 3
    also truncates the diagnosis to its category. Each level considers only lines not released at an earlier
    level. Levels are computed on one row per patient and profile, then joined back to the lines once.
    """
    patient_lines = extract_invoice_line_items(
        invoice_lines.filter(col("pat_name") != "")
    )
    profile = _build_profile_struct(
        col("pat_geburtsjahr"),
        *map(blank_to_null, ("pat_status", "kas_ik", "dia_diagnose"))
    )
    patient_lines = patient_lines.withColumn("profile", profile)

    pending_profiles = materialize(patient_lines.groupBy("profile", "pat_name").count())
    profile_mapping = None
    for level, generalized_profile in enumerate(_build_generalization_levels()):
        candidates = pending_profiles.withColumn("shown", generalized_profile)
        group_sizes = candidates.groupBy("shown").agg(
            count_distinct("pat_name").alias("patients")
        )
        candidates_with_sizes = materialize(
            salted_join(candidates, group_sizes, "shown")
        )
        level_mapping = candidates_with_sizes.filter(col("patients") >= k).select(
            "profile", "shown", lit(level).alias("coarsening_level")
        )
        profile_mapping = (
            level_mapping
            if profile_mapping is None
            else profile_mapping.union(level_mapping)
        )
        pending_profiles = candidates_with_sizes.filter(col("patients") < k).select(
            *pending_profiles.columns
        )

    extract_df = salted_join(
        patient_lines, profile_mapping.distinct(), "profile"
    ).select(
        "coarsening_level",
        "shown.*",
        blank_to_null("lei_nummer").alias("service"),
        col("anzahl").alias("quantity"),
        amount("brutto").alias("gross_value"),
    )
    return Release(extract_df, pending_profiles.agg(F.sum("count")).first()[0] or 0)


def _build_generalization_levels() -> list[Column]:
    year = col("profile.birth_year")
    diagnosis = col("profile.diagnosis")
    suppressed = lit(None).cast("string")
    decade = year - pmod(year, lit(10))
    generalizations = [
        (year, diagnosis),
        (decade, diagnosis),
        (decade, substring(diagnosis, 1, 3)),
    ]
    return [
        col("profile"),
        *(
            _build_profile_struct(birth_year, suppressed, suppressed, code)
            for birth_year, code in generalizations
        ),
    ]


def _build_profile_struct(*quasi_identifiers: Column) -> Column:
    field_names = "birth_year", "patient_status", "ik_number", "diagnosis"
    return struct(
        *(
            column.alias(name)
            for column, name in zip(quasi_identifiers, field_names, strict=True)
        )
    )
