"""Patient entity resolution across changes of address record, surname and insurance number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
    size,
    when,
)

from careledger.checkpoints import materialize
from careledger.functions.hashing import pseudonym
from careledger.functions.values import zero_to_null
from careledger.operators.graphs import connected_components
from careledger.operators.skew import salted_join


def patient_identity_clusters(raw_receipts: DataFrame) -> DataFrame:
    """Cluster prescriptions by person, using each cluster's minimum prescription ID as `person_id`.

    Prescriptions are linked by a shared address record, insurance number, or name and birth date.
    Each connected component is one person. `raw_receipts` comes from the raw layer, so only
    pseudonyms are compared.

    Each match key is represented by its minimum prescription ID (its anchor). Only prescriptions with
    multiple distinct anchors add edges, which keeps the graph much smaller than the input table.
    """
    receipts = raw_receipts.filter(col("nr").isNotNull()).withColumnRenamed(
        "nr", "receipt_id"
    )
    match_keys = materialize(
        receipts.select("receipt_id", explode(_build_match_keys()).alias("identifier"))
    )
    anchors = match_keys.groupBy("identifier").agg(F.min("receipt_id").alias("anchor"))
    anchor_links = materialize(
        salted_join(match_keys, anchors, "identifier")
        .select("receipt_id", "anchor")
        .distinct()
    )

    min_anchors = anchor_links.groupBy("receipt_id").agg(F.min("anchor").alias("node"))
    edges = salted_join(anchor_links, min_anchors, "receipt_id").filter(
        "node != anchor"
    )
    components = connected_components(
        edges.selectExpr("node AS a", "anchor AS b").distinct()
    )

    labelled = salted_join(
        min_anchors,
        components,
        "node",
        "left",
        key_rows=anchor_links.selectExpr("anchor AS node"),
    )
    cluster_members = materialize(
        labelled.selectExpr("receipt_id", "coalesce(component, node) AS component")
    )
    clusters = cluster_members.groupBy("component").agg(
        F.min("receipt_id").alias("person_id"), count("*").alias("person_receipts")
    )
    return salted_join(cluster_members, clusters, "component").drop("component")


def _build_match_keys() -> Column:
    """Build an array of valid match keys, each prefixed by type. Fall back to the prescription ID if there are none."""
    valid_keys = array_compact(
        array(
            concat(lit("a"), zero_to_null("pat_adr_nr")),
            concat(lit("i"), _nullify_placeholder("pat_versichertennummer", "")),
            concat(
                lit("n"),
                _nullify_placeholder("pat_name", ""),
                _nullify_placeholder("pat_geburtsdatum", 0),
            ),
        )
    )
    return when(size(valid_keys) > 0, valid_keys).otherwise(
        array(concat(lit("r"), "receipt_id"))
    )


def _nullify_placeholder(hashed_col: str, placeholder: str | int) -> Column:
    """Replace a hashed placeholder with null, since it looks like a valid pseudonym and would cause false matches."""
    return nullif(hashed_col, pseudonym(lit(placeholder)))
