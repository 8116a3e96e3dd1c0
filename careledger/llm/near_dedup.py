"""Near-duplicate detection: cluster documents into connected components of similar SimHash fingerprints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.checkpoints import materialize
from careledger.llm.hamming import BLOCK_SIZE, MAX_DISTANCE, find_spanning_edges
from careledger.llm.simhash import SHINGLE_WORDS, simhash
from careledger.llm.survivors import identity, select_retained_documents
from careledger.operators.graphs import connected_components
from careledger.operators.skew import salted_join


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits. Null texts and texts without
    words have fingerprint 0 and are matched like any other. Duplicate rows are retained. Rows with null ids
    are matched too, but `component_id` is null only if the component has no other id. Other columns are ignored.
    """
    clustered_df = _cluster_documents(docs_df, shingle_words, max_distance, block_size)
    return clustered_df.selectExpr(
        "identity.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row per group in `near_duplicate_groups`, choosing the smallest id."""
    clustered_df = _cluster_documents(docs_df, shingle_words, max_distance, block_size)
    return select_retained_documents(
        docs_df, clustered_df.selectExpr("identity", "identity = leader AS kept")
    )


def _cluster_documents(
    docs_df: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's `identity`, `fingerprint` and cluster `leader`. Only distinct fingerprints are searched."""
    fingerprints_df = materialize(
        docs_df.select(identity(), simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components_df = connected_components(
        find_spanning_edges(distinct_df, max_distance, block_size)
    )

    matched_df = materialize(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    leaders_df = matched_df.groupBy("component").agg(F.min("first").alias("leader"))
    leader_lookup_df = salted_join(matched_df, leaders_df, "component").select(
        "fingerprint", "leader"
    )
    resolved_df = distinct_df.join(leader_lookup_df, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first) AS leader"
    )
    return salted_join(fingerprints_df, resolved_df, "fingerprint")
