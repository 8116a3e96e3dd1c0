"""Apply deduplication results to documents whose ids may be duplicated or null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    count,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from careledger.checkpoints import materialize_with_counts
from careledger.llm.columns import null_to_empty
from careledger.operators.skew import salted_join


def identity() -> Column:
    """Build the composite document key, which sorts in order of precedence: by id (nulls last), then by text hash."""
    fields = (
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(null_to_empty("text")).alias("text_hash"),
    )
    return struct(*fields).alias("identity")


def select_retained_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return one row of `docs` per `identity` marked `kept` in `dedup_results`, which has one row per document.

    Only dropped or duplicated keys are joined, which avoids shuffling the texts when there are few such keys.
    """
    key_stats = dedup_results.groupBy("identity").agg(
        count("*").alias("copies"), bool_or("kept").alias("kept")
    )
    affected_keys, counts = materialize_with_counts(
        key_stats.filter("copies > 1 OR NOT kept").drop("copies"), repeated="kept"
    )
    keyed_df = docs.select(identity(), struct("*").alias("doc"))
    retained_df = salted_join(
        keyed_df,
        affected_keys.select("identity"),
        "identity",
        "left_anti",
        key_rows=dedup_results,
    )
    if counts["repeated"]:
        duplicates_df = salted_join(
            keyed_df,
            affected_keys.filter("kept"),
            "identity",
            "left_semi",
            key_rows=dedup_results,
        )
        retained_df = retained_df.unionByName(
            duplicates_df.groupBy("identity").agg(
                min_by("doc", to_json("doc")).alias("doc")
            )
        )
    return retained_df.select("doc.*")
