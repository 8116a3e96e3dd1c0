"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

    spark-submit corpus_pipeline.py <directory with documents and labels> <new output directory>

Each stage consumes the full output of the previous one. All stages except the last preserve their input
columns, regardless of column names, and every stage supports empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from careledger.checkpoints import materialize
from careledger.llm import queries
from careledger.llm.exact_dedup import drop_exact_duplicates
from careledger.llm.near_dedup import drop_near_duplicates
from careledger.llm.packing import pack_documents
from careledger.llm.pii import redact_documents
from careledger.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in `sf_dir`. Null text is scored as ''."""
    return queries.quality_classifier(spark, sf_dir).keep_good(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id (nulls last). Null text is treated as ''."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped, and rows with null text or no PII are unchanged."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into training sequence chunks with their token ids. Null text yields only a separator."""
    chunks = pack_documents(docs, queries.tokenizer_file(queries.PACKING_TOKENIZER))
    return chunks.selectExpr("*", "crc32(token_ids) AS ids_crc32")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising to Parquet in the shared directory between stages."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
