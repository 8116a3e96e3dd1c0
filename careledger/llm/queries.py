"""Queries that run the corpus operators on a folder containing the `documents`, `labels` and `pages` tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from careledger.llm import bpe, exact_dedup, near_dedup, packing, pii, quality, sharding
from careledger.llm.columns import null_to_empty
from careledger.llm.url_filter import UrlClassifier, label_by_host_words
from careledger.llm.urls import Rule

PACKING_TOKENIZER = "byte_bpe_50k.json"
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
SHARDS = 16

# PII types that get their own count column in the report.
COUNTED_KINDS = ("email", "ip", "card", "phone")

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Minimal DuckDB reference query for `exact_duplicates`.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
WINDOW equal AS (PARTITION BY normalised)
"""

# Minimal DuckDB reference query for the rule-based part of `url_verdicts`.
URL_RULE_VERDICTS_SQL = """
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parsed AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parsed LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = near_dedup.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    return exact_dedup.exact_duplicate_groups(read_table(spark, folder, "documents"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def shard_manifest(
    spark: SparkSession, folder: str, shards: int = SHARDS, seed: int = 0
) -> DataFrame:
    """Return each document's shard, slot, size and checksum.

    The `law` column records that shards are balanced by row count. Adding a shard reshuffles all rows,
    so `grown_shard` is always null.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", null_to_empty("text").cast("binary").alias("text")
    )
    return sharding.shuffle_into_shards(docs, shards, seed).selectExpr(
        "doc_id",
        "length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-type counts and a digest of the spans in `COUNTED_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    spans_df = read_table(spark, folder, "documents").select(
        "doc_id", pii.find_spans("text").alias("found")
    )
    return spans_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ],
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to a tree model trained on host keyword labels."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return (
        UrlClassifier.fit(label_by_host_words(pages))
        .judge(pages, URL_RULES)
        .drop("url")
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = read_table(spark, folder, "documents")
    encoded_df = bpe.encode_documents(
        docs, tokenizer_file(BPE_RANKS, tokenizer_dir), with_decoded=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_classifier(spark: SparkSession, folder: str) -> quality.QualityClassifier:
    """Train a classifier on `labels.quality`, excluding the 25% holdout set."""
    labels = (
        read_table(spark, folder, "labels")
        .filter(~_is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    return quality.QualityClassifier.fit(read_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    score = quality_classifier(spark, folder).score("text")
    scored_df = read_table(spark, folder, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
