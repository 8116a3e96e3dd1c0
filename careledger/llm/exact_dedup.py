"""Exact deduplication using an extendible hash index on shared storage.

The hash is used only to locate a text. Texts are compared byte for byte, and hash collisions are
resolved by chaining.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    expr,
    first,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from careledger.checkpoints import materialize, create_work_folder
from careledger.llm.columns import null_to_empty
from careledger.llm.directory import MAX_DEPTH, Directory, leading_bits
from careledger.llm.survivors import identity, select_retained_documents
from careledger.session import get_shuffle_partitions
from careledger.storage.tables import StoredTable

BUCKET_BYTES = 1 << 21

# Storage overhead per entry, excluding its text.
_ENTRY_BYTES = 128


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space, and replace null with an empty string."""
    # Single spaces need no replacement, and skipping them saves most of the run time.
    return regexp_replace(null_to_empty(text), r"\s(?:\s+|(?<! ))", " ")


def exact_duplicate_groups(docs_df: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row; see `TextIndex.add`."""
    return _create_temp_index(docs_df.sparkSession).add(docs_df).drop("identity")


def drop_exact_duplicates(
    docs_df: DataFrame, index: "TextIndex | None" = None
) -> DataFrame:
    """Keep exactly one row per text, choosing the smallest id, and drop texts already in `index`."""
    return select_retained_documents(
        docs_df, (index or _create_temp_index(docs_df.sparkSession)).add(docs_df)
    )


def _create_temp_index(spark: SparkSession) -> "TextIndex":
    return TextIndex(spark, create_work_folder(spark, "text-index"))


class TextIndex:
    """An incremental index of the texts in a corpus, stored under `path`.

    Each task handles a range of whole buckets and writes one file, sorted by hash. A bucket is a hash
    range, so splitting it moves no stored entries. A batch's files and the directory are committed
    atomically, so a failed batch leaves the index unchanged. Always open an index with the same `hasher`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = BUCKET_BYTES,
        hasher: Callable[[Column], Column] = xxhash64,
    ):
        self._table = StoredTable(spark, path)
        self._bucket_bytes = bucket_bytes
        self._hasher = hasher

    def directory(self) -> Directory:
        """Load the directory as of the last committed batch."""
        directory_hex = self._table.version().note.get("directory")
        return Directory(bytes.fromhex(directory_hex)) if directory_hex else Directory()

    def add(self, docs_df: DataFrame) -> DataFrame:
        """Add a batch to the index and return the deduplication result for each of its rows.

        Texts are compared after `normalise_whitespace`, and `text_sha256` is the digest of the normalised
        text. `keep_id` is the smallest id (nulls last) in the first batch containing the text, and
        `group_size` is the text's row count across all batches so far. Exactly one row per text is ever
        marked `kept`, even if rows are identical. `doc_id` and `identity` identify the row, and other
        columns are ignored.
        """
        batch_id = self._table.version().number + 1
        hashed_df = docs_df.select(
            identity(), normalise_whitespace("text").alias("text")
        ).withColumn("key", self._hasher(col("text")))
        key_stats_df = self._key_sizes(hashed_df)
        totals = key_stats_df.selectExpr(
            "sum(size)", "sum(copies)", "sum(size * copies)"
        ).first()
        index_bytes, batch_rows, batch_bytes = (total or 1 for total in totals)

        directory = self._grown_directory(key_stats_df, index_bytes)
        num_partitions = min(
            1 << directory.depth, get_shuffle_partitions(docs_df.sparkSession)
        )
        batch_fraction = (
            f"greatest(copies / {batch_rows}, size * copies / {batch_bytes})"
        )
        key_stats_df = key_stats_df.withColumn(
            "helpers",
            expr(
                f"least(ceil(2 * {num_partitions} * {batch_fraction}), {num_partitions})"
            ),
        )
        entries_df = _assign_chain_positions(
            _partition_by_bucket(hashed_df, key_stats_df, directory, num_partitions)
        ).withColumn("batch", lit(batch_id))
        self._table.append(entries_df, {"directory": directory.bucket_depths.hex()})

        split_keys_df = materialize(
            key_stats_df.filter("helpers > 1 OR known AND copies > 0").select("key")
        )
        return _resolve_duplicates(self._table.read(), split_keys_df, batch_id)

    def _key_sizes(self, hashed_df: DataFrame) -> DataFrame:
        """Compute statistics for each hash in the batch or the index.

        `size` is its largest entry size, `copies` its row count in the batch, and `known` whether it is indexed.
        """
        sizes_df = hashed_df.select("key", _entry_size(), lit(False).alias("known"))
        if self._table.exists():
            sizes_df = sizes_df.union(
                self._table.read().filter("head").selectExpr("key", "size", "true")
            )
        agg_exprs = (
            "max(size) AS size",
            "count_if(NOT known) AS copies",
            "bool_or(known) AS known",
        )
        return materialize(sizes_df.groupBy("key").agg(*map(expr, agg_exprs)))

    def _grown_directory(self, key_stats_df: DataFrame, index_bytes: int) -> Directory:
        """Split overfull buckets, using the sizes of key ranges a few times narrower than an average bucket."""
        directory = self.directory()
        depth = min(
            MAX_DEPTH,
            max(directory.depth, (index_bytes // self._bucket_bytes).bit_length() + 2),
        )
        range_sizes = dict(
            key_stats_df.groupBy(leading_bits(col("key"), depth)).sum("size").collect()
        )
        return directory.split_overfull(
            [range_sizes.get(i, 0) for i in range(1 << depth)], self._bucket_bytes
        )


def _entry_size() -> Column:
    return (octet_length("text").cast("bigint") + _ENTRY_BYTES).alias("size")


def _partition_by_bucket(
    df: DataFrame, key_stats_df: DataFrame, directory: Directory, num_partitions: int
) -> DataFrame:
    """Repartition rows by bucket, salting hot keys across consecutive partitions."""
    # A hot key has over half of an average partition's rows or bytes, so there are at most four per partition.
    hot_keys_df = broadcast(key_stats_df.filter("helpers > 1").select("key", "helpers"))
    base_partition = shiftright(
        col("bucket").cast("bigint") * num_partitions, directory.depth
    )
    salt = pmod(xxhash64("identity", "source"), coalesce("helpers", lit(1)))
    bucketed_df = df.withColumns(
        {"bucket": directory.bucket(col("key")), "source": spark_partition_id()}
    )
    salted_df = bucketed_df.join(hot_keys_df, "key", "left").withColumn(
        "owner", ((base_partition + salt) % num_partitions).cast("int")
    )
    return salted_df.drop("source", "helpers").repartitionById(num_partitions, "owner")


def _assign_chain_positions(df: DataFrame) -> DataFrame:
    """Assign each distinct text a position in its hash's collision `chain`. Only its `head` row stores the text."""
    text_window = Window.partitionBy("key", "owner", "text").orderBy("identity")
    unbounded_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    grouped_df = df.withColumns(
        {
            "head": row_number().over(text_window) == 1,
            "first": first("identity").over(unbounded_window),
            "copies": count("*").over(unbounded_window),
        }
    )
    ranked_df = grouped_df.withColumn(
        "chain", dense_rank().over(Window.partitionBy("key", "owner").orderBy("text"))
    )
    return ranked_df.withColumns(
        {
            "size": _entry_size(),
            "text_sha256": sha2("text", 256),
            "text": when(col("head"), col("text")),
        }
    )


def _resolve_duplicates(
    entries_df: DataFrame, split_keys_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return a batch's deduplication results, comparing `head` rows for keys that span partitions or batches."""
    join_keys = ["key", "owner", "chain"]
    text_window = Window.partitionBy("key", "text")
    heads_df = entries_df.filter("head").join(split_keys_df, "key", "left_semi")
    merged_df = heads_df.select(
        *join_keys,
        "batch",
        F.min(struct("batch", "first", "owner")).over(text_window).alias("winner"),
        F.sum("copies").over(text_window).alias("total"),
    )
    in_batch = col("batch") == batch_id
    batch_df = entries_df.filter(in_batch).join(
        merged_df.filter(in_batch).drop("batch"), join_keys, "left"
    )
    return batch_df.selectExpr(
        "identity.doc_id",
        "coalesce(winner.first, first).doc_id AS keep_id",
        "coalesce(total, copies) AS group_size",
        "head AND (winner IS NULL OR winner.batch = batch AND winner.owner = owner) AS kept",
        "text_sha256",
        "identity",
    )
