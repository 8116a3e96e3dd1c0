"""Diff two full snapshots of a table."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    bit_and,
    bit_or,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    lit,
    sort_array,
    when,
)

from careledger.checkpoints import materialize, materialize_with_counts
from careledger.functions import sql
from careledger.operators.skew import salted_join

AUDIT_COLUMNS = ("changedate", "changetime")

OLD, NEW, BOTH = 0b01, 0b10, 0b11


def compare_snapshots(
    old: DataFrame, new: DataFrame, key: str, ignore: Collection[str] = AUDIT_COLUMNS
) -> DataFrame:
    """Return the keys that were 'added', 'removed' or 'edited', with `changed_columns` for edited keys.

    A column has changed if its set of values for the key differs between snapshots, counting null as a
    value. Duplicate rows therefore have no effect. Rows with a null key are ignored.

    Values are compared by their 64-bit hashes, so no personal data is shuffled or stored in plaintext.
    Most records are unchanged and need only a row hash. Column hashes are computed only for the rest.
    """
    compare_cols = sorted(set(old.columns) - {key, *ignore})
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    hash_inputs = [
        f"{col_name}, {col_name} IS NULL"
        for col_name in map(sql.identifier, compare_cols)
    ]
    rows = old.withColumn("_side", lit(OLD)).unionByName(
        new.withColumn("_side", lit(NEW))
    )
    rows = rows.filter(isnotnull(key))

    diff_keys = materialize(
        rows.groupBy(key, expr(f"xxhash64({', '.join(hash_inputs)}) AS _hash"))
        .agg(bit_or("_side").alias("_side"))
        .groupBy(key)
        .agg(
            bit_or("_side").alias("_in_any"),
            bit_and("_side").alias("_in_all"),
            count("*").alias("_variants"),
        )
        .filter(col("_in_all") != BOTH)
    )
    added_or_removed = diff_keys.filter(col("_in_any") != BOTH).select(
        key,
        when(col("_in_any") == NEW, "added").otherwise("removed").alias("change_kind"),
    )

    hashes_expr = f"array({', '.join(f'xxhash64({hash_input})' for hash_input in hash_inputs)}) AS _hashes"
    candidates = salted_join(
        rows,
        diff_keys.filter(col("_in_any") == BOTH).select(key, "_variants"),
        key,
        key_rows=old,
    )
    variants, counts = materialize_with_counts(
        candidates.selectExpr(key, "_side", "_variants", hashes_expr).distinct(),
        ambiguous="_variants > 2",
    )
    column_changes = _diff_row_pairs(variants.filter("_variants = 2"), key)
    if counts["ambiguous"]:
        column_changes = column_changes.union(
            _diff_value_sets(variants.filter("_variants > 2"), key)
        )

    col_name = expr(f"array({', '.join(map(sql.literal, compare_cols))})[_column]")
    edited = column_changes.groupBy(key).agg(
        lit("edited").alias("change_kind"),
        array_join(sort_array(collect_set(col_name)), ",").alias("changed_columns"),
    )
    return edited.unionByName(added_or_removed, allowMissingColumns=True)


def _diff_row_pairs(variants: DataFrame, key: str) -> DataFrame:
    """Return the key and index of each changed column, for keys with one distinct row in each snapshot."""
    before, after = (
        variants.filter(col("_side") == side).select(key, "_hashes")
        for side in (OLD, NEW)
    )
    joined = before.join(after.withColumnRenamed("_hashes", "_after"), key)
    column_hashes = joined.selectExpr(
        key, "_after", "posexplode(_hashes) AS (_column, _hash)"
    )
    return column_hashes.filter("_hash != _after[_column]").select(key, "_column")


def _diff_value_sets(variants: DataFrame, key: str) -> DataFrame:
    """Return the changed column indexes for keys with any number of distinct rows. Shuffles every column hash."""
    return (
        variants.selectExpr(key, "_side", "posexplode(_hashes) AS (_column, _hash)")
        .groupBy(key, "_column", "_hash")
        .agg(bit_or("_side").alias("_side"))
        .filter(col("_side") != BOTH)
        .select(key, "_column")
    )
