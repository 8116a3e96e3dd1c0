"""Key lookups that avoid a full scan of a large table."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import IntegralType, StructType

from careledger.operators.skew import is_broadcastable, salted_join

MAX_RANGES = 32

# Keys that share this many leading bits go into the same bucket, which gives at most 15,000 buckets.
_LEADING_BITS = 8


def filter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs in `lookup_df`, which is read more than once."""
    candidates = (
        df
        if is_broadcastable(df)
        else df.filter(build_key_range_predicate(lookup_df, key))
    )
    return salted_join(
        candidates, lookup_df.select(key).distinct(), key, "left_semi", bounded=True
    )


def prefilter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose `key` occurs in `lookup_df`, without shuffling `df`."""
    keys_df = lookup_df.select(key)
    return (
        df.join(keys_df, key, "left_semi")
        if is_broadcastable(keys_df)
        else df.filter(build_key_range_predicate(keys_df, key))
    )


def build_key_range_predicate(lookup_df: DataFrame, key: str) -> Column:
    """Build a predicate that covers all lookup keys and enables Parquet page skipping on a table sorted by key.

    It matches a few ranges of an integer key, or of a struct's first field, and excludes the widest gaps.
    """
    key_type = lookup_df.schema[key].dataType
    if isinstance(key_type, StructType):
        key, key_type = f"{key}.{key_type[0].name}", key_type[0].dataType
    if not isinstance(key_type, IntegralType):
        return lit(True)

    dropped_bits = (
        f"greatest(int(log2(abs(double({key})) + 1)) + 1 - {_LEADING_BITS}, 0)"
    )
    buckets = lookup_df.groupBy(
        expr(dropped_bits), expr(f"shiftright({key}, {dropped_bits})")
    )
    bucket_bounds = [row[2:] for row in buckets.agg(F.min(key), F.max(key)).collect()]
    intervals = sorted(bounds for bounds in bucket_bounds if bounds[0] is not None)
    widest_gaps = sorted(
        range(1, len(intervals)), key=lambda i: intervals[i - 1][1] - intervals[i][0]
    )[: MAX_RANGES - 1]
    split_points = sorted({0, *widest_gaps, len(intervals)})
    range_predicates = [
        col(key).between(intervals[start][0], intervals[stop - 1][1])
        for start, stop in pairwise(split_points)
    ]
    return reduce(
        or_,
        range_predicates,
        isnull(key) if len(intervals) < len(bucket_bounds) else lit(False),
    )
