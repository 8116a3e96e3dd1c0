"""The directory of an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, substring

# Caps the directory at 1 MiB (about a million buckets). At this depth, buckets grow instead of splitting.
MAX_DEPTH = 20


def leading_bits(key: Column, num_bits: int) -> Column:
    """Return the top `num_bits` bits of a 64-bit key as a non-negative integer."""
    return shiftrightunsigned(shiftrightunsigned(key, 1), 63 - num_bits)


@dataclass(frozen=True)
class Directory:
    """A directory with one slot per `depth`-bit key prefix, each storing its bucket's local depth.

    A bucket of local depth d holds the keys that share a d-bit prefix, so it may span several slots.
    """

    bucket_depths: bytes = b"\0"

    @property
    def depth(self) -> int:
        """The global depth: the number of key bits used to select a slot."""
        return len(self.bucket_depths).bit_length() - 1

    def bucket(self, key: Column) -> Column:
        """Return the key's bucket id, which is the index of the bucket's first slot."""
        slot = leading_bits(key, self.depth).cast("int")
        local_depth = F.ascii(
            substring(lit(self.bucket_depths), slot + 1, lit(1)).cast("string")
        )
        return slot - slot % F.pow(lit(2), self.depth - local_depth).cast("int")

    def split_overfull(self, range_sizes: Sequence[int], capacity: int) -> Self:
        """Split buckets until each fits `capacity`, doubling the directory to split a single-slot bucket.

        `range_sizes` holds the data size of each of 2^n equal key ranges. Splitting stops at a single range.
        """
        prefix_sums = [0, *accumulate(range_sizes)]

        def is_overfull(slot: int, local_depth: int, num_slots: int) -> bool:
            width = len(range_sizes) >> local_depth
            start = slot * len(range_sizes) // num_slots // width * width
            return (
                width > 1 and prefix_sums[start + width] - prefix_sums[start] > capacity
            )

        depths = self.bucket_depths
        while True:
            new_depths = bytes(
                depth + is_overfull(slot, depth, len(depths))
                for slot, depth in enumerate(depths)
            )
            if new_depths == depths:
                return type(self)(depths)
            must_double = 1 << max(new_depths) > len(new_depths)
            depths = (
                bytes(depth for depth in new_depths for _ in range(2))
                if must_double
                else new_depths
            )
