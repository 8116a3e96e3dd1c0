"""Hash-based pseudonymisation of personal data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, encode, lit, sha2, substring, unhex

from careledger.functions.values import ColumnOrName, column

PSEUDONYM_LENGTH = 32


def pseudonym(
    value: ColumnOrName, salt: str = "", charset: str = "UTF-8", num_bits: int = 512
) -> Column:
    """Return the first 32 upper-case hex digits of the SHA-2 hash of `salt` followed by the value as a string.

    Nulls are preserved and empty strings are hashed. The input is not trimmed, case-folded or normalised, so
    pseudonyms match those of any system that hashes the same bytes. Without a secret salt, low-cardinality
    values such as birth dates can be recovered by brute force, so the result is not anonymous.
    """
    text = column(value).cast("string")
    salted = concat(lit(salt), text) if salt else text
    encoded = salted if charset.upper() == "UTF-8" else encode(salted, charset)
    # `hex` returns upper case, avoiding `upper`, which takes seconds to load its Unicode tables.
    digest = unhex(substring(sha2(encoded, num_bits), 1, PSEUDONYM_LENGTH))
    return F.hex(digest)
