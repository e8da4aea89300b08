"""Deterministic pseudo-random values derived from a seeded hash of the row key.

Unlike ``rand``, the values are stable across repartitioning and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, conv, length, lit, md5, substring

DEFAULT_SEED = 40
HASH_HEX_DIGITS = 32
_FRACTION_DIGITS = 13


def ticket(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniformly distributed hex hash of the key columns. Different salts give independent hashes."""
    key_strings = [col(key).cast("string") for key in key_cols]
    # The length prefix distinguishes ("a|b", "c") from ("a", "b|c"), and null from any string.
    encoded_keys = [
        concat_ws(":", length(key_string), key_string) for key_string in key_strings
    ]
    return md5(concat_ws("|", lit(f"{seed}|{salt}"), *encoded_keys))


def uniform(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    hash_prefix = substring(ticket(key_cols, seed, salt), 1, _FRACTION_DIGITS)
    return conv(hash_prefix, 16, 10).cast("long") / float(16**_FRACTION_DIGITS)
