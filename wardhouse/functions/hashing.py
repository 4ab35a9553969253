"""Keyed hashes and pseudorandom values that are deterministic across runs and retries."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName, as_column

# SHA-256 block size and HMAC padding bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(secret: str, message: ColumnOrName) -> Column:
    """Return the hex-encoded HMAC-SHA256 of `message`, or null for null input.

    The padded secret appears in the query plan, so Spark's event log must be protected like the secret itself.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )

    def digest(pad: int, content: Column) -> Column:
        return F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in key)), content), 256)

    return digest(
        _OUTER_PAD, F.unhex(digest(_INNER_PAD, as_column(message).cast("binary")))
    )


def uniform_hash(*columns: ColumnOrName) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)
