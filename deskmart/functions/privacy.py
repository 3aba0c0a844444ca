"""Masking and pseudonymization of identity document numbers."""

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    right,
    sha2,
    unhex,
    when,
)

_MASK = "****"
_SHA256_BLOCK_BYTES = 64
_KEY_ITERATIONS = 600_000


def masked_tail(document: Column, shown: int = 4) -> Column:
    """Mask all but the last ``shown`` characters. Return only the mask if they would reveal the whole value."""
    suffix = when(length(document) > shown, right(document, lit(shown)))
    return concat_ws("", lit(_MASK), suffix)


def derive_key(secret: str) -> bytes:
    """Derive the HMAC key from a secret. PBKDF2 is one-way and slow, so the secret is never exposed to executors."""
    if not secret:
        raise ValueError("A pseudonym needs a non-empty secret")
    return hashlib.pbkdf2_hmac(
        "sha256", secret.encode(), b"deskmart pseudonyms", _KEY_ITERATIONS
    )


def pseudonymize(spark: SparkSession, document: Column, secret: str) -> Column:
    """Compute the hex-encoded HMAC-SHA-256 (RFC 2104) of a document number, using the key from ``derive_key``.

    Identity numbers are few enough to enumerate, so an unkeyed hash could be brute-forced. The key is passed
    through a single-row scalar subquery, because a literal would appear in query plans and event logs.
    """
    key = derive_key(secret).ljust(_SHA256_BLOCK_BYTES, b"\0")

    def hash_with_key(pad: int, message: Column) -> Column:
        key_rdd = spark.sparkContext.parallelize(
            [(bytes(byte ^ pad for byte in key),)], 1
        )
        return sha2(
            concat(spark.createDataFrame(key_rdd, "key binary").scalar(), message), 256
        )

    return hash_with_key(0x5C, unhex(hash_with_key(0x36, document.cast("binary"))))
