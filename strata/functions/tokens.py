"""Keyed tokens: HMAC-SHA256 (RFC 2104) as lowercase hex, built from Spark's sha2.

The key is folded into the two padded key blocks on the driver, so the token
expression is two ``sha2`` calls over binary concatenations and runs inside
generated code with no Python in the data path.  The padded blocks therefore
appear as literals in query plans and event logs; treat plans of tokenizing
jobs as secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_SIZE = 64  # SHA-256 block size in bytes
INNER_PAD = 0x36
OUTER_PAD = 0x5C


def _key_blocks(key: str) -> tuple[str, str]:
    raw = key.encode("utf-8")
    if len(raw) > BLOCK_SIZE:
        raw = hashlib.sha256(raw).digest()
    raw = raw.ljust(BLOCK_SIZE, b"\x00")
    inner = bytes(b ^ INNER_PAD for b in raw).hex()
    outer = bytes(b ^ OUTER_PAD for b in raw).hex()
    return inner, outer


def token_of(value: Column, key: str) -> Column:
    """Lowercase hex HMAC-SHA256 of the value's UTF-8 bytes under ``key``; NULL stays NULL."""
    if not key:
        raise ValueError("a tokenization key is required")
    inner, outer = _key_blocks(key)
    inner_digest = F.unhex(F.sha2(F.concat(F.unhex(F.lit(inner)), F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(F.unhex(F.lit(outer)), inner_digest), 256)
