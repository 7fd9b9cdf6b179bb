"""Keyed pseudonyms: equal texts stay equal, and only the holder of the secret can tell which text is behind one."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 64
# 128 bits: among a trillion different ids, the chance that any two share a pseudonym is below one in 10^14.
DIGITS = 32


def pseudonym(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text under a secret, cut to 128 bits of lowercase hex; NULL stays NULL.

    The key is derived from the secret, so the secret itself never enters a query plan.  The derived key does: treat event
    logs of the job that calls this like the secret.
    """
    key = hashlib.sha256(b"pseudonym key\0" + secret.encode()).digest().ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))
    return F.substring(F.sha2(F.concat(outer, message), 256), 1, DIGITS)
