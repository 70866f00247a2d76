"""Text keys and stable hash buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of hash buckets used to key next-click sequences: 2 ** 26.
HASH_BUCKETS = 67108864


def composite_key(*cols) -> Column:
    """Ids in plain decimal joined by ``_``; null if any part is null."""
    parts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    # concat (unlike concat_ws) is null as soon as one part is null.
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("_"))
        pieces.append(p)
    return F.concat(*pieces)


def hash_bucket(key, buckets: int = HASH_BUCKETS) -> Column:
    """Stable bucket of a text key: first 8 hex digits of its MD5, modulo ``buckets``.

    The same key gives the same bucket in every run and on every machine.
    """
    k = F.col(key) if isinstance(key, str) else key
    head = F.substring(F.md5(k), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("long"), F.lit(buckets).cast("long"))
