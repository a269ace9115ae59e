"""The visitor bitmap's hash: the bit a user id sets in a one-hash bitmap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BITS = 1 << 29
_MOD32 = 1 << 32


def visitor_bit(user_id: Column | str, bits: int = DEFAULT_BITS) -> Column:
    """Polynomial hash of the id's decimal text, c1*31^(n-1) + ... + cn.

    The sum is kept modulo 2^32 (as an unsigned value) and then taken modulo
    ``bits``, giving a bit position in 0 .. bits - 1. Each step stays below
    2^37, so bigint arithmetic never overflows.
    """
    col = F.col(user_id) if isinstance(user_id, str) else user_id
    chars = F.split(col.cast("string"), "")
    poly = F.aggregate(chars, F.lit(0).cast("long"),
                       lambda h, c: F.pmod(h * 31 + F.ascii(c), F.lit(_MOD32)))
    return F.pmod(poly, F.lit(bits)).cast("long")
