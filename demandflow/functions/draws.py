"""Keyed random draws.

Every random choice is a pure function of a seed, a purpose and the row's key,
so results do not depend on partitioning, retries or execution order:
``u = (first 8 hex digits of md5("seed:purpose:key...") + 0.5) / 2^32``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _key_text(seed: int, purpose: str, keys) -> Column:
    parts = [F.lit(str(seed)), F.lit(purpose)]
    for k in keys:
        parts.append(k.cast("string") if isinstance(k, Column) else F.lit(str(k)))
    return F.concat_ws(":", *parts)


def keyed_hash_int(seed: int, purpose: str, *keys) -> Column:
    """Integer value (0 .. 2^32 - 1) of the first 8 hex digits of the md5 of the key text."""
    return F.conv(F.substring(F.md5(_key_text(seed, purpose, keys)), 1, 8), 16, 10).cast("bigint")


def keyed_uniform(seed: int, purpose: str, *keys) -> Column:
    """Uniform draw strictly inside (0, 1)."""
    return (keyed_hash_int(seed, purpose, *keys).cast("double") + 0.5) / TWO_POW_32


def keyed_normal(seed: int, purpose: str, *keys) -> Column:
    """Standard normal draw by Box-Muller from two keyed uniforms."""
    u1 = keyed_uniform(seed, purpose + "/u1", *keys)
    u2 = keyed_uniform(seed, purpose + "/u2", *keys)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def uniform_between(u: Column, lo: float, hi: float) -> Column:
    """Map a uniform draw onto ``[lo, hi)``."""
    return F.lit(lo) + (hi - lo) * u


def int_between(u: Column, lo: int, hi: int) -> Column:
    """Map a uniform draw onto the integers ``lo .. hi`` inclusive."""
    return (F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("int")
