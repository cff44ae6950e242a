"""Random-looking values that depend only on a seed and a row's key.

``rand()`` and ``randomSplit`` change with the partitioning and with task retries; these do not.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def digest(seed: int, purpose: str, key: str) -> Column:
    """Return the MD5 hex digest of ``seed:purpose:key``, which any other tool can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), F.col(key).cast("string")))


class KeyedRandom:
    """Draws for the rows identified by ``keys``. Draws with different names are independent."""

    def __init__(self, seed: int, *keys: str) -> None:
        self._seed = seed
        self._keys = keys

    def uniform(self, name: str) -> Column:
        """Draw from [0, 1)."""
        bits = F.xxhash64(F.lit(f"{self._seed}:{name}"), *self._keys)
        return F.shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )

    def integer(self, name: str, low: Column | int, high: Column | int) -> Column:
        """Draw a whole number from ``low`` to ``high`` inclusive."""
        return (F.floor(self.uniform(name) * (high - low + 1)) + low).cast("int")

    def normal(self, name: str) -> Column:
        """Draw from the standard normal distribution, by the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log1p(-self.uniform(f"{name}:radius")))
        return radius * F.cos(2 * math.pi * self.uniform(f"{name}:angle"))

    def choice(self, name: str, shares: Mapping[str, float]) -> Column:
        """Draw one of the keys of ``shares``, whose values sum to 1."""
        *options, last = shares
        draw = self.uniform(name)
        earlier = [
            F.when(draw < limit, option)
            for option, limit in zip(options, accumulate(shares.values()))
        ]
        return F.coalesce(*earlier, F.lit(last))

    def permutation(self, name: str, size: int) -> Column:
        """Draw an array of the numbers 0 to ``size`` - 1 in random order."""
        tickets = [
            F.struct(
                self.uniform(f"{name}:{item}").alias("ticket"),
                F.lit(item).alias("item"),
            )
            for item in range(size)
        ]
        return F.sort_array(F.array(*tickets))["item"]
