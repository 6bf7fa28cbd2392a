"""Hashes of any stretches of a sequence of codes from one running sum."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
# A random 64-bit code for each byte value, the same in every process.
CODES = np.random.Generator(np.random.PCG64(20_240_101)).integers(0, 1 << 64, 256, np.uint64)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` (or more) powers of ``base`` modulo 2**64."""
    found = _powers.get(base)
    if found is None or len(found) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        found = _powers[base] = np.multiply.accumulate(steps)
    return found


class RunningHash:
    """Equal stretches have equal hashes wherever they lie, in any process.

    Different stretches of up to some hundred codes share one about once in
    2**64 pairs.  Much longer ones can be made up so that they always do: some
    of 1,024 codes that differ in a regular pattern.
    """

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(BASE, len(codes))[: len(codes)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of the codes from each start up to its end."""
        back = powers(pow(BASE, -1, 1 << 64), len(self.sums))
        x = (self.sums[ends] - self.sums[starts]) * back[starts]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))
