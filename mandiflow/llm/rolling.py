"""Hashes of any span of a byte string, from running sums."""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> _HALF)) * _MIX
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


class SpanHashes:
    """Hashes of spans of byte strings of up to ``longest`` bytes.

    Byte j adds ``code[byte] * base**j`` to a running sum modulo 2**64; a span is
    the difference of two sums, divided by the power at its start.
    """

    def __init__(self, longest: int, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        base = int(rng.integers(1 << 62)) * 8 + 5
        self.codes = rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        with np.errstate(over="ignore"):
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(longest, base % (1 << 64), np.uint64)], dtype=np.uint64)
            self.inverse = np.cumprod(np.r_[np.uint64(1), np.full(longest, pow(base, -1, 1 << 64), np.uint64)], dtype=np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums over ``data`` (uint8), starting with 0."""
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64) * _ODD)
