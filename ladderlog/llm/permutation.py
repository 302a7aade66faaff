"""Keyed permutations of a range of integers, computed one value at a time."""

import hashlib
import math
from collections.abc import Callable

_FEISTEL_STEPS = 10


class Permutation:
    """A pseudorandom permutation of `range(size)`, independent for each key and tweak.

    A Feistel network permutes the smallest perfect-square domain that covers the range, and
    out-of-range results are re-encrypted (cycle walking). See Black and Rogaway, "Ciphers with
    Arbitrary Finite Domains".
    """

    def __init__(self, size: int, key: bytes, tweak: str):
        self.size = size
        self._side = math.isqrt(max(size - 1, 0)) + 1
        self._keyed = hashlib.blake2b(
            f"{size}:{tweak}:".encode(), key=hashlib.sha256(key).digest()
        )

    def forward(self, value: int) -> int:
        return self._walk(value, self._encrypt)

    def backward(self, value: int) -> int:
        return self._walk(value, self._decrypt)

    def _walk(self, value: int, cipher: Callable[[int], int]) -> int:
        while (value := cipher(value)) >= self.size:
            pass
        return value

    def _encrypt(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_idx in range(_FEISTEL_STEPS):
            left, right = right, (left + self._scramble(round_idx, right)) % self._side
        return left * self._side + right

    def _decrypt(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_idx in reversed(range(_FEISTEL_STEPS)):
            left, right = (right - self._scramble(round_idx, left)) % self._side, left
        return left * self._side + right

    def _scramble(self, round_idx: int, half_block: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(b"%d:%d" % (round_idx, half_block))
        return int.from_bytes(hasher.digest())
