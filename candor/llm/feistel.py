"""A keyed permutation of any range of integers: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from typing import TypeVar

ROUNDS = 10

Symbol = TypeVar("Symbol")


class Feistel:
    """A family of keyed permutations, one per ``tweak``. Set ``inverse`` to apply the inverse permutations."""

    def __init__(self, key: str, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key.encode()).digest()
        self._direction = -1 if inverse else 1

    def permute(self, number: int, domain_size: int, tweak: str) -> int:
        """Map ``number`` to its permuted value in ``[0, domain_size)``."""
        modulus = math.isqrt(domain_size - 1) + 1
        digest_bytes = modulus.bit_length() // 8 + 16
        while True:
            halves = list(divmod(number, modulus))
            for round_idx in range(ROUNDS)[:: self._direction]:
                message = f"{tweak}:{domain_size}:{round_idx}:{halves[1 - round_idx % 2]}".encode()
                shift = int.from_bytes(
                    hashlib.shake_256(self._key + message).digest(digest_bytes), "big"
                )
                halves[round_idx % 2] = (
                    halves[round_idx % 2] + self._direction * shift
                ) % modulus
            number = halves[0] * modulus + halves[1]
            if number < domain_size:
                return number

    def permute_symbols(
        self,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        tweak: str,
    ) -> list[Symbol]:
        """Permute a sequence as a mixed-radix number, keeping each symbol within the alphabet for its position."""
        number = 0
        for symbol, alphabet in zip(symbols, alphabets):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = self.permute(number, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            number, digit = divmod(number, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]
