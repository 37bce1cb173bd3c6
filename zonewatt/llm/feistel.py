"""Keyed permutations of a range of integers: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence

_ROUNDS = 10


class FeistelCipher:
    """A format-preserving cipher whose permutations derive from one secret key. Set ``inverse`` to decrypt."""

    def __init__(self, key: bytes | str, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(
            key.encode() if isinstance(key, str) else key
        ).digest()
        self._inverse = inverse

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``[0, size)``. Each ``tweak`` selects an independent permutation."""
        modulus = math.isqrt(size - 1) + 1
        num_bytes = modulus.bit_length() // 8 + 9
        keyed_hasher = hashlib.shake_256(self._key + f"{tweak}/{size:x}/".encode())
        rounds, sign = (
            (range(_ROUNDS)[::-1], -1) if self._inverse else (range(_ROUNDS), 1)
        )
        while True:
            halves = list(divmod(value, modulus))
            for round_idx in rounds:
                hasher = keyed_hasher.copy()
                half_idx = round_idx % 2
                hasher.update(
                    bytes([round_idx]) + halves[1 - half_idx].to_bytes(num_bytes)
                )
                halves[half_idx] = (
                    halves[half_idx] + sign * int.from_bytes(hasher.digest(num_bytes))
                ) % modulus
            value = halves[0] * modulus + halves[1]
            # Cycle walking: the network permutes [0, modulus**2), which may be slightly larger than [0, size).
            if value < size:
                return value

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``symbols`` as a mixed-radix integer, so each output symbol stays in its position's alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
