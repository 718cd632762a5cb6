"""A keyed permutation of mixed-radix numbers, implemented with built-in Spark expressions.

Uses an alternating Feistel network (Black and Rogaway, 2002). Digits are split into two halves by
even and odd position. Each round hashes the key with one half and adds the result to the other,
digit by digit, modulo each digit's radix. Every round is invertible, so the network is a bijection
on numbers with the given radices and needs no cycle walking.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from casewire.llm.corpus import let

ROUNDS = 10
# Pass this as `spark.sql.redaction.string.regex` to keep the key out of plans and event logs.
KEY_PATTERN = "feistel-key-[0-9a-f]+"


class FeistelCipher:
    """A permutation determined by a secret key. Set `inverse` to decrypt."""

    def __init__(self, key: str, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = f"feistel-key-{hashlib.sha256(key.encode()).hexdigest()}"
        self._inverse = inverse

    def permute(self, digits: Column, radices: Column, domain: str) -> Column:
        """Apply the cipher to an array of digits, each below its radix. Domains are independent."""
        first_round, last_round, sign = (
            (ROUNDS - 1, 0, -1) if self._inverse else (0, ROUNDS - 1, 1)
        )
        prefix = lit(f"{self._key}|{domain}")

        def apply_network(moduli: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                source_half = F.filter(
                    state, lambda _, idx: idx % 2 == round_idx % 2
                ).cast("array<string>")
                message = concat_ws("|", prefix, size(state), round_idx, source_half)

                def shift_digits(digest: Column) -> Column:
                    def shift_digit(digit: Column, idx: Column) -> Column:
                        offset = sign * pmod(xxhash64(digest, idx), moduli[idx])
                        shifted = pmod(digit + offset, moduli[idx]).cast("int")
                        return when(idx % 2 == round_idx % 2, digit).otherwise(shifted)

                    return transform(state, shift_digit)

                return let(sha2(message, 256), shift_digits)

            rounds = sequence(lit(first_round), lit(last_round))
            return aggregate(rounds, digits.cast("array<int>"), apply_round)

        return let(radices, apply_network)
