"""A blocked Bloom filter that is a table, built and probed with built-in functions only.

One hash of a key picks a block of eight 64-bit words, which is one row. A second hash picks one bit
in each word. So a probe is one lookup in a broadcast table and at most eight bit tests.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.sources.scratch import materialize

_WORDS = [f"_word{number}" for number in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """`blocks` holds those of the `2 ** address_bits` blocks that have a bit set."""

    blocks: DataFrame
    address_bits: int

    @classmethod
    def build(
        cls,
        keys: DataFrame,
        key_hash: Column,
        bits_per_key: int = 16,
        max_address_bits: int = 20,
    ) -> "BlockedBloomFilter":
        """The filter of all values of the 64-bit `key_hash` in the stored table `keys`.

        It never has over `2 ** max_address_bits` blocks (64 MiB by default), which bounds the broadcast.
        More keys than fit raise the share of false positives, but no key is ever missed.
        """
        address_bits = min(
            (keys.count() * bits_per_key // _BLOCK_BITS).bit_length(), max_address_bits
        )
        one = F.lit(1).cast("long")
        words = (
            F.bit_or(F.call_function("shiftleft", one, _bit_index(n))).alias(word)
            for n, word in enumerate(_WORDS)
        )
        return cls(
            materialize(
                _with_block_address(keys, key_hash, address_bits)
                .groupBy("_block")
                .agg(*words)
            ),
            address_bits,
        )

    def probe(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """`rows` with the column `possible`, which is false only if the filter does not hold the row's key."""
        probed = _with_block_address(rows, key_hash, self.address_bits).join(
            F.broadcast(self.blocks), "_block", "left"
        )
        all_set = reduce(
            and_,
            (
                F.getbit(word, _bit_index(n)).eqNullSafe(1)
                for n, word in enumerate(_WORDS)
            ),
        )
        return probed.select(*rows.columns, all_set.alias("possible"))


def _with_block_address(
    rows: DataFrame, key_hash: Column, address_bits: int
) -> DataFrame:
    return rows.withColumns(
        {
            "_block": key_hash.bitwiseAND((1 << address_bits) - 1),
            "_bits": F.xxhash64(key_hash),
        }
    )


def _bit_index(word: int) -> Column:
    return F.shiftrightunsigned("_bits", 6 * word).bitwiseAND(63).cast("int")
