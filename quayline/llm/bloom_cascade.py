"""Exact set membership from a cascade of Bloom filters (Larisch et al., IEEE S&P 2017).

The first filter holds the set's members. The second holds the first filter's false positives in
the key universe, the third holds the members that are false positives of the second, and so on
until none remain. The first filter to reject a key therefore determines its membership. The result
is exact for every key in the universe, and a lookup is a column expression that needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.workspace import checkpoint

# Each filter after the first has a false positive rate of 1 in 2 ** LATER_HASHES.
LATER_HASHES = 4


def _bit_index(key: Column, level: int, hash_index: Column, word_count: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), hash_index, key), F.lit(64 * word_count))


@dataclass(frozen=True)
class BloomFilter:
    """The Bloom filter at one cascade ``level``, with its bits stored in 64-bit ``words``."""

    level: int
    hashes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys: DataFrame, key_count: int, level: int, num_hashes: int
    ) -> BloomFilter:
        """Build a filter from a ``key`` column, sized so that about half of its bits are set."""
        words = [0] * math.ceil(key_count * num_hashes / math.log(2) / 64)
        exploded = keys.select(
            "key", F.explode(F.sequence(F.lit(1), F.lit(num_hashes))).alias("draw")
        )
        bits = exploded.select(
            _bit_index(F.col("key"), level, F.col("draw"), len(words)).alias("bit")
        )
        nonzero_words = bits.groupBy(F.shiftright("bit", 6)).agg(
            F.bit_or(F.expr("shiftleft(1L, int(bit % 64))"))
        )
        for index, word in nonzero_words.collect():
            words[index] = word
        return cls(level, num_hashes, tuple(words))

    def lets_through(self, key: Column) -> Column:
        """Return true for every key in the filter, and for occasional false positives."""
        # A string literal takes a single JVM call, and the optimizer constant-folds it to an array.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_set(hash_index: Column) -> Column:
            bit = _bit_index(key, self.level, hash_index, len(self.words))
            word = F.get(words, F.shiftright(bit, 6).cast("int"))
            return F.bit_get(word, (bit % 64).cast("int")) == 1

        return F.forall(F.sequence(F.lit(1), F.lit(self.hashes)), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """A filter of member keys, followed by filters that each hold the previous one's false positives."""

    filters: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade separating the ``key`` values of ``members`` from the rest of ``universe``.

        Duplicate keys are allowed, and nulls are ignored. The first filter has about as many false
        positives as there are members, so the cascade takes about 1.44 log2(universe / members) + 12
        bits per member, which is under 14 bytes for any universe.
        """
        members, universe = (
            keys.select("key").dropna() for keys in (members, universe)
        )
        member_count = members.count()
        if not member_count:
            return cls(())
        universe_count = universe.agg(F.approx_count_distinct("key")).first()[0]
        num_hashes = math.ceil(math.log2(max(universe_count / member_count, 2)))
        filters = [BloomFilter.of(members, member_count, 0, num_hashes)]

        candidates = universe.filter(filters[0].lets_through(F.col("key")))
        unresolved = (
            members.withColumn("listed", F.lit(True))
            .union(candidates.withColumn("listed", F.lit(False)))
            .groupBy("key")
            .agg(F.max("listed").alias("listed"))
        )
        while True:
            unresolved = checkpoint(unresolved)
            level = len(filters)
            false_positives = unresolved.filter(F.col("listed") == (level % 2 == 0))
            false_positive_count = false_positives.count()
            if not false_positive_count:
                return cls(tuple(filters))
            filters.append(
                BloomFilter.of(
                    false_positives, false_positive_count, level, LATER_HASHES
                )
            )
            unresolved = unresolved.filter(filters[-1].lets_through(F.col("key")))

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is a member. Null keys return false."""
        is_member = F.when(key.isNull(), False)
        for bloom in self.filters:
            is_member = is_member.when(~bloom.lets_through(key), bloom.level % 2 == 1)
        return is_member.otherwise(len(self.filters) % 2 == 1)
