"""Exact membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

The first level stores the member keys. The second stores the first level's false positives from the
key universe, the third stores the member keys that are false positives of the second, and so on
until a level has no false positives. A key is a member if it passes an odd number of consecutive
levels, starting from the first. The result is exact for keys in the universe, and the cascade uses
a few bytes per member regardless of key length.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    every,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    split,
    xxhash64,
)

from touchline.llm.frames import materialize

# Later levels are small, so a low false positive rate is cheap and keeps the cascade shallow.
_LEAST_HASHES, _MOST_HASHES = 7, 24
_MIN_WORDS = 8


@dataclass(frozen=True)
class BloomLevel:
    seed: int
    hashes: int
    words: tuple[int, ...]

    @classmethod
    def build(
        cls, keys_df: DataFrame, seed: int, hashes: int, num_words: int
    ) -> "BloomLevel":
        """Build a filter of `num_words` 64-bit words from `key`. Only the words are collected."""
        bits_df = keys_df.select(
            explode(array(_bits(col("key"), seed, hashes, num_words))).alias("bit")
        )
        bits_by_word = bits_df.groupBy(shiftright("bit", 6))
        words_by_index = dict(
            bits_by_word.agg(expr("bit_or(shiftleft(1L, int(bit & 63)))")).collect()
        )
        return cls(
            seed,
            hashes,
            tuple(words_by_index.get(index, 0) for index in range(num_words)),
        )

    def admits(self, key: Column) -> Column:
        # Constant-folded. Using it inside the lambda keeps one copy in the plan for all hashes.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")
        return forall(
            array(_bits(key, self.seed, self.hashes, len(self.words))),
            lambda bit: getbit(
                words[shiftright(bit, 6).cast("int")], bit.bitwiseAND(63)
            )
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        max_bytes: int = 16 << 20,
        hashes: int | None = None,
    ) -> "BloomCascade":
        """Build a cascade separating `key` values in `members_df` from the rest of `universe_df`.

        Duplicate keys are allowed and null keys are ignored. Only keys that pass the first level
        are shuffled. The levels are embedded in the query plan, so exceeding `max_bytes` raises
        ValueError; in that case, split the members and test each subset. `hashes` overrides the
        number of hash functions per level.
        """
        members_df = materialize(members_df.select("key").dropna().distinct(), "listed")
        include_df = members_df
        exclude_df = universe_df.select("key").dropna()
        levels = []
        while num_keys := include_df.count():
            # Size the first level to produce about as many false positives as it has keys.
            target_hashes = (
                0 if levels else math.ceil(math.log2(exclude_df.count() / num_keys + 1))
            )
            num_hashes = hashes or min(max(target_hashes, _LEAST_HASHES), _MOST_HASHES)
            num_words = max(
                _MIN_WORDS, math.ceil(num_keys * num_hashes / math.log(2) / 64)
            )
            if 8 * (num_words + sum(len(level.words) for level in levels)) > max_bytes:
                raise ValueError(f"The cascade would take more than {max_bytes} bytes.")
            levels.append(
                BloomLevel.build(include_df, len(levels), num_hashes, num_words)
            )
            false_positives_df = exclude_df.where(levels[-1].admits(col("key")))
            if len(levels) == 1:
                false_positives_df = _subtract_keys(false_positives_df, members_df)
            include_df, exclude_df = (
                materialize(false_positives_df, "false-positives"),
                include_df,
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership. The result is exact for keys in the universe and false for null."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.admits(key) & ~is_member
        return key.isNotNull() & is_member


def _bits(key: Column, seed: int, hashes: int, num_words: int) -> list[Column]:
    salts = (lit(seed << 8 | hash_index) for hash_index in range(hashes))
    return [pmod(xxhash64(salt, key), lit(64 * num_words)) for salt in salts]


def _subtract_keys(keys_df: DataFrame, exclude_df: DataFrame) -> DataFrame:
    """Return distinct keys not in `exclude_df`. One aggregation combines hot keys map-side."""
    flagged_df = keys_df.selectExpr("key", "true AS wanted").union(
        exclude_df.selectExpr("key", "false")
    )
    return (
        flagged_df.groupBy("key")
        .agg(every("wanted").alias("kept"))
        .where("kept")
        .select("key")
    )
