"""Filter a large, wide table by key without shuffling the whole table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from nimbostar.operators.lookup import join_aggregate
from nimbostar.sources.scratch import new_scratch_path, save_with_metrics

_BROADCAST_KEYS = 500_000
_BITMAP_WORDS = 1 << 19


@dataclass(frozen=True)
class KeySet:
    """Materialized ``keys`` whose column names match those of the DataFrame to filter. Matching is null-safe.

    A small set is broadcast. For a large set, only a fixed-size bitmap of its hashes is broadcast, as a Bloom filter.
    The bitmap rules out most rows, and the remaining candidates are shuffled and compared exactly.
    """

    keys: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySet":
        saved_keys, metrics = save_with_metrics(
            keys.distinct(),
            new_scratch_path(keys.sparkSession, "keys"),
            size=count("*"),
        )
        return cls(saved_keys, metrics["size"])

    def named(self, *columns: str) -> "KeySet":
        return KeySet(self.keys.toDF(*columns), self.size)

    def within(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        if self.size <= _BROADCAST_KEYS:
            return join_aggregate(
                rows, broadcast(self.keys), self.keys.columns, "left_semi"
            )
        candidates, _ = self._split(rows)
        return join_aggregate(candidates, self.keys, self.keys.columns, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        if self.size <= _BROADCAST_KEYS:
            return join_aggregate(
                rows, broadcast(self.keys), self.keys.columns, "left_anti"
            )
        candidates, unmatched = self._split(rows)
        return unmatched.union(
            join_aggregate(candidates, self.keys, self.keys.columns, "left_anti")
        )

    def _split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches using the bitmap."""
        key_hash = xxhash64(
            *(col(name).cast(rows.schema[name].dataType) for name in self.keys.columns)
        )
        word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS)).alias("_word")
        bitmap = self.keys.groupBy(word_index).agg(
            bit_or(_bit_mask(key_hash)).alias("_bits")
        )
        joined = rows.select("*", word_index).join(broadcast(bitmap), "_word", "left")
        is_set = coalesce("_bits", lit(0)).bitwiseAND(_bit_mask(key_hash)) != 0
        return joined.filter(is_set).select(*rows.columns), joined.filter(
            ~is_set
        ).select(*rows.columns)


def _bit_mask(key_hash: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
