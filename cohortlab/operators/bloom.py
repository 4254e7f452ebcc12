"""A blocked Bloom filter built on DataFrame operations, used to drop non-matching rows before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

WORDS_PER_BLOCK = 8
BITS_PER_KEY = 12
MAX_BLOCKS = 1 << 20


class BloomFilter:
    """Bloom filter where each key sets one bit per 64-bit word of a 512-bit block, so a probe is a single lookup.

    ``max_blocks`` caps the broadcast size (64 MB by default). Exceeding the filter's capacity raises the
    false positive rate but never causes false negatives.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        expected_keys: int,
        max_blocks: int = MAX_BLOCKS,
    ):
        self.key = key
        self.n_blocks = min(
            max_blocks, 1 + expected_keys * BITS_PER_KEY // (64 * WORDS_PER_BLOCK)
        )
        words = array(*(bit_or(mask) for mask in self._bits()))
        self.blocks = rows.groupBy(self._block().alias("block")).agg(
            words.alias("words")
        )

    def _block(self) -> Column:
        return pmod(xxhash64(lit("block"), col(self.key).cast("string")), self.n_blocks)

    def _bits(self) -> list[Column]:
        key_hash = xxhash64(col(self.key).cast("string"))
        one = lit(1).cast("long")
        bit_offsets = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(WORDS_PER_BLOCK)
        )
        return [call_function("shiftleft", one, offset) for offset in bit_offsets]

    def possible_hits(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, using a broadcast semi join to avoid a shuffle."""
        join_condition = self._block() == self.blocks["block"]
        for i, mask in enumerate(self._bits()):
            join_condition &= self.blocks["words"][i].bitwiseAND(mask) != 0
        return rows.join(broadcast(self.blocks), join_condition, "left_semi")
