"""64-bit SimHash fingerprints and exact Hamming radius search, implemented with DataFrame functions.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi et al., "Fast Search in
Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64


def simhash(feature: str, weight: str) -> Column:
    """Aggregate 64-bit features into a SimHash, setting each bit by strict weighted majority.

    With integer weights, the result does not depend on row order.
    """
    votes = (
        f"2 * sum(getbit({feature}, {bit}) * {weight}) > sum({weight})"
        for bit in range(FINGERPRINT_BITS)
    )
    return F.expr(
        " | ".join(
            f"shiftleft(CAST({vote} AS bigint), {bit})"
            for bit, vote in enumerate(votes)
        )
    )


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing over fingerprints split into ``blocks`` bit blocks.

    Two fingerprints within ``radius`` bits differ by at most ``radius // blocks`` bits in some block. Probing each
    block with every such combination of bit flips therefore gives an equi-join with no false negatives.
    """

    radius: int = 17
    blocks: int = 6

    def __post_init__(self):
        if not 2 <= self.blocks <= FINGERPRINT_BITS or self.radius < 0:
            raise ValueError(
                f"an index needs 2 to {FINGERPRINT_BITS} blocks and a radius of at least 0"
            )

    def _keys(self, fingerprint_col: str, max_flips: int) -> tuple[Column, Column]:
        """Return a generator for ``change`` (block index in the high bits, flip mask in the low) and the join key."""
        width = -(-FINGERPRINT_BITS // self.blocks)
        flip_masks = [
            f"{block << width | sum(1 << bit for bit in bits)}L"
            for block, start_bit in enumerate(range(0, FINGERPRINT_BITS, width))
            for num_flips in range(max_flips + 1)
            for bits in combinations(
                range(min(width, FINGERPRINT_BITS - start_bit)), num_flips
            )
        ]
        block = f"shiftrightunsigned({fingerprint_col}, CAST(shiftright(change, {width}) AS int) * {width})"
        join_key = F.expr(f"({block} & {(1 << width) - 1}L) ^ change")
        return F.expr(f"explode(array({', '.join(flip_masks)}))"), join_key

    def _keyed(self, df: DataFrame, fingerprint_col: str, max_flips: int) -> DataFrame:
        flip_masks, join_key = self._keys(fingerprint_col, max_flips)
        return (
            df.withColumn("change", flip_masks)
            .withColumn("block_key", join_key)
            .drop("change")
        )

    def within_radius(
        self, probe_df: DataFrame, indexed_df: DataFrame, extra_join_keys: list[str]
    ) -> DataFrame:
        """Join ``probe_df.fingerprint`` to every ``indexed_df.indexed_fingerprint`` within the Hamming radius.

        A pair appears once per matching block. ``indexed_df`` is broadcast, so the caller must limit its size.
        """
        num_nonempty_blocks = len(
            range(0, FINGERPRINT_BITS, -(-FINGERPRINT_BITS // self.blocks))
        )
        lookups = self._keyed(
            probe_df, "fingerprint", self.radius // num_nonempty_blocks
        )
        entries = F.broadcast(self._keyed(indexed_df, "indexed_fingerprint", 0))
        distance = F.bit_count(
            F.col("fingerprint").bitwiseXOR(F.col("indexed_fingerprint"))
        )
        return (
            lookups.join(entries, ["block_key", *extra_join_keys])
            .filter(distance <= self.radius)
            .drop("block_key")
        )
