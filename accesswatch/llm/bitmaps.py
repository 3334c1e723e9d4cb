"""A fixed-size bitmap of hashes, small enough to ship to every task, for pre-filtering rows before a join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    lit,
    pmod,
    shiftright,
)


class Bitmap:
    """A single-hash Bloom filter of 2 ** ``bits`` bits, indexed by the low bits of ``hashes``.

    There are no false negatives. The false positive rate grows as the bitmap fills.
    """

    def __init__(self, df: DataFrame, hashes: Column, bits: int):
        bit_index = pmod(hashes, lit(2**bits))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        nonzero_words = (
            df.groupBy(shiftright(bit_index, 6).alias("word"))
            .agg(bit_or(bit_mask).alias("bits"))
            .toArrow()
        )
        self.words = np.zeros(2**bits // 64, np.int64)
        self.words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes & (64 * len(self.words) - 1)
        return (self.words[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(np.bool_)

    def admits(self, hashes: Column) -> Column:
        """Apply the ``may_hold`` membership test to a column of non-null longs."""

        def probe_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(batch.to_numpy()))

        return arrow_udf(probe_batch, "boolean")(hashes)
