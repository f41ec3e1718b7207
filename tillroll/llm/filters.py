"""A size-bounded bitmap filter that prunes unmatched rows before a join. It never affects the result."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, call_function, lit, shiftright

# A filter uses 1,024 bits per value, capped at 32 MiB. Beyond the cap, the false positive rate increases.
MAX_FILTER_BITS = 1 << 28

HashFilter = Callable[[np.ndarray], np.ndarray]


def build_hash_filter(rows: DataFrame, hash_column: Column, count: int) -> HashFilter:
    """Build a membership filter for the 64-bit hashes of about ``count`` rows.

    The filter has no false negatives and few false positives.
    """
    num_bits = min(1024 << count.bit_length(), MAX_FILTER_BITS)
    bit_index = hash_column.bitwiseAND(num_bits - 1)
    words_df = rows.groupBy(shiftright(bit_index, 6).alias("cell")).agg(
        bit_or(
            call_function(
                "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
            )
        ).alias("bits")
    )
    nonzero_words = words_df.toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitmap = rows.sparkSession.sparkContext.broadcast(bitmap)
    return lambda hashes: (
        broadcast_bitmap.value[(hashes & num_bits - 1) >> 6] >> (hashes & 63) & 1
    ).astype(bool)


def might_contain(wanted: HashFilter, hash_column: Column) -> Column:
    """Evaluate the hash filter as a boolean column. Only the hashes are sent to the Python worker."""

    def check_membership(hashes: pa.Array) -> pa.Array:
        return pa.array(wanted(hashes.to_numpy()))

    return arrow_udf(check_membership, "boolean")(hash_column)
