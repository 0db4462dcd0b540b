"""A small filter of hashed values that leaves rows out before a join shuffles them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, LongType

#: A filter has this many bits for each value, as long as it has at most MOST_BITS (16 MB).
BITS_PER_VALUE, MOST_BITS = 16, 1 << 27
_PAGE = 1 << 15


class BitFilter:
    """Tells values that are surely not among the given ones from those that may be.

    Values are 64-bit hashes; each sets one bit. In very large sets more and more values
    pass, so that the filter saves less, but it never stops a value of the set. Nulls are
    in no set.
    """

    def __init__(self, values: DataFrame, value: Column):
        count = values.agg(F.approx_count_distinct(value)).collect()[0][0]
        self._size = min(MOST_BITS, max(_PAGE, 1 << (BITS_PER_VALUE * count).bit_length()))
        place = F.pmod(value, F.lit(self._size)) + 1
        pages = values.where(value.isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
        self._bits = np.zeros(self._size // 8, dtype=np.uint8)
        for page, bits in zip(pages["page"].to_pylist(), pages["bits"].to_pylist()):
            start = (page - 1) * _PAGE // 8
            self._bits[start : start + len(bits)] = np.frombuffer(bits, dtype=np.uint8)

    def _test(self):
        bits, mask = self._bits, np.int64(self._size - 1)

        def test(values: np.ndarray) -> np.ndarray:
            place = values & mask
            return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

        return test

    def may_hold(self, value: Column) -> Column:
        """Whether the value may be in the set; false for null."""
        test = self._test()

        @arrow_udf(BooleanType())
        def held(values: pa.Array) -> pa.Array:
            known = np.asarray(values.is_valid())
            return pa.array(known & test(values.fill_null(0).to_numpy(zero_copy_only=False)))

        return held(value)

    def among(self, values: str) -> Column:
        """Those values of an array column that may be in the set."""
        test = self._test()

        @arrow_udf(ArrayType(LongType()))
        def held(lists: pa.Array) -> pa.Array:
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            kept = test(flat)
            ends = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
            before = np.concatenate(([0], np.cumsum(kept)))
            return pa.ListArray.from_arrays(pa.array(before[ends].astype(np.int32)), pa.array(flat[kept]))

        return held(values)
