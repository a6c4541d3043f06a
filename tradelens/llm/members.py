"""A fixed-size filter for the rows that belong to a distributed set of ids.

Selecting a few documents by a join would shuffle the text of all of them.
Instead, the wanted ids set bits in a bitmap whose size is a parameter, and a
scan keeps the rows whose bit is set.  Other ids may share a bit, so a row that
passes may still be unwanted: callers check that afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23  # one MB, whatever the number of ids


def bit_of(id_col: Column | str, bits: int = BITS) -> Column:
    """The bit that an id sets."""
    return F.pmod(F.xxhash64(id_col), F.lit(bits))


def bitmap_of(numbers: DataFrame, bits: int = BITS) -> np.ndarray:
    """The bitmap of a table of bit numbers (its only column), as bits / 8 bytes."""
    bit = numbers.toDF("bit").select((F.col("bit") + 1).alias("bit"))  # Spark's bitmaps count from 1
    parts = bit.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for row in parts.collect():  # at most bits / 32768 rows of 4 KB
        start = (row["part"] - 1) * 4096
        bitmap[start:start + 4096] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def holds(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each bit number is set."""
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1


def chosen(rows: DataFrame, bit_col: str, bitmap: np.ndarray, wanted: bool) -> DataFrame:
    """The rows whose bit is set (or is not), without the column of bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(batch.schema.get_field_index(bit_col)).to_numpy()
            yield batch.filter(pa.array(holds(bitmap, bits) == wanted)).drop_columns([bit_col])
    return rows.mapInArrow(run, rows.drop(bit_col).schema)


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in ``ids`` (a column of the same name), with all
    their columns.  Only rows that share a bit with an unwanted id are shuffled.  Rows with a
    null id stay."""
    ids = ids.select(F.col(id_col).cast("long").alias("_gone")).where("_gone IS NOT NULL").distinct().checkpoint()
    bitmap = bitmap_of(ids.select(bit_of("_gone")))

    # Only bit numbers go to Python, not whole rows.
    @F.arrow_udf("boolean")
    def doubtful(bits: pa.Array) -> pa.Array:
        return pa.array(holds(bitmap, bits.to_numpy(zero_copy_only=False)))

    marked = doubtful(bit_of(F.col(id_col).cast("long")))
    stay = docs.where(marked).join(ids, docs[id_col].cast("long") == ids["_gone"], "left_anti")
    return docs.where(~marked).union(stay)
