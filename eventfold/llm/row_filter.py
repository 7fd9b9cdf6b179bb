"""Let the rows of a few keys through before a large table is shuffled for a join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 17  # of 64 bits: one megabyte, whatever the number of keys


def listed_rows(table: DataFrame, column: str, keys: DataFrame, others: bool = False) -> DataFrame:
    """The rows whose long `column` may be among `keys` (a table of one long column), or with `others` the rest.

    Keys set bits of a map of fixed size. Every listed row passes, and so do some others, so an exact join must follow;
    the rest holds no listed row. The more keys there are, the less is filtered. Null counts as not listed.
    """
    spot = F.pmod(F.xxhash64(F.col(keys.columns[0])), F.lit(WORDS * 64))
    bits = keys.select((spot / 64).cast("int").alias("word"), F.expr("1L").alias("one"), (spot % 64).cast("int").alias("bit"))
    found = bits.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toPandas()  # WORDS rows at most
    marked = np.zeros(WORDS, np.int64)
    marked[found["word"].to_numpy(int)] = found["bits"]
    shared, names = table.sparkSession.sparkContext.broadcast(marked), table.columns

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = pc.fill_null(batch.column("_spot"), 0).to_numpy()
            hit = (shared.value[spots // 64] >> (spots % 64)) & 1 == 1
            hit &= batch.column("_listable").to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(hit != others)).select(names)

    spot = F.pmod(F.xxhash64(F.col(column)), F.lit(WORDS * 64))
    with_spot = table.withColumns({"_spot": spot, "_listable": F.col(column).isNotNull()})
    return with_spot.mapInArrow(choose, table.schema)
