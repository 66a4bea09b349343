"""Documents in ascending id order, each partition followed by the row after it.

Operators that look at the next document need no global sort in one task: the
ids are cut into ranges at documents that exist, and the first document of each
range is also handed to the range before it (that of the first range to the last
one), marked as ``follows``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ranges_with_next(docs: DataFrame, id_col: str = "doc_id", partitions: int | None = None) -> DataFrame:
    """``docs`` dealt by id range and sorted: columns of ``docs``, ``range_no``, ``follows``.

    Rows with ``follows`` are copies that only serve as the next document of the
    last row before them. Rows with a null id are left out. Only the id column is
    read to find the cuts; their number is that of the partitions.
    """
    spark = docs.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.where(F.col(id_col).isNotNull())
    shares = [float(x) for x in np.arange(parts) / parts]
    found = docs.select(F.percentile_approx(id_col, shares, max(10_000, 20 * parts)).alias("cuts"),
                        F.min(id_col).alias("first")).first()
    cuts = np.unique(np.array([*(found.cuts or []), *([found.first] if found.cuts else [])], np.int64))

    @F.pandas_udf("array<struct<range_no:int,follows:boolean>>")
    def ranges(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in parts:
            own = np.searchsorted(cuts, ids.to_numpy(), side="right") - 1
            first = cuts[own] == ids.to_numpy()
            yield pd.Series([[{"range_no": int(r), "follows": False}]
                             + ([{"range_no": int(r - 1) % len(cuts), "follows": True}] if f else [])
                             for r, f in zip(own, first, strict=True)], dtype=object)

    dealt = docs.select("*", F.inline(ranges(id_col)))
    return dealt.repartitionById(max(1, len(cuts)), F.col("range_no")) \
        .sortWithinPartitions("range_no", "follows", id_col)
