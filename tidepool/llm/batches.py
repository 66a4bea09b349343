"""Arrow helpers shared by the operators that work on batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Texts are handed to an operator in groups of about this many bytes, so that
# a batch of long documents does not need memory for all of them at once.
GROUP_BYTES = 2 << 20


def add_columns(df: DataFrame, fields: list[T.StructField],
                make: Callable[[], Callable[[pa.Array], list]],
                text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``df`` with columns computed from its text column, in one map-only pass.

    ``make`` runs once per task and returns a function from an Arrow array of
    texts (null as "") to one list or Arrow array per field. A column of ``df``
    whose name equals a new one (in any case) is replaced. With
    ``keep_text=False`` the text column is left out of the result.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new
            and (keep_text or f.name.lower() != text_col.lower())]
    df = df.select(*[f"`{f.name}`" for f in df.schema.fields
                     if f in kept or f.name.lower() == text_col.lower()])
    positions = {name.lower(): i for i, name in enumerate(df.columns)}
    text_at = positions[text_col.lower()]
    kept_at = [positions[f.name.lower()] for f in kept]
    names = [f.name for f in kept] + [f.name for f in fields]
    types = [_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, text_at):
                column = part.column(text_at)
                empty = b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else ""
                texts = pc.fill_null(column, empty)
                made = [x if isinstance(x, pa.Array) else pa.array(x, t)
                        for x, t in zip(compute(texts), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept_at] + made, names)

    return df.mapInArrow(run, T.StructType(kept + fields))


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    return {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(),
            T.StringType: pa.string(), T.BinaryType: pa.binary(),
            T.BooleanType: pa.bool_()}[type(kind)]


def slices(batch: pa.RecordBatch, text_at: int,
           group_bytes: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``group_bytes`` together."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes.astype(np.int64)) // group_bytes
    cuts = np.flatnonzero(np.diff(groups)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(int(a), int(b - a))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text starts (and the last one ends)."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]: at[-1]], at - at[0]
