"""Delimited text sources and sinks.

Text exports are read with an explicit schema (no inference pass over the
data) and written by the executors in parallel; a single output file is only
produced when explicitly requested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   header: bool = False, sep: str = ",") -> DataFrame:
    """Typed scan of comma- or tab-separated text, with or without a header line."""
    return (spark.read.schema(schema)
            .option("header", header).option("sep", sep)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_multiline_csv(spark: SparkSession, path: str,
                       schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header whose quoted fields may hold newlines and doubled quotes.

    ``escape='"'`` keeps RFC 4180 doubled quotes inside one field. Without a
    schema every column is read as text; callers parse numbers leniently.
    A multi-line file cannot be split, so callers that do heavy per-row work
    repartition after the scan.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"'))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_points(spark: SparkSession, path: str, dim: int,
                id_col: str | None = None) -> DataFrame:
    """Headerless numeric rows as ``features ARRAY<DOUBLE>``; blank lines are skipped.

    With ``id_col`` the first field is kept as a BIGINT identifier.
    """
    fields = ([T.StructField(id_col, T.LongType())] if id_col else []) + [
        T.StructField(f"f{i}", T.DoubleType()) for i in range(dim)]
    raw = (spark.read.schema(T.StructType(fields))
           .option("ignoreLeadingWhiteSpace", True)
           .option("ignoreTrailingWhiteSpace", True)
           .csv(path))
    feats = F.array(*[F.col(f"f{i}") for i in range(dim)]).alias("features")
    cols = ([F.col(id_col)] if id_col else []) + [feats]
    return raw.select(*cols)


def vector_fields(col: str, dim: int, decimals: int | None = None) -> list[Column]:
    """One column ``<col>_<i>`` for each of the ``dim`` elements of an array of doubles.

    Without ``decimals`` the values stay doubles, whose text reads back exactly;
    with it they become text such as ``2.5000``.
    """
    fmt = f"%.{decimals}f"
    values = [F.col(col)[i] for i in range(dim)]
    return [(v if decimals is None else F.format_string(fmt, v)).alias(f"{col}_{i}")
            for i, v in enumerate(values)]


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False,
                    mode: str = "overwrite", single_file: bool = False) -> None:
    """Write ``df`` as delimited text; ``mode='overwrite'`` replaces an earlier run.

    Text holds scalars only: spread vectors with :func:`vector_fields` first.
    """
    out = df
    if single_file:
        out = out.coalesce(1)
    # Spark's CSV writer trims spaces around values by default; values are
    # written exactly as they are instead ('Photography ' keeps its space).
    (out.write.mode(mode).option("sep", sep).option("header", header)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").csv(path))
