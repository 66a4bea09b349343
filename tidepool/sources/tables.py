"""Declared schemas of the input tables and a typed Parquet reader.

Reading with an explicit schema keeps column types stable whatever the
writer produced, and lets Catalyst prune columns and push filters into the
Parquet scan (``ReadSchema`` / ``PushedFilters`` in ``explain``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "profiles": _schema(("id", _L), ("nickname", _S), ("job_title", _S),
                        ("region_code", _I), ("hobby", _S)),
    "follows": _schema(("rel_id", _L), ("id1", _L), ("id2", _L),
                       ("rel_time", _L), ("description", _S)),
    "activity": _schema(("action_id", _L), ("by_who", _L), ("what_page", _L),
                        ("action_type", _S), ("action_time", _L)),
    "people": _schema(("id", _L), ("name", _S), ("age", _I), ("email", _S),
                      ("x", _L), ("y", _L), ("handshake", _S)),
    "card_customers": _schema(("sl_no", _L), ("customer_key", _L),
                              ("avg_credit_limit", _D), ("total_credit_cards", _D),
                              ("total_visits_bank", _D), ("total_visits_online", _D),
                              ("total_calls_made", _D)),
    "points": _schema(("point_id", _L), ("features", T.ArrayType(_D, True))),
    "books": _schema(("title", _S), ("description", _S), ("authors", _S),
                     ("publisher", _S), ("published_date", _S), ("categories", _S),
                     ("ratings_count", _D)),
    "reviews": _schema(("book_id", _S), ("title", _S), ("price", _S), ("user_id", _S),
                       ("profile_name", _S), ("helpfulness", _S), ("score", _S),
                       ("review_time", _L), ("summary", _S), ("review_text", _S)),
    "word_vectors": _schema(("word", _S), ("vector", T.ArrayType(T.FloatType(), True))),
    "tagged_tokens": _schema(("sentence_id", _L), ("position", _I), ("token", _S),
                             ("pos_tag", _S), ("entity_tag", _S)),
    "sentiment_train": _schema(("sample_id", _L), ("text", _S), ("label", _S)),
    "gazetteer": _schema(("phrase", _S), ("entity_type", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared column types."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
