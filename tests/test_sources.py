"""Sources and sinks: exact round trips through delimited text and tables."""

from __future__ import annotations

from tidepool.sources.catalog import register_views, save_table
from tidepool.sources.delimited import read_delimited, read_points, vector_fields, write_delimited
from tidepool.sources.tables import SCHEMAS


def test_tab_separated_round_trip(spark, tmp_path):
    # Made-up rows with nulls, a tab-free odd nickname and non-ASCII text.
    rows = [(1, "a", "j", 3, "Photography "), (2, None, "j2", None, None),
            (3, "Zoë \"q\"", "x,y", 50, "photography")]
    df = spark.createDataFrame(rows, SCHEMAS["profiles"])
    out = str(tmp_path / "tsv")
    write_delimited(df, out, sep="\t")
    write_delimited(df, out, sep="\t")  # replaces the first run
    back = read_delimited(spark, out, SCHEMAS["profiles"], sep="\t")
    assert sorted(back.collect()) == sorted(df.collect())


def test_points_round_trip(spark, tmp_path):
    pts = spark.createDataFrame([(1, [1.5, -2.25, 3.0]), (2, [0.0, 1e-4, 7.1234567])],
                                "point_id bigint, features array<double>")
    out = str(tmp_path / "pts")
    write_delimited(pts.select("point_id", *vector_fields("features", 3)), out, sep=",")
    back = read_points(spark, out, 3, id_col="point_id")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pts.collect()))


def test_vector_text_has_fixed_decimals(spark, tmp_path):
    df = spark.createDataFrame([(1, [1.0, 2.5])], "id bigint, v array<double>")
    out = str(tmp_path / "vec")
    write_delimited(df.select("id", *vector_fields("v", 2, 4)), out, sep=",", single_file=True)
    assert spark.read.text(out).first()[0] == "1,1.0000,2.5000"


def test_table_and_view(spark, tmp_path):
    df = spark.range(5).withColumnRenamed("id", "k")
    first = save_table(df, "tmp_sources_table", str(tmp_path / "t"))
    assert first.count() == 5
    save_table(df.where("k < 2"), "tmp_sources_table", str(tmp_path / "t"))
    assert spark.table("tmp_sources_table").count() == 2
    register_views(spark, tmp_view_a=df)
    assert spark.sql("SELECT sum(k) FROM tmp_view_a").first()[0] == 10
