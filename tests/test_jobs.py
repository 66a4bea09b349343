"""Job entry points: the files and tables they write, re-run safely."""

from __future__ import annotations

import csv
import inspect
import os
from collections import Counter

import numpy as np
import pytest

from tidepool.plans import card_segmentation, clustering, nlp, reviews, social_analysis, text
from tidepool.sources.tables import SCHEMAS


def _reviews(spark, sf_dir):
    return spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")


def test_review_tables(spark, sf_dir, tmp_path):
    rev = _reviews(spark, sf_dir)
    books = spark.read.schema(SCHEMAS["books"]).parquet(f"{sf_dir}/books.parquet")
    for _ in range(2):  # a second run replaces the tables
        out = reviews.run_review_tables(spark, rev, books, table_prefix="t_",
                                        location=str(tmp_path / "tables"))
    assert spark.table("t_high_ratings").count() == reviews.high_ratings(spark, sf_dir).count()
    assert spark.table("t_reviewer_profiles").count() == \
        reviews.reviewer_profiles(spark, sf_dir).count()
    assert spark.sql("SELECT count(*) FROM t_category_preferences").first()[0] == \
        reviews.category_preferences(spark, sf_dir).count()
    assert out["reviews_typed"].count() == rev.count()


def test_preprocess_job(spark, sf_dir, tmp_path):
    out = text.run_preprocess(spark, _reviews(spark, sf_dir), str(tmp_path / "processed"))
    assert out.count() == _reviews(spark, sf_dir).count()
    assert set(out.columns) == {"doc_id", "document", "tokens", "normalized", "clean_tokens",
                                "stems"}


def test_entity_job(spark, sf_dir, tmp_path):
    tagged = spark.read.schema(SCHEMAS["tagged_tokens"]).parquet(
        f"{sf_dir}/tagged_tokens.parquet")
    out = nlp.run_review_entities(spark, _reviews(spark, sf_dir), tagged, str(tmp_path / "ents"))
    want = nlp.review_entities(spark, sf_dir)
    assert out.count() == want.count()
    assert out.exceptAll(want).count() == 0


def test_kmeans_job_layout_and_resume(spark, sf_dir, tmp_path):
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    seeds = clustering.sample_seeds(spark, sf_dir)
    out = str(tmp_path / "km")
    fit = clustering.run_kmeans_job(spark, points, seeds, out, 100, 0.03, "point_id", 4)
    rounds = spark.read.parquet(f"{out}/rounds")
    assert rounds.select("round").distinct().count() == fit.iterations
    assert spark.read.parquet(f"{out}/rejected").count() == \
        points.count() - clustering.valid_points(spark, sf_dir).count()
    assert spark.read.text(f"{out}/final").count() == clustering.valid_points(spark, sf_dir).count()
    again = clustering.run_kmeans_job(spark, points, seeds, out, 100, 0.03, "point_id", 4)
    assert again.iterations == fit.iterations and again.centres == fit.centres
    line = spark.read.text(f"{out}/final").first()[0]
    assert len(line.split(",")) == 2 + 8


def test_preprocess_from_csv_export(spark, tmp_path):
    # Made-up export: two files, quoted newlines, one empty text.
    header = ("Id,Title,Price,User_id,profileName,review/helpfulness,review/score,review/time,"
              "review/summary,review/text\n")
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "a.csv").write_text(header + 'B1,T,1,U,p,1/1,4.0,1,s,"one\ntwo"\n'
                                  'B2,T,1,U,p,1/1,4.0,2,s,\n', encoding="utf-8")
    (folder / "b.csv").write_text(header + "B3,T,1,U,p,1/1,4.0,3,s,three four\n",
                                  encoding="utf-8")
    export = reviews.read_review_export(spark, str(folder))
    out = text.run_preprocess(spark, export, str(tmp_path / "processed"))
    got = {r["doc_id"]: r["tokens"] for r in out.collect()}
    assert got == {0: ["one", "two"], 1: [], 2: ["three", "four"]}


def _files(folder):
    """Relative folders that hold data files, and what is read from each."""
    return sorted({os.path.relpath(at, folder) for at, _, names in os.walk(folder)
                   if any(n.startswith("part-") for n in names)})


def _cards(spark, path, seed, n):
    # Made-up customers in three groups, one without a feature.
    draw = np.random.default_rng(seed)
    rows = [(i, 100 + i, *map(float, draw.normal([10_000 * (i % 3 + 1), 5, 3, i % 3, 4], [500, 1, 1, 1, 1]).round(1)))
            for i in range(n)] + [(n, 1, 5.0, None, 1.0, 1.0, 1.0)]
    spark.createDataFrame(rows, SCHEMAS["card_customers"]).write.parquet(path)
    return np.array([r[2:] for r in rows[:-1]])


def test_card_job_leaves_nothing_of_an_earlier_run(spark, tmp_path):
    _cards(spark, f"{tmp_path}/a", 1, 90)
    points = _cards(spark, f"{tmp_path}/b", 2, 60)
    seeds = [(i, points[i].tolist()) for i in range(3)]
    spark.createDataFrame(seeds, "cluster_id int, center array<double>").write.parquet(f"{tmp_path}/seeds")
    card_segmentation.main(["--cards", f"{tmp_path}/a", "--out", f"{tmp_path}/used"])
    for out in ("used", "fresh"):
        card_segmentation.main(["--cards", f"{tmp_path}/b", "--seeds", f"{tmp_path}/seeds", "--out", f"{tmp_path}/{out}"])
    assert _files(f"{tmp_path}/used") == _files(f"{tmp_path}/fresh")
    read = lambda out, name: sorted(map(str, getattr(spark.read, "text" if name in ("final", "features") else "parquet")(
        f"{tmp_path}/{out}/{name}").collect()))
    for name in os.listdir(f"{tmp_path}/fresh"):
        assert read("used", name) == read("fresh", name), name

    # The chart tables hold the values of this run.
    segments = {r.cluster_id: r for r in spark.read.parquet(f"{tmp_path}/used/segments").collect()}
    centers = np.array([segments[i].center for i in range(3)])
    nearest = ((points[:, None] - centers) ** 2).sum(2).argmin(1)
    assert [segments[i].n for i in range(3)] == np.bincount(nearest, minlength=3).tolist()
    table = lambda name: spark.read.parquet(f"{tmp_path}/used/{name}").collect()
    assert {r.label: r.n for r in table("cluster_sizes")} == {f"cluster_{i}": segments[i].n for i in range(3)}
    for r in table("cluster_summary"):
        mean = points[nearest == int(r.label[-1])].mean(0)
        assert list(r[2:]) == pytest.approx(mean, abs=0.0051, rel=1e-4)
    scaled = (points - points.min(0)) / (points.max(0) - points.min(0))
    assert {(r.sl_no, r.dim): r.value for r in table("minmax_normalize")} == pytest.approx(
        {(i, d): scaled[i, d] for i in range(60) for d in range(5)})
    assert {(r.sl_no, r.plane): (r.label, r.x, r.y) for r in table("cluster_projection")} == {
        (i, p): (f"cluster_{nearest[i]}", points[i, 2 * p], points[i, 2 * p + 1]) for i in range(60) for p in range(2)}


def test_review_job_replaces_all_results(spark, tmp_path):
    # Made-up exports whose fields hold quotes, commas and line ends.
    def export(name, header, rows):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([header, *rows])
        return str(tmp_path / name)

    def review(i, score, text="good,\n\n\"very\" good"):
        return [f"B{i}", "A, the \"B\"", "2.5", f"U{i % 2}", "p", "1/1", score, str(i), "s", text]
    books = export("books.csv", ["Title", "description", "authors", "image", "publisher", "publishedDate", "categories", "ratingsCount"],
                   [["A, the \"B\"", "two\nlines", "['X']", "", "P", "1999", "['Fiction']", "3.0"]])
    header = list(reviews.EXPORT_COLUMNS)
    first = export("first.csv", header, [review(i, "5.0") for i in range(8)])
    second = export("second.csv", header, [review(0, "4/5"), review(1, "3.0"), review(2, "5.0"), review(3, "4.0", "")])
    out = f"{tmp_path}/out"
    count = lambda: {name: spark.read.parquet(f"{out}/{name}").count() for name in reviews.RESULTS}
    reviews.main(["--reviews", first, "--books", books, "--out", out])
    assert count() == {"high_ratings": 8, "length_by_score": 1, "reviewer_profiles": 2, "category_preferences": 2}
    reviews.main(["--reviews", second, "--books", books, "--out", out, "--min-reviews", "2"])
    assert count() == {"high_ratings": 2, "length_by_score": 2, "reviewer_profiles": 1, "category_preferences": 1}
    assert spark.read.parquet(f"{out}/high_ratings").first().review_text == "good,\n\n\"very\" good"


def test_social_job_replaces_all_results(spark, tmp_path):
    # Made-up exports: a nickname holds quotes and a tab, a hobby ends in a space.
    def export(name, header, rows):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([header, *rows])
        return str(tmp_path / name)

    def job(n):
        members = [[i, "two words" if i else "a \"tab\"\tb", "Tester", 1 + i % 2, "Photography" if i % 2 else "Photography "]
                   for i in range(n)]
        links = [[i, i, (i + 2) % n, 5, "friend"] for i in range(n)]
        log = [[i, i, 0, "viewed", 999_999 if i % 2 else 10] for i in range(n - 1)]
        social_analysis.main([
            "--profiles", export("p.csv", ["id", "nickname", "job", "region", "hobby"], members),
            "--follows", export("f.csv", ["rel", "id1", "id2", "time", "what"], links),
            "--activity", export("a.csv", ["action", "who", "page", "type", "time"], log), "--out", f"{tmp_path}/out"])
        return {name: spark.read.text(f"{tmp_path}/out/{name}").count() for name in os.listdir(f"{tmp_path}/out")}

    assert job(8) == {
        "hobby_counts": 2, "top_pages": 1, "profiles_with_hobby": 4, "out_degree": 8, "in_degree": 8,
        "activity_stats_all": 8, "activity_stats_active": 7, "above_mean_out_degree": 0, "at_least_mean_in_degree": 8,
        "inactive_users": 5, "lapsed_users": 4, "unreciprocated_sources": 8, "unreciprocated_targets": 8}
    small = job(4)
    assert small["out_degree"] == 4 and small["unreciprocated_sources"] == 0 and len(small) == 13


def test_social_job_works_out_shared_tables_once(spark, tmp_path, monkeypatch):
    # Made-up tables: members without a name, a region or a profile, and rows that come twice.
    profiles = spark.createDataFrame([(i, None if i == 3 else f"m{i}", "Tester", None if i == 4 else i % 2, "Photography")
                                      for i in range(8)], SCHEMAS["profiles"])
    follows = spark.createDataFrame([(i, i % 9, i * i % 9, 5, None) for i in range(14)] * 2, SCHEMAS["follows"])
    activity = spark.createDataFrame([(i, i % 6 + 4, None if i % 5 == 0 else i % 3, "viewed", 999_999 - 900 * i)
                                      for i in range(12)] * 2, SCHEMAS["activity"])
    tables, ops = {"profiles": profiles, "follows": follows, "activity": activity}, social_analysis.ops
    alone = {name: getattr(ops, name)(*[tables[t] for t in inspect.signature(getattr(ops, name)).parameters if t in tables])
             for name in ("out_degree", "in_degree", "activity_stats_all", "activity_stats_active", "above_mean_out_degree",
                          "at_least_mean_in_degree", "inactive_users", "lapsed_users", "unreciprocated_sources",
                          "unreciprocated_targets")}
    calls = Counter()
    for name in ("out_degree", "in_degree_counts", "_actor_stats", "last_action", "same_region_unreciprocated_edges"):
        monkeypatch.setattr(ops, name, lambda *a, f=getattr(ops, name), n=name: calls.update([n]) or f(*a))
    social_analysis.run_social_analysis(spark, profiles, follows, activity, f"{tmp_path}/out")
    assert len(calls) == 5 and set(calls.values()) == {1}
    for name, want in alone.items():
        got = spark.read.schema(want.schema).option("sep", "\t").csv(f"{tmp_path}/out/{name}")
        assert Counter(got.collect()) == Counter(want.collect()) and got.count(), name
