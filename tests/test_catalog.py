"""Mentions and keywords against plain Python, on the given tables and on rows made up here."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from tests.porter_plain import stem
from tidepool.operators import catalog
from tidepool.operators.text import default_stop_words
from tidepool.plans import reviews as jobs

TOKEN = re.compile(r"[^\W_]+(?:['-][^\W_]+)*|[^\s\w]|_")


def plain_mentions(texts, books):
    titles = Counter()
    for authors, publisher in books:
        if publisher is not None:
            titles["publisher", publisher] += 1
        if authors and re.fullmatch(r"""\[('[^']*'|"[^"]*")(, ('[^']*'|"[^"]*"))*\]""", authors):
            titles.update({("author", x[1:-1]) for x in re.findall(r"""'[^']*'|"[^"]*\"""", authors)})
    docs = [TOKEN.findall(t or "") for t in texts]
    rows = []
    for (kind, name), n in titles.items():
        if words := TOKEN.findall(name):
            uses = [sum(d[i: i + len(words)] == words for i in range(len(d))) for d in docs]
            rows.append((kind, name, n, sum(uses), sum(u > 0 for u in uses)))
    return sorted(rows)


BOOKS = [("['Ann Lee', 'Lee Lee']", "Lee Press"), ("['Ann Lee', 'Ann Lee']", "Lee Press"), ("[\"O'Neil\", 'Bo']", None),
         (None, "Ann"), ("Ann Lee", "?!"), ("[]", " "), ("['Unheard Of']", "Lee"), ("['A', B]", "The-End, Inc.")]
TEXTS = ["Ann Lee Lee Lee Press. ann lee", "Lee Lee Lee", None, "", "O'Neil met Bo? !?! Bo!", "Ann\n\nLee", "Ann Lee Lee Lee Press. ann lee",
         "The-End, Inc. and The-End", "Unheard, Of"]


def test_mentions_of_nested_names(spark, tmp_path):
    spark.createDataFrame([(t,) for t in TEXTS], "review_text string").coalesce(1).write.parquet(f"{tmp_path}/reviews.parquet")
    spark.createDataFrame(BOOKS, "authors string, publisher string").write.parquet(f"{tmp_path}/books.parquet")
    assert sorted(map(tuple, jobs.catalog_mentions(spark, str(tmp_path)).collect())) == plain_mentions(TEXTS, BOOKS)


@pytest.mark.parametrize("sent", [200_000, 0])
def test_mentions_in_the_reviews(spark, duck, sf_dir, monkeypatch, sent):
    monkeypatch.setattr(catalog, "SENT_TOKENS", sent)
    texts = [t for t, in duck.execute("SELECT review_text FROM reviews").fetchall()]
    books = duck.execute("SELECT authors, publisher FROM books").fetchall()
    assert sorted(map(tuple, jobs.catalog_mentions(spark, sf_dir).collect())) == plain_mentions(texts, books)


def plain_keywords(reviews, books, k=10):
    of_title = defaultdict(set)
    for title, category in books:
        if category is not None:
            of_title[title].add(category)
    stops, uses = {w.lower() for w in default_stop_words()}, defaultdict(Counter)
    for title, text in reviews:
        if title in of_title:
            words = ("".join(c for c in t if c.isalpha()).lower() for t in TOKEN.findall(text or ""))
            stems = Counter(stem(w) for w in words if w and w not in stops)
            for category in of_title[title]:
                uses[category].update(stems)
    everywhere, rows = sum(uses.values(), Counter()), []
    for category, counts in uses.items():
        c, found = counts.total(), []
        d = everywhere.total() - c
        for word, a in counts.items():
            b = everywhere[word] - a
            if a * d > b * c:
                e, f = c * (a + b) / (c + d), d * (a + b) / (c + d)
                found.append((round(2 * (a * math.log(a / e) + (b * math.log(b / f) if b else 0)), 6), word, a))
        found.sort(key=lambda x: (-x[0], x[1]))
        rows += [(category, i + 1, word, a, key) for i, (key, word, a) in enumerate(found[:k])]
    return sorted(rows)


def keywords(df):
    return sorted((*r[:4], round(r.keyness, 6)) for r in df.collect())


def test_keywords_with_ties(spark):
    reviews = [("t", "whales whale sea"), ("t", "whales whale sea"), ("u", "moon star"), ("v", "sea moon x"), (None, "sea"), ("w", None)]
    books = [("t", "A"), ("t", "A"), ("t", "B"), ("u", "C"), ("v", None), ("w", "D")]
    found = catalog.category_keywords(spark.createDataFrame(reviews, "title string, review_text string"),
                                      spark.createDataFrame(books, "title string, categories string"))
    assert keywords(found) == plain_keywords(reviews, books)


def test_keywords_of_the_reviews(spark, duck, sf_dir):
    reviews = duck.execute("SELECT title, review_text FROM reviews").fetchall()
    books = duck.execute("SELECT title, categories FROM books").fetchall()
    assert keywords(jobs.category_keywords(spark, sf_dir)) == plain_keywords(reviews, books)
