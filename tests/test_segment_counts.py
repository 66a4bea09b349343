"""Quality of several numbers of segments against plain distances between all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tidepool.operators import clustering
from tidepool.operators.segment_counts import compare_segment_counts
from tidepool.plans import clustering as jobs


def plain_quality(x, centers):
    near = ((x[:, None] - centers) ** 2).sum(2)
    own, pairs = near.argmin(1), ((x[:, None] - x) ** 2).sum(2)
    scores = []
    for i, c in enumerate(own):
        a = pairs[i, (own == c) & (np.arange(len(x)) != i)]
        b = [pairs[i, own == other].mean() for other in set(own) - {c}]
        worst = max(a.mean(), min(b)) if len(a) and b else 0
        scores.append((min(b) - a.mean()) / worst if worst else 0)
    return near.min(1).sum(), np.mean(scores)


def test_card_customers(spark, sf_dir):
    x = np.array([r.features for r in jobs.card_points(jobs.read_table(spark, sf_dir, "card_customers")).collect()])
    rows = jobs.compare_segment_counts(spark, sf_dir).collect()
    assert [r.k for r in rows] == list(range(2, 9))
    for r in rows:
        assert len(r.centers) == r.k
        assert (r.cost, r.silhouette) == pytest.approx(plain_quality(x, np.array(r.centers)), rel=1e-6)
    # Three segments come out as in the single run.
    assert {tuple(r.center) for r in jobs.kmeans_cards(spark, sf_dir).select("center").distinct().collect()} == \
        set(map(tuple, rows[1].centers))


@pytest.mark.parametrize("values,ks", [([], []), ([5.0], []), ([1.0, 1.0, 1.0], [2, 3]), ([0.0, 1.0, 9.0, 9.0], [2, 3, 4])])
def test_few_points(spark, values, ks):
    points = spark.createDataFrame([(i, [v, -v]) for i, v in enumerate(values)], "id long, features array<double>")
    rows = compare_segment_counts(clustering.valid_points(points, 2), "id").collect()
    assert [r.k for r in rows] == ks
    x = np.array([[v, -v] for v in values])
    for r in rows:
        assert (r.cost, r.silhouette) == pytest.approx(plain_quality(x, np.array(r.centers)))
