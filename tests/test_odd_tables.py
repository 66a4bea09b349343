"""The SQL-checked queries again, over the small table set full of nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from tidepool.operators import clustering as clustering_ops
from tidepool.operators import reviews as review_ops
from tidepool.operators import social as social_ops
from tidepool.operators import spatial as spatial_ops
from tidepool.plans import clustering, reviews, social, spatial

from tests.conftest import TABLES, assert_same_rows

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")

CASES = [(n, getattr(social, n), getattr(social_ops, n.upper() + "_SQL")) for n in [
    "hobby_counts", "top_pages", "profiles_with_hobby", "out_degree", "in_degree",
    "activity_stats_all", "activity_stats_active", "above_mean_out_degree",
    "at_least_mean_in_degree", "inactive_users", "lapsed_users", "unreciprocated_sources",
    "unreciprocated_targets", "user_engagement_summary", "region_follow_matrix",
    "reciprocal_pairs", "hobby_engagement", "activity_dedup", "page_interaction_rates",
    "hobby_follow_matrix"]]
CASES += [(n, getattr(reviews, n), getattr(review_ops, n.upper() + "_SQL")) for n in [
    "load_reviews", "high_ratings", "length_by_score", "reviewer_profiles",
    "category_preferences"]]
CASES += [(n, getattr(spatial, n), getattr(spatial_ops, n.upper() + "_SQL")) for n in [
    "pairs_within", "people_near_any", "neighbor_counts", "contact_list"]]
CASES += [("prepare_card_features", clustering.prepare_card_features,
           clustering_ops.PREPARE_CARD_FEATURES_SQL)]


@pytest.fixture(scope="module")
def odd_duck():
    if not os.path.isdir(ODD):
        pytest.skip("no odd table set")
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{ODD}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_matches_duckdb(spark, odd_duck, name, fn, sql):
    assert_same_rows(fn(spark, ODD), odd_duck, sql,
                     ordered=name in ("top_pages", "length_by_score"))
