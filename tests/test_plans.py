"""Plan checks: every query stays in JVM expressions and never pairs all rows.

No Python UDF, no Cartesian product or nested-loop join, and scans read only
the columns a query needs.
"""

from __future__ import annotations

import re

import pytest

from tidepool.plans import clustering, nlp, reviews, social, spatial, text

QUERIES = [
    (m, name) for m, names in [
        (social, ["hobby_counts", "top_pages", "profiles_with_hobby", "out_degree", "in_degree",
                  "activity_stats_all", "activity_stats_active", "above_mean_out_degree",
                  "at_least_mean_in_degree", "inactive_users", "lapsed_users",
                  "unreciprocated_sources", "unreciprocated_targets",
                  "user_engagement_summary", "region_follow_matrix", "reciprocal_pairs",
                  "hobby_engagement", "approx_distinct_pages", "approx_top_pages",
                  "activity_dedup", "page_interaction_rates",
                  "hobby_follow_matrix"]),
        (reviews, ["load_reviews", "high_ratings", "length_by_score", "reviewer_profiles",
                   "category_preferences"]),
        (spatial, ["pairs_within", "people_near_any", "neighbor_counts", "contact_list"]),
        (clustering, ["prepare_card_features", "assign_clusters", "assign_with_centers",
                      "kmeans_cards", "minmax_normalize", "cluster_projection"]),
        (text, ["tokenize_reviews", "normalize_tokens", "remove_stopwords", "stem_tokens",
                "preprocess_reviews"]),
        (nlp, ["sentiment_labels", "category_sentiment", "pos_tags", "token_vectors",
               "gazetteer_entities", "entity_chunks", "frequent_entities",
               "learned_entities", "review_entities", "review_language"]),
    ] for name in names]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF"]


@pytest.mark.parametrize("module,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_plan_shape(spark, sf_dir, module, name):
    plan = getattr(module, name)(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans a {op}"


def test_scans_are_pruned(spark, sf_dir):
    plan = social.top_pages(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert "struct<what_page:bigint>" in schemas
    assert "struct<id:bigint,nickname:string,job_title:string>" in schemas
    plan = social.profiles_with_hobby(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(hobby,Photography)" in plan
