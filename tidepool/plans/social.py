"""Social-network jobs over ``profiles``, ``follows`` and ``activity``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import feeds, graph
from tidepool.operators import social as ops
from tidepool.sources.delimited import write_delimited
from tidepool.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def hobby_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hobby_counts(_t(spark, data_dir, "profiles"))


def top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.top_pages(_t(spark, data_dir, "activity"), _t(spark, data_dir, "profiles"), k)


def profiles_with_hobby(spark: SparkSession, data_dir: str,
                        hobby: str = "Photography") -> DataFrame:
    return ops.profiles_with_hobby(_t(spark, data_dir, "profiles"), hobby)


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.out_degree(_t(spark, data_dir, "profiles"), _t(spark, data_dir, "follows"))


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.in_degree(_t(spark, data_dir, "profiles"), _t(spark, data_dir, "follows"))


def activity_stats_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.activity_stats_all(_t(spark, data_dir, "profiles"), _t(spark, data_dir, "activity"))


def activity_stats_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.activity_stats_active(_t(spark, data_dir, "activity"))


def above_mean_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.above_mean_out_degree(_t(spark, data_dir, "profiles"),
                                     _t(spark, data_dir, "follows"))


def at_least_mean_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.at_least_mean_in_degree(_t(spark, data_dir, "profiles"),
                                       _t(spark, data_dir, "follows"))


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.inactive_users(_t(spark, data_dir, "profiles"), _t(spark, data_dir, "activity"))


def lapsed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lapsed_users(_t(spark, data_dir, "profiles"), _t(spark, data_dir, "activity"))


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.activity_sessions(_t(spark, data_dir, "activity"))


def unreciprocated_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unreciprocated_sources(_t(spark, data_dir, "profiles"),
                                      _t(spark, data_dir, "follows"))


def unreciprocated_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unreciprocated_targets(_t(spark, data_dir, "profiles"),
                                      _t(spark, data_dir, "follows"))


def user_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.user_engagement_summary(_t(spark, data_dir, "profiles"),
                                       _t(spark, data_dir, "follows"),
                                       _t(spark, data_dir, "activity"))


def region_follow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.region_follow_matrix(_t(spark, data_dir, "profiles"),
                                    _t(spark, data_dir, "follows"))


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reciprocal_pairs(_t(spark, data_dir, "follows"))


def hobby_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hobby_engagement(_t(spark, data_dir, "profiles"), _t(spark, data_dir, "activity"))


def approx_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_pages(_t(spark, data_dir, "activity"))


def approx_top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.approx_top_pages(_t(spark, data_dir, "activity"), k)


def activity_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.activity_dedup(_t(spark, data_dir, "activity"))


def hobby_follow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hobby_follow_matrix(_t(spark, data_dir, "profiles"), _t(spark, data_dir, "follows"))


def page_interaction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.page_interaction_rates(_t(spark, data_dir, "activity"))


def member_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.member_influence(_t(spark, data_dir, "profiles"), _t(spark, data_dir, "follows"))


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.follow_suggestions(_t(spark, data_dir, "profiles"), _t(spark, data_dir, "follows"))


def follow_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.follow_engagement(_t(spark, data_dir, "follows"), _t(spark, data_dir, "activity"))


def member_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.member_feed(_t(spark, data_dir, "follows"), _t(spark, data_dir, "activity"))


REPORTS = {
    "hobby_counts": hobby_counts,
    "top_pages": top_pages,
    "profiles_with_hobby": profiles_with_hobby,
    "out_degree": out_degree,
    "in_degree": in_degree,
    "activity_stats_all": activity_stats_all,
    "activity_stats_active": activity_stats_active,
    "above_mean_out_degree": above_mean_out_degree,
    "at_least_mean_in_degree": at_least_mean_in_degree,
    "inactive_users": inactive_users,
    "lapsed_users": lapsed_users,
    "unreciprocated_sources": unreciprocated_sources,
    "unreciprocated_targets": unreciprocated_targets,
    "page_interaction_rates": page_interaction_rates,
    "member_influence": member_influence,
    "follow_suggestions": follow_suggestions,
    "follow_engagement": follow_engagement,
    "member_feed": member_feed,
}


def run_report(spark: SparkSession, report: str, data_dir: str, output_dir: str) -> None:
    """Compute one social report and write it as tab-separated text.

    The output folder is replaced, so re-running after a failure is safe.
    """
    write_delimited(REPORTS[report](spark, data_dir), output_dir, sep="\t", mode="overwrite")


def main(argv: list[str] | None = None) -> None:
    """``python -m tidepool.plans.social REPORT DATA_DIR OUTPUT_DIR``."""
    import argparse

    from tidepool.session import build_session

    parser = argparse.ArgumentParser(description="Write one social report as tab-separated text.")
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("data_dir", help="folder of <table>.parquet inputs")
    parser.add_argument("output_dir", help="output folder, replaced if present")
    args = parser.parse_args(argv)
    run_report(build_session("tidepool-social"), args.report, args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
