"""The whole social job: ``python -m tidepool.plans.social_analysis --help``."""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import social as ops
from tidepool.session import build_session, fresh_work_path, stored
from tidepool.sources.delimited import read_delimited, write_delimited
from tidepool.sources.tables import SCHEMAS, read_table


def run_social_analysis(spark: SparkSession, profiles: DataFrame, follows: DataFrame, activity: DataFrame,
                        location: str) -> DataFrame:
    """Answer every question about members: ``result, n``, the rows of each stored result.

    Each result is tab-separated text in a folder of its name under ``location`` and
    replaces that of an earlier run. A stopped run is mended by running it again.
    """
    # Several questions rest on each of these tables.
    degrees = stored(ops.out_degree(profiles, follows), "out_degree")
    followers = stored(ops.in_degree_counts(follows), "followers")
    stats = stored(ops.activity_stats_active(activity), "activity_stats")
    latest = stored(ops.last_action(activity), "last_actions")
    edges = stored(ops.same_region_unreciprocated_edges(profiles, follows), "unreciprocated_edges")
    results = {
        "hobby_counts": ops.hobby_counts(profiles),
        "top_pages": ops.top_pages(activity, profiles),
        "profiles_with_hobby": ops.profiles_with_hobby(profiles),
        "out_degree": degrees,
        "in_degree": ops.in_degree(profiles, follows, followers),
        "activity_stats_all": ops.activity_stats_all(profiles, activity, stats),
        "activity_stats_active": stats,
        "above_mean_out_degree": ops.above_mean_out_degree(profiles, follows, degrees),
        "at_least_mean_in_degree": ops.at_least_mean_in_degree(profiles, follows, followers),
        "inactive_users": ops.inactive_users(profiles, activity, latest=latest),
        "lapsed_users": ops.lapsed_users(profiles, activity, latest=latest),
        "unreciprocated_sources": ops.unreciprocated_sources(profiles, follows, edges),
        "unreciprocated_targets": ops.unreciprocated_targets(profiles, follows, edges),
    }
    counts = []
    for name, result in results.items():
        path = f"{location.rstrip('/')}/{name}"
        write_delimited(result, path)
        # Nicknames may hold line ends, so records are counted, not lines.
        rows = spark.read.schema(result.schema).option("sep", "\t").option("multiLine", True).csv(path)
        counts.append(rows.agg(F.lit(name).alias("result"), F.count("*").alias("n")))
    return reduce(DataFrame.unionByName, counts)


def social_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [read_table(spark, data_dir, name) for name in ("profiles", "follows", "activity")]
    return run_social_analysis(spark, *tables, fresh_work_path(spark, "social_analysis"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Answer every question about members from the raw exports.")
    names = ("profiles", "follows", "activity")
    for name in names:
        parser.add_argument(f"--{name}", required=True, help=f"{name} export: comma-separated text with a header line")
    parser.add_argument("--out", required=True, help="folder of the results; those of an earlier run are replaced")
    args = parser.parse_args(argv)
    spark = build_session("tidepool-social-analysis")
    # The text is parsed once; all questions then read the columns they need.
    tables = [stored(read_delimited(spark, getattr(args, name), SCHEMAS[name], header=True), name) for name in names]
    run_social_analysis(spark, *tables, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
