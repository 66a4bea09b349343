"""Command line of the card job: ``python -m tidepool.plans.card_segmentation --help``."""

from __future__ import annotations

import argparse

from tidepool.plans.clustering import run_card_segmentation
from tidepool.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Segment card customers and write the tables behind the charts.")
    parser.add_argument("--cards", required=True, help="Parquet folder of card customers")
    parser.add_argument("--seeds", help="Parquet folder with cluster_id and center; three customers are drawn without it")
    parser.add_argument("--out", required=True, help="output folder; results of an earlier run are replaced")
    parser.add_argument("--max-iter", type=int, default=25)
    parser.add_argument("--tol", type=float, default=0.001)
    args = parser.parse_args(argv)
    spark = build_session("tidepool-cards")
    seeds = spark.read.parquet(args.seeds) if args.seeds else None
    run_card_segmentation(spark, spark.read.parquet(args.cards), seeds, args.out, args.max_iter, args.tol) \
        .show(truncate=False)


if __name__ == "__main__":
    main()
