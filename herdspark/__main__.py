"""Command line for the batch jobs: ``python -m herdspark <job> --tables DIR --out DIR``.

Jobs:
  triage          write the cows table (one partition per farm, reruns replace farms)
  serving         rebuild and publish all serving tables under --out
  ingest-daily    clean daily records into the farm/month partitioned history
  ingest-visits   de-duplicate robot visits into the farm/day partitioned history
  export-cows     write the triage list as JSON Lines per farm and print counts
  backfill        write monthly priority counts (one partition per month)

The session comes from ``spark-submit`` settings; ``--master`` helps local runs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from herdspark.operators import triage, triage_history
from herdspark.plans import jobs
from herdspark.plans.runs import serving_tables
from herdspark.session import build_session
from herdspark.sources.tables import FarmTables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="herdspark")
    parser.add_argument("job", choices=["triage", "serving", "ingest-daily", "ingest-visits",
                                        "export-cows", "backfill"])
    parser.add_argument("--tables", required=True, help="folder with <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder (shared storage on a cluster)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    existing = SparkSession.getActiveSession()
    spark = build_session(app_name=f"herdspark-{args.job}", master=args.master)
    t = FarmTables(spark, args.tables)
    if args.job == "triage":
        jobs.write_cows_table(triage.cow_triage(t.animal_daily, t.animals, t.robot_scores,
                                                t.milk_diversions), args.out, t.animal_daily)
    elif args.job == "serving":
        run_id = jobs.publish_serving_tables(spark, serving_tables(t), args.out)
        print(f"published run {run_id}")
    elif args.job == "ingest-daily":
        jobs.ingest_animal_daily(spark, f"{args.tables}/animal_daily.parquet", f"{args.out}/history",
                                 f"{args.out}/quarantine")
    elif args.job == "ingest-visits":
        jobs.ingest_robot_visits(spark, f"{args.tables}/robot_visits.parquet", f"{args.out}/visits",
                                 f"{args.out}/quarantine")
    elif args.job == "export-cows":
        cows = triage.cow_triage(t.animal_daily, t.animals, t.robot_scores, t.milk_diversions)
        for r in jobs.export_cow_records(cows, args.out).orderBy("priority").collect():
            print(f"{r['priority']}: {r['cows']}")
    elif args.job == "backfill":
        jobs.write_triage_backfill(triage_history.triage_backfill_monthly(
            t.animal_daily, t.animals, t.robot_scores, t.milk_diversions), args.out,
            triage_history.history_months(t.animal_daily))
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
