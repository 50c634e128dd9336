"""The command line runs the batch jobs into an output folder."""

from __future__ import annotations

import os
import tempfile

from herdspark.__main__ import main
from herdspark.plans import jobs, reports


def test_triage_and_backfill_jobs_write_their_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="cli-")
    main(["triage", "--tables", tables, "--out", f"{out}/cows"])
    first = jobs.read_cows_table(spark, f"{out}/cows").count()
    assert first == reports.cow_triage(spark, tables).count()
    main(["triage", "--tables", tables, "--out", f"{out}/cows"])
    assert jobs.read_cows_table(spark, f"{out}/cows").count() == first
    main(["backfill", "--tables", tables, "--out", f"{out}/backfill"])
    assert jobs.read_triage_backfill(spark, f"{out}/backfill").count() > 0
    main(["serving", "--tables", tables, "--out", f"{out}/serving"])
    assert jobs.read_serving_table(spark, f"{out}/serving", "farm_kpis").count() > 0
