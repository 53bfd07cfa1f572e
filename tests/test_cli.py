"""The command-line runner writes a job's result."""

import os

import pytest

from lockstep.__main__ import main
from lockstep.plans.catalog import JOBS
from tests import oracle


def test_runner_writes_the_job_result(spark, scratch):
    out = os.path.join(scratch, "out")
    assert main(["change_volume_by_hour", oracle.data_root("sf0.001"), out], spark=spark) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["hour", "state", "changes"]
    expected = oracle.duckdb_rows(oracle.sql_of("change_volume_by_hour"), oracle.data_root("sf0.001"))
    assert oracle.bag(written.collect()) == oracle.bag(expected)


def test_runner_rejects_unknown_jobs(spark, scratch):
    with pytest.raises(SystemExit):
        main(["no_such_job", oracle.data_root("sf0.001"), os.path.join(scratch, "x")], spark=spark)


def test_catalog_names_only_table_folder_jobs():
    # Repairs need writable store targets and are not in the catalog.
    assert len(JOBS) == 77 and all(callable(f) for f in JOBS.values())
    assert "relational_load_difference" in JOBS and "reconcile_relational_load" not in JOBS
