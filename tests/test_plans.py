"""Physical plans: no Python in the hot path, no nested loops, pruned scans."""

from __future__ import annotations

import os

import pytest

from lifeline.operators import extract as X
from lifeline.operators import meet as M
from lifeline.plans import jobs


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_has_no_python_and_prunes_columns(spark, tables):
    flat = jobs.flat_pages(spark, tables)
    plan = _plan(X.extract_persons(flat, jobs.allow_list(spark, tables)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "contributor" not in scan and "sha1" not in scan and "comment" not in scan


def test_interval_join_is_an_equi_join(spark, tables):
    persons = jobs.indexed(spark, tables).persons
    plan = _plan(M.contemporaries(persons))
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_range_counts_need_no_nested_loop(spark, tables):
    plan = _plan(M.contemporary_counts(jobs.indexed(spark, tables).persons))
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


def test_latest_revision_uses_partial_aggregation(spark, tables):
    flat = jobs.flat_pages(spark, tables)
    plan = _plan(X.extract_persons(flat, jobs.allow_list(spark, tables)))
    assert plan.count("Aggregate") >= 2
