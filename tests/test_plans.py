"""Plan checks: one scan per input, pruned columns, no Python UDF, no shuffle in the rules."""

import os
import re

from spendcat.plans.analytics import description_near_duplicates_job
from spendcat.plans.core import categorize_by_key_replacement_job, categorize_spend_job


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_categorize_plan(spark, data_root):
    df = categorize_spend_job(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Both lookups are small here, so nothing is shuffled by key; the only exchange spreads a
    # single-split input over the cores.
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("Exchange RoundRobinPartitioning") <= 1
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("FileScan parquet") == 3
    # The archive scan reads only the working columns, and the validity filter reaches Parquet.
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "award_or_idv_flag" in line][0]
    assert "last_modified_date" not in scan and "archive_part" not in scan
    assert "PushedFilters: [IsNotNull(product_or_service_code)" in scan


def test_key_replacement_reads_the_archive_twice(spark, data_root):
    df = categorize_by_key_replacement_job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "award_or_idv_flag" in line for line in plan.splitlines()) == 2


def test_near_duplicates_read_three_columns(spark, data_root):
    df = description_near_duplicates_job(spark, os.path.join(data_root, "sf0.001"))
    scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line]
    columns = "[contract_transaction_unique_key#", "award_description#", "last_modified_date#"
    assert scans and all(line.split("FileScan parquet ")[1].split("]")[0].count("#") == len(columns) for line in scans)


def test_replaced_rows_are_dropped_before_they_are_enriched(spark, small_dir):
    plan = categorize_by_key_replacement_job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"Join (\w+)", plan) == ["LeftOuter", "LeftOuter", "LeftAnti"]
