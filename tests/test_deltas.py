"""Change feed: idempotent application, batches equal one pass, resume after a stop."""

import os

import pytest
from compare import assert_same, canon_rows
from pyspark.sql import functions as F
from spendcat.plans import deltas, deltas_sql
from spendcat.plans.deltas import IncrementalCategorizer, change_batches
from spendcat.sources.tables import ARCHIVE, DELTAS, INVENTORY, TAXONOMY, read_table


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    return {n: read_table(spark, d, n) for n in (ARCHIVE, DELTAS, INVENTORY, TAXONOMY)}, d


def test_merge_matches_reference_sql(spark, inputs):
    _, d = inputs
    assert_same(deltas.merge_archive_deltas_job(spark, d), d, deltas_sql.MERGED_ARCHIVE_SQL)


def test_incremental_resumes_and_matches_one_batch(spark, inputs, scratch_dir):
    tables, d = inputs
    batches = change_batches(tables[DELTAS])
    first = IncrementalCategorizer(spark, f"{scratch_dir}/a", tables[INVENTORY], tables[TAXONOMY])
    first.start(tables[ARCHIVE])
    first.apply(batches[0])
    first.archive.apply(batches[1])  # as after a stop before the changed rows are categorized
    second = IncrementalCategorizer(spark, f"{scratch_dir}/a", tables[INVENTORY], tables[TAXONOMY])
    second.start(tables[ARCHIVE])
    assert second.table.version() == second.archive.table.version() > 0
    for batch in batches:
        second.apply(batch)
    assert_same(second.current(), d, deltas_sql.CATEGORIZED_INCREMENTAL_SQL)

    single = IncrementalCategorizer(spark, f"{scratch_dir}/b", tables[INVENTORY], tables[TAXONOMY])
    single.start(tables[ARCHIVE])
    single.apply(tables[DELTAS])
    assert canon_rows(single.current().collect()) == canon_rows(second.current().collect())


def test_diff_statuses(spark, inputs):
    _, d = inputs
    diff = deltas.categorization_diff_after_deltas_job(spark, d)
    assert set(r[0] for r in diff.select("status").distinct().collect()) <= {"added", "removed", "changed"}
    assert diff.filter(F.col("contract_transaction_unique_key").isNull()).count() == 0
