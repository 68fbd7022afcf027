"""Streaming jobs over landing folders built here: results, and no repeats after a restart."""

import datetime as dt
import os
import tempfile

import pytest
from compare import canon_rows, same_rows
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from spendcat.functions.parsing import utc_date
from spendcat.plans.categorize import categorize_spend
from spendcat.plans.core import categorized_table
from spendcat.plans.ingest import archive_quarantine, typed_archive
from spendcat.schema import L1
from spendcat.sources.tables import ARCHIVE, DELTAS, INVENTORY, TAXONOMY, read_table
from spendcat.streaming import ceilings, jobs
from spendcat.streaming.batches import drop_batch, read_batches, run_available


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    return {n: read_table(spark, d, n) for n in (ARCHIVE, DELTAS, INVENTORY, TAXONOMY)}


def _land(df, column, landing, values):
    """One delivery in two files for each value."""
    for v in values:
        df.filter(F.col(column) == v).repartition(2).write.parquet(f"{landing}/{v}")


def _file_dates(deltas):
    return [r[0] for r in deltas.select("delta_file_date").distinct().orderBy("delta_file_date").collect()]


def test_categorize_deltas_restart_does_not_repeat(spark, tables):
    root = tempfile.mkdtemp(prefix="spendcat-stream-")
    dates = _file_dates(tables[DELTAS])
    _land(tables[DELTAS], "delta_file_date", f"{root}/landing", dates[:4])
    args = (spark, f"{root}/landing", tables[DELTAS].schema, tables[INVENTORY], tables[TAXONOMY], f"{root}/out", f"{root}/cp")
    run_available(jobs.start_categorize_deltas(*args))
    _land(tables[DELTAS], "delta_file_date", f"{root}/landing2", dates[4:])
    os.rename(f"{root}/landing2", f"{root}/landing/later")
    run_available(jobs.start_categorize_deltas(*args))
    run_available(jobs.start_categorize_deltas(*args))
    got = spark.read.parquet(f"{root}/out")
    expected = jobs.categorize_changes(tables[DELTAS], tables[INVENTORY], tables[TAXONOMY])
    assert canon_rows(got.collect()) == canon_rows(expected.select(*got.columns).collect())


def test_latest_by_key(spark, tables, scratch_dir, monkeypatch):
    deltas, dates = tables[DELTAS], _file_dates(tables[DELTAS])
    latest = lambda: jobs.LatestByKey(spark, f"{scratch_dir}/table")
    run = lambda: run_available(latest().start(spark, f"{scratch_dir}/landing", deltas.schema, f"{scratch_dir}/cp"))
    _land(deltas, "delta_file_date", f"{scratch_dir}/landing", dates[:3])
    run()
    _land(deltas, "delta_file_date", f"{scratch_dir}/landing", dates[3:])

    # A stop after the table took a batch in, but before Spark noted it: the batch comes again and counts once.
    def stops_late(self, batch, batch_id, process=jobs.LatestByKey.process):
        process(self, batch, batch_id)
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs.LatestByKey, "process", stops_late)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run()
    monkeypatch.undo()
    run()

    got = {r["contract_transaction_unique_key"]: r for r in latest().read().collect()}
    by_key = {}
    for r in deltas.filter("contract_transaction_unique_key IS NOT NULL").collect():
        by_key.setdefault(r["contract_transaction_unique_key"], []).append(r)
    assert set(got) == set(by_key) and latest().table.read().count() == len(by_key)
    for k, rs in by_key.items():
        newest = max(rs, key=lambda r: r["change_seq"])
        assert got[k]["change_seq"] == newest["change_seq"]
        assert got[k]["n_changes"] == len(rs)
        assert got[k]["is_deleted"] == (newest["correction_delete_ind"] == "D")


def test_archive_ingest_and_exclusion_alerts(spark, tables):
    root = tempfile.mkdtemp(prefix="spendcat-stream-")
    archive = tables[ARCHIVE]
    parts = [r[0] for r in archive.select("archive_part").distinct().orderBy("archive_part").collect()]
    _land(archive, "archive_part", f"{root}/landing", parts)
    q = jobs.start_archive_ingest(spark, f"{root}/landing", archive.schema, f"{root}/typed", f"{root}/quarantine", f"{root}/cp")
    run_available(q)
    typed = drop_batch(read_batches(spark, f"{root}/typed"))
    assert canon_rows(typed.select(*archive.columns).collect()) == canon_rows(typed_archive(archive).collect())
    quarantine = drop_batch(read_batches(spark, f"{root}/quarantine"))
    assert quarantine.count() == archive_quarantine(archive).count()


def kept_in_time(rows, dates):
    """Changes that are not deletes and at most 30 days before the greatest stamp of earlier deliveries."""
    kept, greatest = [], dt.datetime.min + dt.timedelta(days=31)
    for d in dates:
        delivery = [r for r in rows if r["delta_file_date"] == d and r["last_modified_date"] is not None]
        limit = greatest - dt.timedelta(days=30)
        kept += [r for r in delivery if r["correction_delete_ind"] != "D" and r["last_modified_date"] >= limit]
        greatest = max([greatest, *(r["last_modified_date"] for r in delivery)])
    return kept


@pytest.mark.parametrize("groups", [[1, 2, 3], [8]])
def test_each_day_is_written_once_when_it_closes(spark, tables, scratch_dir, monkeypatch, groups):
    deltas, dates = tables[DELTAS], _file_dates(tables[DELTAS])
    lookups = tables[INVENTORY], tables[TAXONOMY]
    run = lambda: run_available(
        jobs.DailySpendByLevel1(spark, f"{scratch_dir}/out", *lookups).start(spark, f"{scratch_dir}/landing", deltas.schema, f"{scratch_dir}/cp")
    )
    written, done = {}, 0
    for size in [*groups, len(dates)]:
        _land(deltas, "delta_file_date", f"{scratch_dir}/landing", dates[done : done + size])
        done += size
        if done == 3:  # a stop in the middle of the batch, which then runs again
            monkeypatch.setattr(DataFrameWriter, "mode", lambda *_: 1 / 0)
            with pytest.raises(StreamingQueryException):
                run()
            monkeypatch.undo()
        run()
        closed = {(r["day"], r[L1]): r["n_rows"] for r in jobs.DailySpendByLevel1(spark, f"{scratch_dir}/out", *lookups).closed_days().collect()}
        assert closed.items() >= written.items()  # what was written stays as it was
        written = closed
    daily = jobs.DailySpendByLevel1(spark, f"{scratch_dir}/out", *lookups)
    assert daily.closed_days().count() == len(written) > 0
    kept = kept_in_time(deltas.collect(), dates)
    expected = categorize_spend(spark.createDataFrame(kept, deltas.schema), *lookups, carry=["last_modified_date"])
    expected = expected.groupBy(utc_date("last_modified_date").alias("day"), L1).agg(F.count("*"), F.sum("federal_action_obligation"))
    assert same_rows(canon_rows(daily.result().collect()), canon_rows(expected.collect()))
    greatest = max(r["last_modified_date"] for r in deltas.collect() if r["last_modified_date"])
    limit = (greatest - dt.timedelta(days=30)).date()
    assert {day for day, _ in written} == {r["day"] for r in expected.collect() if r["day"] < limit}


def test_excluded_keys_are_distinct(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    keys = jobs.excluded_keys(categorized_table(spark, d))
    assert keys.count() == keys.distinct().count()
