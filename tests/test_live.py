"""The shared stream: restarts, repeated batches, late lines and files per day."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_result
from tests.test_golden import ITEMS, STOCK, _lines, _table
from tillroll import jobs
from tillroll.plans.sql import reference_sql
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import live


def test_scorecard_after_restarts_equals_the_batch_result(spark, sf0001, scratch_dir):
    inbox, options = os.path.join(scratch_dir, "inbox"), {"file_glob": "*.parquet", "dimensions_dir": sf0001}
    lines = jobs.read_table(spark, sf0001, "fact_sales")
    for part in range(2):
        lines.where(F.pmod(F.xxhash64("ticket_id"), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(inbox)
        found = jobs.live_scorecard(spark, inbox, root=os.path.join(scratch_dir, "live"), **options)
    assert_same_rows(found.toPandas(), duckdb_result(sf0001, reference_sql()["live_scorecard"]))


def test_lines_count_once_and_a_day_keeps_few_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(live, "SLOTS", 3)
    wh, landed = Warehouse(scratch_dir), live.LandedLines(spark, Warehouse(scratch_dir))
    one = lambda k: _lines(spark, [(f"T{k}", "2025-01-01", "ST1", "A", 1, 1.0, 0.0), (f"T{k}", None, "ST1", "A", 1, 1.0, 0.0)])
    for batch in range(8):
        for _ in range(2):  # every batch comes twice, as after a failure
            landed.add(one(batch), batch)
        assert sorted(r.ticket_id for r in landed.of_days(one(0)).collect()) == sorted(2 * [f"T{k}" for k in range(batch + 1)])
    files = sum(len(glob.glob(f"{wh.path(spark, table)}/sales_date=2025-01-01/**/*.parquet", recursive=True)) for table in (live.LANDED, live.RECENT))
    assert files <= 4


def test_move_that_stopped_before_it_counted_is_repeated(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(live, "SLOTS", 2)
    landed = live.LandedLines(spark, Warehouse(scratch_dir))
    rows = [_lines(spark, [(f"T{k}", "2025-01-01", "ST1", "A", 1, 1.0, 0.0)]) for k in range(2)]
    landed.add(rows[0], 0)
    with monkeypatch.context() as patch:
        patch.setattr(live.VersionLog, "commit", _failing(live.VersionLog.commit))
        with pytest.raises(ZeroDivisionError):
            landed.add(rows[1], 1)
    tickets = lambda: sorted(r.ticket_id for r in landed.of_days(rows[0]).collect())
    assert tickets() == ["T0", "T1"]
    landed.add(rows[1], 1)
    assert tickets() == ["T0", "T1"]


def _failing(commit):
    """Fail when the moved batches are recorded, but not when a table is."""
    def failing(log, spark, content):
        return 1 / 0 if "batch" in content else commit(log, spark, content)
    return failing


def test_a_batch_is_read_once(spark, scratch_dir):
    items = _table(spark, "item_detail", "item_code item_name category", ITEMS)
    stock = _table(spark, "fact_inventory", "sales_date store_id item_code order_quantity stock_quantity", STOCK)
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    lines = _lines(spark, [("1", "2025-01-01", "ST1", "A", 1, 5.0, 1.0), ("2", None, "ST1", "A", 1, 5.0, 1.0), ("3", "2025-02-01", None, "A", 1, 5.0, 1.0)])
    for batch_id, batch in enumerate((lines.where("false"), lines)):
        live.refresh(Warehouse(scratch_dir), items, stock, 10, batch.mapInArrow(counted, batch.schema), batch_id)
    assert reads.value == 3
    assert [r.month for r in live.scorecard(live.current_summaries(spark, Warehouse(scratch_dir)), Warehouse(scratch_dir).read(spark, "missing_item_monthly")).collect()] == [dt.date(2025, 1, 1)]


def test_days_of_a_batch_are_noted_while_it_is_stored(spark, scratch_dir):
    landed = live.LandedLines(spark, Warehouse(scratch_dir))
    days = [dt.date(2025, 1, 1) + dt.timedelta(k) for k in range(24)]
    lines = _lines(spark, [*((f"T{k}", str(day), "ST1", "A", 1, 1.0, 0.0) for k, day in enumerate(days)), ("X", "2025-03-01", None, "A", 1, 1.0, 0.0), ("Y", None, "ST1", "A", 1, 1.0, 0.0)])
    sent = os.path.join(scratch_dir, "sent")
    lines.where("sales_quantity > 1").write.parquet(sent)
    for batch_id, (batch, found) in enumerate(((spark.read.parquet(sent), []), (lines, days), (lines.where("store_id is null"), []))):
        landed.add(batch, batch_id)
        group, tracker = f"days of batch {batch_id} in {scratch_dir}", spark.sparkContext.statusTracker()
        spark.sparkContext.setJobGroup(group, group)
        assert sorted(landed.days_of(batch_id)) == found
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
        assert sum(stage.numTasks for stage in stages) <= 1  # the stored lines are not read through again


def test_late_line_changes_its_own_month_only(spark, scratch_dir):
    items = _table(spark, "item_detail", "item_code item_name category", ITEMS)
    stock = _table(spark, "fact_inventory", "sales_date store_id item_code order_quantity stock_quantity", STOCK)
    wh = Warehouse(scratch_dir)
    card = lambda: {(str(r.month), r.store_id): (r.sales_amount, r.tickets, r.missing_items) for r in live.scorecard(
        live.current_summaries(spark, wh), wh.read(spark, "missing_item_monthly")).collect()}
    live.refresh(wh, items, stock, 10, _lines(spark, [("1", "2025-01-01", "ST1", "A", 1, 5.0, 1.0), ("1", "2025-02-01", "ST1", "A", 1, 6.0, 1.0)]), 0)
    live.refresh(wh, items, stock, 10, _lines(spark, [("9", "2025-01-01", "ST5", "B", 1, 7.0, 1.0)]), 1)
    assert card() == {("2025-01-01", "ST1"): (5.0, 1, 1), ("2025-01-01", "ST5"): (7.0, 1, 0), ("2025-02-01", "ST1"): (6.0, 1, 0)}
