"""Streams that stop and restart, replayed batches, loads, publishing and restated days."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq

from tests.compare import assert_same_rows
from tests.test_golden import ITEMS, STOCK, _lines, _table
from tillroll import jobs
from tillroll.functions.period import Period
from tillroll.operators.summaries import daily_store_summary, item_time_summary
from tillroll.plans import loads
from tillroll.plans.assortment import monthly_assortment_gap
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import upkeep


def _split_sales(source_dir: str, target: str, parts: int) -> list[str]:
    """Cut fact_sales into ``parts`` files in file order (late receipts stay last)."""
    table = pq.read_table(os.path.join(source_dir, "fact_sales.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"staged-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _arrive(path: str, inbox: str) -> None:
    os.replace(path, os.path.join(inbox, os.path.basename(path).replace("staged", "lines")))


def test_daily_summary_stream_survives_restarts(spark, sf0001, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    staged = _split_sales(sf0001, scratch_dir, 4)
    root = os.path.join(scratch_dir, "pipeline")
    for path in staged[:2]:
        _arrive(path, inbox)
    upkeep.daily_summary_stream(spark, inbox, root, file_glob="lines-*.parquet", max_files_per_trigger=1)
    for path in staged[2:]:
        _arrive(path, inbox)
    result = upkeep.daily_summary_stream(spark, inbox, root, file_glob="lines-*.parquet", max_files_per_trigger=1)
    expected = daily_store_summary(jobs.read_table(spark, sf0001, "fact_sales"))
    assert_same_rows(result.toPandas(), expected.toPandas())


def test_item_summary_stream_counts_each_line_once(spark, sf0001, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    for path in _split_sales(sf0001, scratch_dir, 3):
        _arrive(path, inbox)
    root = os.path.join(scratch_dir, "pipeline")
    upkeep.item_summary_stream(spark, inbox, root, file_glob="lines-*.parquet", max_files_per_trigger=2)
    result = upkeep.item_summary_stream(spark, inbox, root, file_glob="lines-*.parquet")
    expected = item_time_summary(jobs.read_table(spark, sf0001, "fact_sales"))
    assert_same_rows(result.toPandas(), expected.toPandas())


def test_replayed_batch_is_not_counted_twice(spark, sf0001, scratch_dir):
    wh = Warehouse(scratch_dir)
    lines = jobs.read_table(spark, sf0001, "fact_sales")
    upkeep.refresh_daily_summary(wh, lines, 0)
    upkeep.refresh_daily_summary(wh, lines, 0)
    result = wh.read(spark, "sales_by_date_store")
    assert_same_rows(result.toPandas(), daily_store_summary(lines).toPandas())


def _counted(lines, reads):
    """The same lines in eight parts, adding those that are read to ``reads``."""
    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    return lines.repartition(8).mapInArrow(count, lines.schema)


def test_summaries_read_a_batch_once_and_take_empty_ones(spark, scratch_dir):
    lines = _lines(spark, [
        *((f"T{k}", f"2025-01-{k % 28 + 1:02}", "ST1", "A", 1, 5.0, 1.0) for k in range(80)),
        ("X", None, "ST1", "A", 1, 5.0, 1.0), ("Y", "2025-02-01", None, "A", 1, 5.0, 1.0), ("Z", "2025-02-02", "ST1", None, 1, 5.0, 1.0),
    ])
    sent = os.path.join(scratch_dir, "sent")
    lines.where("sales_quantity > 1").write.parquet(sent)
    for name, refresh, summary in (("daily", upkeep.refresh_daily_summary, daily_store_summary), ("items", upkeep.refresh_item_summary, item_time_summary)):
        wh, reads = Warehouse(os.path.join(scratch_dir, name)), spark.sparkContext.accumulator(0)
        for batch_id, batch in enumerate((spark.read.parquet(sent), lines.where("sales_date is null"), _counted(lines, reads))):
            refresh(wh, batch, batch_id)
        assert 83 <= reads.value < 2 * 83  # once, and a few lines to see that there are any
        found = wh.read(spark, "sales_by_date_store" if name == "daily" else "sales_by_time_range_date_store_item")
        assert_same_rows(found.toPandas(), summary(lines).toPandas())


def test_gap_stream_equals_monthly_batch_gap(spark, sf0001, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    for path in _split_sales(sf0001, scratch_dir, 2):
        _arrive(path, inbox)
    star = jobs.read_inputs(spark, sf0001)
    result = upkeep.monthly_gap_stream(
        spark, inbox, os.path.join(scratch_dir, "pipeline"), star.item_detail, star.fact_inventory,
        file_glob="lines-*.parquet", max_files_per_trigger=1,
    )
    expected = monthly_assortment_gap(
        star.fact_sales, star.item_detail, star.fact_inventory, Period("2024-01-01", "2025-12-31")
    )
    assert_same_rows(result.toPandas(), expected.toPandas())


def test_gap_stream_reads_a_batch_once_and_its_store_days_once(spark, scratch_dir, monkeypatch):
    items = _table(spark, "item_detail", "item_code item_name category", ITEMS)
    stock = _table(spark, "fact_inventory", "sales_date store_id item_code order_quantity stock_quantity", STOCK)
    lines = _lines(spark, [
        *((f"T{k}", f"2025-01-{k % 28 + 1:02}", f"ST{k % 3}", "AB"[k % 2], 1, 5.0, 1.0) for k in range(80)),
        ("X", None, "ST1", "A", 1, 5.0, 1.0), ("Y", "2025-02-01", None, "A", 1, 5.0, 1.0), ("Z", "2025-01-02", "ST8", None, 1, 5.0, 1.0),
    ])
    wh, sent, reads, landed = Warehouse(scratch_dir), os.path.join(scratch_dir, "sent"), *(spark.sparkContext.accumulator(0) for _ in range(2))
    lines.where("sales_quantity > 1").write.parquet(sent)
    stored = upkeep.landed_lines
    monkeypatch.setattr(upkeep, "landed_lines", lambda *where: _counted(stored(*where), landed))
    for batch_id, batch in enumerate((spark.read.parquet(sent), lines.where("sales_date is null or store_id is null"), _counted(lines, reads))):
        upkeep.refresh_monthly_gap(wh, items, stock, 10, "best", batch, batch_id)
    assert 83 <= reads.value < 2 * 83  # once, and a few lines to see that there are any
    assert landed.value <= 3 * (83 + 2)  # for the store-days, the items and the stores' sales of the best sellers
    expected = monthly_assortment_gap(lines, items, stock, Period.month(2025, 1))
    assert_same_rows(wh.read(spark, "missing_item_monthly").toPandas(), expected.toPandas())


def test_load_keeps_every_row_and_describes_the_table(spark, sf0001, scratch_dir):
    loaded = jobs.load_fact_sales(spark, sf0001, warehouse=scratch_dir)
    raw = jobs.read_table(spark, sf0001, "fact_sales")
    assert_same_rows(loaded.toPandas(), raw.toPandas())
    again = jobs.load_fact_sales(spark, sf0001, warehouse=scratch_dir)
    assert again.count() == raw.count()
    described = Warehouse(scratch_dir).describe(spark, "fact_sales")
    assert described["partitioned_by"] == ["sales_date"]
    assert described["columns"]["ticket_id"]


def test_publish_refuses_nulls_and_publishes_clean_tables(spark, sf0001, scratch_dir):
    report = jobs.publish_star(spark, sf0001, warehouse=scratch_dir).collect()
    assert len(report) == 6 and not any(r.published for r in report)
    assert not os.path.exists(os.path.join(scratch_dir, "star", "_published.json"))

    star = jobs.read_inputs(spark, sf0001)
    clean_sales = star.fact_sales.dropna(subset=["sales_date", "store_id", "item_code", "sales_quantity",
                                                 "sales_amount", "profit"])
    tables = {
        "store_detail": star.store_detail,
        "item_detail": star.item_detail,
        "fact_sales": clean_sales,
        "fact_inventory": star.fact_inventory,
        "sales_by_date_store": daily_store_summary(clean_sales),
        "sales_by_time_range_date_store_item": item_time_summary(clean_sales),
    }
    result = loads.publish_star(Warehouse(scratch_dir), tables)
    assert result.published and all(r.published for r in result.report.collect())
    with open(os.path.join(scratch_dir, "star", "_published.json")) as f:
        assert sorted(json.load(f)) == sorted(tables)


def test_quarantine_splits_the_input_exactly(spark, sf0001, scratch_dir):
    star = jobs.read_inputs(spark, sf0001)
    accepted, quarantined = loads.quarantine_sales_lines(
        Warehouse(scratch_dir), star.fact_sales, star.store_detail, star.item_detail
    )
    both = accepted.unionByName(quarantined.drop("reason"))
    assert_same_rows(both.toPandas(), star.fact_sales.toPandas())


def test_rerun_of_one_month_replaces_only_that_month(spark, sf0001, scratch_dir):
    from pyspark.sql import functions as F

    from tillroll.functions.period import Period

    year = jobs.assortment_gap_by_month(spark, sf0001, warehouse=scratch_dir)
    before = {r.from_date: r["count"] for r in year.groupBy("from_date").count().collect()}
    feb = jobs.assortment_gap_by_month(spark, sf0001, period=Period.month(2025, 2), warehouse=scratch_dir)
    assert feb.select("from_date").distinct().collect()[0][0].month == 2
    saved = Warehouse(scratch_dir).read(spark, "missing_item_monthly")
    after = {r.from_date: r["count"] for r in saved.groupBy("from_date").count().collect()}
    assert after == before
    assert saved.where(F.month("from_date") == 2).count() == before[feb.first().from_date]
