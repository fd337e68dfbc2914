"""The month-end run: from raw tables to the list of best sellers that each store should restock.

The steps depend on each other and each ends with tables written whole. Finished steps are recorded, so a
run that was stopped can go on after the last of them. Every step replaces what it wrote before; running it
again never adds rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.period import Period
from tillroll.operators.dimensions import item_attributes, store_attributes
from tillroll.operators.quality import classify_sales_lines
from tillroll.plans.assortment import BOUNDS, gap_parts, save_gap
from tillroll.plans.loads import QUARANTINE, PublishedStar, build_summaries
from tillroll.sources.files import join
from tillroll.sources.raw import Star
from tillroll.sources.schemas import MISSING_ITEM_MONTHLY, SALES_BY_DATE_STORE, SALES_BY_TIME_RANGE_DATE_STORE_ITEM
from tillroll.sources.versions import VersionLog
from tillroll.sources.warehouse import Warehouse


class MonthEnd:
    """One month-end run. ``resume`` goes on with a run of the same month that was stopped; it expects the
    same raw tables. A finished run is not resumed but done anew."""

    STEPS = ("accept", "summarise", "publish", "flag")

    def __init__(self, spark: SparkSession, warehouse: Warehouse, star: Star, period: Period, n: int = 10, resume: bool = False):
        self.spark, self.warehouse, self.star, self.period, self.n = spark, warehouse, star, period, n
        self.published = PublishedStar(warehouse)
        self.log = VersionLog(join(warehouse.root, "month_end", f"{period.from_date}_{period.to_date}"))
        last = self.log.latest(spark) if resume else None
        self.state = last[1] if last and len(last[1]["done"]) < len(self.STEPS) else {"done": []}
        if not self.state["done"]:
            self.state["staged"] = self.published.stage().root
        self.staged = Warehouse(self.state["staged"])

    def accept(self) -> None:
        """Split the receipt lines: accepted ones to the next version of the star, others to the quarantine."""
        lines = classify_sales_lines(self.star.fact_sales, self.star.store_detail, self.star.item_detail)
        self.staged.write(lines.where("reason is null").drop("reason"), "fact_sales")
        self.warehouse.write(lines.where("reason is not null"), QUARANTINE)

    def summarise(self) -> None:
        """Build both summaries from the accepted lines."""
        build_summaries(self.staged, self.staged.read(self.spark, "fact_sales"))

    def publish(self) -> None:
        """Publish all six tables together, or stop the run."""
        for table in ("store_detail", "item_detail", "fact_inventory"):
            self.staged.write(getattr(self.star, table), table)
        result = self.published.publish(self.spark, self.staged)
        if not result.published:
            bad = [f"{row.table_name} ({row.null_violations})" for row in result.report.where("null_violations > 0").collect()]
            raise ValueError(f"nothing was published; required values are missing in {', '.join(bad)}")
        self.state["version"] = result.version

    def flag(self) -> None:
        """Save the month's gap, computed from the published summaries."""
        tables = self.published.open(self.spark, self.state["version"])
        parts = gap_parts(
            tables[SALES_BY_TIME_RANGE_DATE_STORE_ITEM.name], tables["item_detail"], tables["fact_inventory"], self.period,
            n=self.n, daily=tables[SALES_BY_DATE_STORE.name],
        )
        save_gap(self.warehouse, parts.gap, [self.period.from_date])

    def run(self) -> DataFrame:
        """Take the steps that are open and return each store's missing best sellers with projected revenue."""
        for step in self.STEPS[len(self.state["done"]):]:
            getattr(self, step)()
            self.state["done"] = [*self.state["done"], step]
            self.log.commit(self.spark, self.state)
        return self.report()

    def report(self) -> DataFrame:
        """The saved gap's missing items with the store's zone, the item's name and the projected revenue."""
        tables = self.published.open(self.spark, self.state["version"])
        saved = self.warehouse.read(self.spark, MISSING_ITEM_MONTHLY.name).where(
            (F.col("from_date") == F.lit(self.period.from_date)) & (F.col("to_date") == F.lit(self.period.to_date))
        )
        days = tables[SALES_BY_DATE_STORE.name].where(self.period.contains("sales_date")).groupBy("store_id").agg(
            F.count(F.lit(1)).alias("storeday")
        )
        return (
            saved.where("missing_item = 'missing'").join(days, "store_id")
            .join(store_attributes(tables["store_detail"], "zone"), "store_id", "left")
            .join(item_attributes(tables["item_detail"], "item_name"), "item_code", "left")
            .select(*BOUNDS, "store_id", "zone", "category", "rank", "item_code", "item_name", "bpsd", "storeday",
                    (F.col("bpsd") * F.col("storeday")).alias("uplift"))
        )
