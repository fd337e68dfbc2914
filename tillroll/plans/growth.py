"""Year-over-year growth explained: by cause per store, and by every store and item attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cents, from_cents, growth_pct, pct, ratio
from tillroll.functions.period import Period
from tillroll.operators.dimensions import item_attributes, store_attributes
from tillroll.operators.summaries import Summaries

STORE_ATTRIBUTES = ("zone", "profile", "subprofile")
ITEM_ATTRIBUTES = ("group_item", "category", "sub_category")


def _both(value, current: Period, prior: Period, name: str) -> list:
    """Sums of ``value`` in the current period (``name``_1) and in the prior one (``name``_0)."""
    part = lambda period: F.coalesce(F.sum(F.when(period.contains("sales_date"), value)), F.lit(0))
    return [part(current).alias(f"{name}_1"), part(prior).alias(f"{name}_0")]


def growth_bridge(summaries: Summaries, current: Period, prior: Period) -> DataFrame:
    """Each store's change in sales as a sum of effects: opening or closing, trading days, receipts per day
    and sales per receipt. Each effect changes one factor, after those before it, so nothing is left over."""
    summaries = summaries.within(current, prior)
    activity = summaries.daily.groupBy("store_id").agg(
        *_both(F.lit(1), current, prior, "days"), *_both(F.col("total_transaction_count"), current, prior, "tickets")
    )
    sales = summaries.items.groupBy("store_id").agg(*_both(cents("sales_amount"), current, prior, "cents"))
    status = F.when(F.col("days_0") == 0, "new").when(F.col("days_1") == 0, "closed").otherwise("comparable")
    effect = lambda value: F.when(F.col("status") == "comparable", value).otherwise(F.lit(0.0))
    now, before = F.col("sales_amount"), F.col("sales_amount_prior")
    of = lambda a, b: ratio(F.col(a), F.col(b))
    return (
        activity.join(sales, "store_id", "left").withColumns({
            "status": status, "sales_amount": from_cents(F.coalesce("cents_1", F.lit(0))),
            "sales_amount_prior": from_cents(F.coalesce("cents_0", F.lit(0))),
        })
        .withColumn("sales_change", from_cents(F.coalesce(F.col("cents_1") - F.col("cents_0"), F.lit(0))))
        .select(
            "store_id", "status", "sales_amount", "sales_amount_prior", "sales_change",
            F.when(F.col("status") == "comparable", F.lit(0.0)).otherwise(F.col("sales_change")).alias("network_effect"),
            effect((F.col("days_1") - F.col("days_0")) * ratio(before, F.col("days_0"))).alias("days_effect"),
            effect((of("tickets_1", "days_1") - of("tickets_0", "days_0")) * F.col("days_1") * ratio(before, F.col("tickets_0"))).alias("traffic_effect"),
            effect((ratio(now, F.col("tickets_1")) - ratio(before, F.col("tickets_0"))) * F.col("tickets_1")).alias("basket_effect"),
        )
    )


def growth_by_attribute(
    summaries: Summaries, store_detail: DataFrame, item_detail: DataFrame, current: Period, prior: Period,
) -> DataFrame:
    """Growth of every value of every store and item attribute beside the network's.

    The item summary is read once and reduced to one row per store and one per item; only those meet the
    store list and the catalogue. Store-days are those of the value's own stores, or the network's for items.
    ``contribution_pp`` adds up to the network's growth within each attribute.
    """
    summaries = summaries.within(current, prior)
    stores, items = store_attributes(store_detail, *STORE_ATTRIBUTES), item_attributes(item_detail, *ITEM_ATTRIBUTES)
    listed = lambda names: F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value")) for name in names])
    sales = (
        summaries.items.groupingSets([["store_id"], ["item_code"]], "store_id", "item_code")
        .agg(*_both(cents("sales_amount"), current, prior, "cents"))
        .join(stores, "store_id", "left").join(items, "item_code", "left")
        .select("cents_1", "cents_0", F.inline(F.when(F.col("store_id").isNotNull(), listed(STORE_ATTRIBUTES)).otherwise(listed(ITEM_ATTRIBUTES))))
        .withColumn("sold", F.lit(True))
    )
    per_store = summaries.daily.groupBy("store_id").agg(*_both(F.lit(1), current, prior, "days"))
    days = per_store.join(stores, "store_id", "left").select("days_1", "days_0", F.inline(listed(STORE_ATTRIBUTES)))
    network_days = lambda name: per_store.agg(F.sum(name)).scalar()
    rows = sales.unionByName(days, allowMissingColumns=True).groupBy("attribute", "value").agg(
        F.max("sold").alias("sold"), *[F.sum(c).alias(c) for c in ("cents_1", "cents_0", "days_1", "days_0")]
    ).where("sold")
    whole = Window.partitionBy("attribute")  # one row per value
    of_items = F.col("attribute").isin(*ITEM_ATTRIBUTES)
    return (
        rows.withColumns({
            "network": F.sum("cents_1").over(whole), "network_prior": F.sum("cents_0").over(whole),
            "storeday": F.when(of_items, network_days("days_1")).otherwise(F.col("days_1")),
            "storeday_prior": F.when(of_items, network_days("days_0")).otherwise(F.col("days_0")),
        })
        .withColumns({
            "sales_amount": from_cents("cents_1"), "sales_amount_prior": from_cents("cents_0"),
            "sales_growth_pct": growth_pct("cents_1", "cents_0"),
        })
        .withColumns({"bpsd": ratio("sales_amount", "storeday"), "bpsd_prior": ratio("sales_amount_prior", "storeday_prior")})
        .select(
            "attribute", "value", "sales_amount", "sales_amount_prior", "sales_growth_pct", "bpsd", "bpsd_prior",
            growth_pct("bpsd", "bpsd_prior").alias("bpsd_growth_pct"),
            pct(F.col("cents_1") - F.col("cents_0"), F.col("network_prior")).alias("contribution_pp"),
            (F.col("sales_growth_pct") - growth_pct("network", "network_prior")).alias("vs_network_pp"),
        )
    )
