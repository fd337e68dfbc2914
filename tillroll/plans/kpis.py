"""Store-day KPIs with filters that keep the denominator honest.

All seven KPIs come from one call, ``kpis``. The kind of a column decides
where a filter or grouping applies:

============  ===========  ===========  ==================
kind          numerator    store-days   receipt metrics
============  ===========  ===========  ==================
date          applies      applies      allowed
store         applies      applies      allowed
item          applies      ignored      refused
time block    applies      ignored      refused
============  ===========  ===========  ==================

So an item or time-block filter never shrinks the store-days: a store that
sold none of the filtered items still has its days, and its sales are 0.
Receipt counts by item attribute need raw lines and are offered separately
by ``item_ticket_kpis``.

Plan shape: raw lines are aggregated once to the store-day grain (exact
cent sums, conditional on the item and time-block filters, and the distinct
receipts of the store-day, which is exact because ticket numbers restart
every store-day). Store-days and receipts then add up across stores and
dates. When the grouping has item or time-block columns, the numerator is a
second aggregate at that grain, joined to the store-day side on the store
and date keys only (null-safe), so each store-day counts once per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.joins import join_null_safe
from tillroll.functions.metrics import ALL_KPIS, RECEIPT_KPIS, with_kpis
from tillroll.functions.money import cents, from_cents, ratio
from tillroll.functions.period import Period
from tillroll.operators.dimensions import ITEM_ATTRIBUTES, STORE_ATTRIBUTES, current_items, current_stores
from tillroll.operators.store_days import lifespan_days_expr
from tillroll.sources.raw import trading_lines

DATE_KEYS = ("sales_date", "month", "year")
STORE_KEYS = ("store_id", *STORE_ATTRIBUTES)
ITEM_KEYS = ("item_code", *ITEM_ATTRIBUTES)
BLOCK_KEYS = ("time_range", "payment")
METHODS = ("observed", "lifespan")
TOTALS = ("sales_amount", "sales_quantity", "profit", "storeday", "tickets")


def key_kind(name: str) -> str:
    if name in DATE_KEYS:
        return "date"
    if name in STORE_KEYS:
        return "store"
    if name in ITEM_KEYS:
        return "item"
    if name in BLOCK_KEYS:
        return "block"
    raise ValueError(f"cannot group KPIs by {name!r}")


def _date_keys(date_col: str, keys) -> dict[str, Column]:
    out = {}
    if "month" in keys:
        out["month"] = F.trunc(F.col(date_col), "month")
    if "year" in keys:
        out["year"] = F.year(F.col(date_col))
    return out


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).alias(c)


def kpis(
    fact_sales: DataFrame,
    period: Period,
    *,
    store_detail: DataFrame | None = None,
    item_detail: DataFrame | None = None,
    by=(),
    metrics=None,
    store_filter: Column | None = None,
    item_filter: Column | None = None,
    time_ranges=None,
    method: str = "observed",
    null_items: bool = False,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Totals and KPIs per ``by`` group.

    With ``daily``, the daily store summary, ``fact_sales`` is the item summary and no receipt line is read:
    store-days and receipts come from the first, sales from the second. Payment methods and lines without an
    item are in neither, so these need receipt lines.

    ``store_filter`` and ``item_filter`` are predicates on the store list
    and the catalogue (evaluated on their one-row-per-key reductions);
    ``time_ranges`` lists the time blocks kept. ``method`` picks observed
    (days with a line) or lifespan (open days) store-days. ``null_items``
    counts lines with a null item code in the null item group when the
    grouping has item attributes.

    Output: the ``by`` columns, sales_amount, sales_quantity, profit,
    storeday, tickets (when allowed), then the metrics.
    """
    by = list(by)
    kinds = {k: key_kind(k) for k in by}
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}")
    item_by = [k for k in by if kinds[k] in ("item", "block")]
    den_keys = [k for k in by if kinds[k] in ("date", "store")]
    sliced = bool(item_by) or item_filter is not None or time_ranges is not None
    if metrics is None:
        metrics = [m for m in ALL_KPIS if not (sliced and m in RECEIPT_KPIS)]
    metrics = list(metrics)
    receipts_asked = any(m in RECEIPT_KPIS for m in metrics)
    if sliced and receipts_asked:
        raise ValueError(
            "receipt metrics (tickets, tcpsd, ta, ut) are not offered for item or time-block "
            "filters or groupings; use item_ticket_kpis for receipts by item attribute"
        )
    store_cols = [k for k in den_keys if kinds[k] == "store" and k != "store_id"]
    if (store_cols or store_filter is not None or method == "lifespan") and store_detail is None:
        raise ValueError("store_detail is needed for store attributes, store filters or lifespan days")
    item_cols = [k for k in item_by if kinds[k] == "item" and k != "item_code"]
    if (item_cols or item_filter is not None) and item_detail is None:
        raise ValueError("item_detail is needed for item attributes or item filters")

    if daily is not None and (null_items or "payment" in by):
        raise ValueError("payment methods and lines without an item need receipt lines, not summaries")

    lines = trading_lines(fact_sales, period)
    stores = None
    if store_detail is not None:
        stores = current_stores(store_detail)
        if store_filter is not None:
            stores = stores.where(store_filter)

    # numerator condition: which lines count towards sales, units and profit
    conds = []
    if item_filter is not None:
        ok = current_items(item_detail).where(item_filter).select("item_code").withColumn("__item_ok", F.lit(True))
        lines = lines.join(ok, "item_code", "left")
        conds.append(F.col("__item_ok").isNotNull())
    if time_ranges is not None:
        conds.append(F.col("time_range").isin(list(time_ranges)))
    if not (null_items and item_cols):
        conds.append(F.col("item_code").isNotNull())
    num_cond = reduce(lambda a, b: a & b, conds) if conds else F.lit(True)

    def with_store_cols(df: DataFrame) -> DataFrame:
        """Apply the store filter and attach store columns to an aggregate
        keyed by store_id: the store list grows with the data, so it is
        joined only after lines are reduced to at most one row per store and
        day (or store, date key and item key), never to raw lines."""
        if store_filter is not None:
            return df.join(stores.select("store_id", *store_cols), "store_id", "inner")
        if store_cols:
            return df.join(stores.select("store_id", *store_cols), "store_id", "left")
        return df

    # store-day aggregate: one shuffle of the raw lines, or the daily summary as it is
    day_sums = [] if item_by else [
        F.sum(F.when(num_cond, cents("sales_amount"))).alias("sales_cents"),
        F.sum(F.when(num_cond, F.col("sales_quantity"))).alias("sales_quantity"),
        F.sum(F.when(num_cond, cents("profit"))).alias("profit_cents"),
    ]
    if daily is None:
        store_day = lines.groupBy("store_id", "sales_date").agg(F.count_distinct("ticket_id").alias("tickets"), *day_sums)
    else:
        store_day = trading_lines(daily, period).select("store_id", "sales_date", F.col("total_transaction_count").alias("tickets"))
        if day_sums:
            store_day = store_day.join(lines.groupBy("store_id", "sales_date").agg(*day_sums), ["store_id", "sales_date"], "left")
    store_day = with_store_cols(store_day).withColumns(_date_keys("sales_date", den_keys))

    sums = [_sum0("sales_cents"), _sum0("sales_quantity"), _sum0("profit_cents")]
    if method == "observed":
        den = store_day.groupBy(*den_keys).agg(
            F.count(F.lit(1)).alias("storeday"), _sum0("tickets"), *([] if item_by else sums)
        )
    else:
        den = _lifespan_days(stores, period, den_keys, store_cols)
        if not item_by:
            num = store_day.groupBy(*den_keys).agg(_sum0("tickets"), *sums)
            den = (join_null_safe(den, num, den_keys, "left") if den_keys else den.join(num)).fillna(
                0, ["tickets", "sales_cents", "sales_quantity", "profit_cents"]
            )

    if item_by:
        num_lines = lines.where(num_cond)
        if item_cols:
            num_lines = num_lines.join(
                current_items(item_detail).select("item_code", *item_cols), "item_code", "left"
            )
        num_lines = num_lines.withColumns(_date_keys("sales_date", den_keys))
        date_keys = [k for k in den_keys if kinds[k] == "date"]
        per_store = num_lines.groupBy("store_id", *date_keys, *item_by).agg(
            F.sum(cents("sales_amount")).alias("sales_cents"),
            F.sum("sales_quantity").alias("sales_quantity"),
            F.sum(cents("profit")).alias("profit_cents"),
        )
        num = with_store_cols(per_store).groupBy(*den_keys, *item_by).agg(
            F.sum("sales_cents").alias("sales_cents"),
            F.sum("sales_quantity").alias("sales_quantity"),
            F.sum("profit_cents").alias("profit_cents"),
        )
        if den_keys:
            out = join_null_safe(num, den.select(*den_keys, "storeday"), den_keys, "inner")
        else:
            out = num.withColumn("storeday", den.select("storeday").scalar())
        out = out.fillna(0, ["sales_cents", "sales_quantity", "profit_cents"])
    else:
        out = den

    out = out.withColumns({
        "sales_amount": from_cents("sales_cents"),
        "profit": from_cents("profit_cents"),
        "sales_quantity": F.col("sales_quantity").cast("long"),
        "storeday": F.col("storeday").cast("long"),
    })
    totals = ["sales_amount", "sales_quantity", "profit", "storeday"]
    if not sliced:
        out = out.withColumn("tickets", F.col("tickets").cast("long"))
        totals.append("tickets")
    return with_kpis(out.select(*by, *totals), metrics).select(*by, *totals, *metrics)


def _lifespan_days(stores: DataFrame, period: Period, den_keys, store_cols) -> DataFrame:
    """Open days per denominator group; days are expanded only for date keys."""
    days = stores.select(
        "store_id", *store_cols,
        F.greatest(F.col("openstoredate"), F.lit(period.from_date)).alias("__first"),
        F.least(F.coalesce("closestoredate", F.lit(period.to_date)), F.lit(period.to_date)).alias("__last"),
        lifespan_days_expr(F.col("openstoredate"), F.col("closestoredate"), period).alias("__days"),
    )
    if any(k in DATE_KEYS for k in den_keys):
        days = (
            days.where(F.col("__days") > 0)
            .withColumn("sales_date", F.explode(F.sequence("__first", "__last")))
            .withColumns(_date_keys("sales_date", den_keys))
            .withColumn("__days", F.lit(1))
        )
    return days.groupBy(*den_keys).agg(F.sum("__days").alias("storeday"))


def item_ticket_kpis(
    fact_sales: DataFrame,
    item_detail: DataFrame | None,
    period: Period,
    *,
    by=("category",),
    approx: bool = False,
    rsd: float = 0.01,
) -> DataFrame:
    """Receipt KPIs per item attribute (or payment / time block) from raw lines.

    A receipt is (sales_date, store_id, ticket_id) and counts once in every
    group it touches, so counts do not add across groups. Sales and units
    cover the group's lines only; store-days are the network's, unchanged by
    the grouping. Lines with a null item code form the null item group.

    Exact counts aggregate lines to (receipt, group) first, a shuffle keyed
    by receipt; ``approx=True`` counts with mergeable HyperLogLog sketches in
    one pass instead (relative standard deviation ``rsd``).
    """
    by = list(by)
    lines = trading_lines(fact_sales, period)
    item_cols = [k for k in by if key_kind(k) == "item" and k != "item_code"]
    for k in by:
        if key_kind(k) in ("date", "store"):
            raise ValueError(f"{k!r} is a store or date key; use kpis() for receipts by store or date")
    if item_cols:
        lines = lines.join(current_items(item_detail).select("item_code", *item_cols), "item_code", "left")
    receipt = F.struct("sales_date", "store_id", "ticket_id")
    storeday = (
        trading_lines(fact_sales, period).agg(F.count_distinct("store_id", "sales_date")).scalar()
    )
    if approx:
        agg = lines.groupBy(*by).agg(
            F.approx_count_distinct(receipt, rsd).alias("tickets"),
            F.sum(cents("sales_amount")).alias("sales_cents"),
            F.sum("sales_quantity").alias("sales_quantity"),
        )
    else:
        per_receipt = lines.groupBy(*by, "sales_date", "store_id", "ticket_id").agg(
            F.sum(cents("sales_amount")).alias("sales_cents"),
            F.sum("sales_quantity").alias("sales_quantity"),
        )
        agg = per_receipt.groupBy(*by).agg(
            F.count(F.lit(1)).alias("tickets"),
            F.sum("sales_cents").alias("sales_cents"),
            F.sum("sales_quantity").alias("sales_quantity"),
        )
    out = agg.select(
        *by,
        F.col("tickets").cast("long").alias("tickets"),
        from_cents("sales_cents").alias("sales_amount"),
        F.col("sales_quantity").cast("long").alias("sales_quantity"),
        storeday.cast("long").alias("storeday"),
    )
    return out.withColumns({
        "bpsd": ratio("sales_amount", "storeday"),
        "tcpsd": ratio("tickets", "storeday"),
        "ta": ratio("sales_amount", "tickets"),
        "ut": ratio("sales_quantity", "tickets"),
    })


def kpis_approx(fact_sales: DataFrame, period: Period, rsd: float = 0.005) -> DataFrame:
    """Network KPIs in one pass: exact sums, sketched distinct counts.

    Store-days and receipts are counted with HyperLogLog sketches that merge
    across partitions, so the job is a single scan with no distinct shuffle.
    """
    lines = trading_lines(fact_sales, period)
    item_ok = F.col("item_code").isNotNull()
    out = lines.agg(
        F.coalesce(F.sum(F.when(item_ok, cents("sales_amount"))), F.lit(0)).alias("sales_cents"),
        F.coalesce(F.sum(F.when(item_ok, F.col("sales_quantity"))), F.lit(0)).cast("long").alias("sales_quantity"),
        F.coalesce(F.sum(F.when(item_ok, cents("profit"))), F.lit(0)).alias("profit_cents"),
        F.approx_count_distinct(F.struct("store_id", "sales_date"), rsd).cast("long").alias("storeday"),
        F.approx_count_distinct(F.struct("sales_date", "store_id", "ticket_id"), rsd).cast("long").alias("tickets"),
    ).withColumns({"sales_amount": from_cents("sales_cents"), "profit": from_cents("profit_cents")})
    return with_kpis(out.select(*TOTALS), ALL_KPIS)
