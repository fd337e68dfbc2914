"""Fixed schemas, descriptions and layouts of the warehouse tables.

Each table has an explicit ``StructType`` whose fields carry a ``comment``
in their metadata, the columns its loading job requires to be non-null, the
column it is partitioned by (one folder per trading day) and the columns that
rows are clustered on within a partition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, D, L, F64 = T.StringType(), T.DateType(), T.LongType(), T.DoubleType()


def _f(name: str, dtype: T.DataType, comment: str) -> T.StructField:
    return T.StructField(name, dtype, True, metadata={"comment": comment})


@dataclass(frozen=True)
class TableSpec:
    name: str
    description: str
    schema: T.StructType
    required: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)
    ordered: bool = False  # rows stay in layout order across the files of a partition

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


STORE_DETAIL = TableSpec(
    "store_detail",
    "Store dimension: one row per store as sent, with zone, catchment profile and trading dates.",
    T.StructType([
        _f("store_id", S, "Store key"),
        _f("storename", S, "Display name"),
        _f("zone", S, "Region of the store"),
        _f("profile", S, "Catchment type of the site"),
        _f("subprofile", S, "Finer site type; optional"),
        _f("openstoredate", D, "First trading day"),
        _f("closestoredate", D, "Last trading day; null while open"),
    ]),
    required=("store_id", "storename", "zone", "profile", "openstoredate"),
    cluster_by=("zone", "profile"),
    key=("store_id",),
)

ITEM_DETAIL = TableSpec(
    "item_detail",
    "Product catalogue at SKU level: hierarchy group_item > category > sub_category > item_code, price, cost and shelf dates.",
    T.StructType([
        _f("item_code", S, "SKU"),
        _f("item_name", S, "Name with brand and pack size"),
        _f("group_item", S, "Top tier of the product hierarchy"),
        _f("category_code", S, "Code of the category"),
        _f("category", S, "Second tier of the product hierarchy"),
        _f("sub_category_code", S, "Code of the sub-category"),
        _f("sub_category", S, "Third tier of the product hierarchy; optional"),
        _f("unit_price", F64, "Shelf price at catalogue time"),
        _f("unit_cost", F64, "Unit cost"),
        _f("on_shelf_date", D, "Listing date"),
        _f("off_shelf_date", D, "Delisting date; null while listed"),
    ]),
    required=("item_code", "item_name", "group_item", "category"),
    cluster_by=("group_item", "category"),
    key=("item_code",),
)

FACT_SALES = TableSpec(
    "fact_sales",
    "Point-of-sale fact: one row per receipt line; a receipt is (sales_date, store_id, ticket_id).",
    T.StructType([
        _f("ticket_id", S, "Receipt number; restarts each store-day"),
        _f("time_range", S, "Time block of the day"),
        _f("sales_date", D, "Trading day"),
        _f("store_id", S, "Selling store"),
        _f("item_code", S, "SKU sold"),
        _f("payment", S, "Payment method"),
        _f("sales_quantity", L, "Units; negative for a return"),
        _f("sales_amount", F64, "Net sales after discount; negative for a return"),
        _f("profit", F64, "sales_amount minus units times cost"),
    ]),
    required=("ticket_id", "sales_date", "store_id", "item_code",
              "sales_quantity", "sales_amount", "profit"),
    partition_by=("sales_date",),
    cluster_by=("store_id", "item_code"),
)

FACT_INVENTORY = TableSpec(
    "fact_inventory",
    "Stock snapshots per snapshot day, store and SKU.",
    T.StructType([
        _f("sales_date", D, "Snapshot day"),
        _f("store_id", S, "Store"),
        _f("item_code", S, "SKU"),
        _f("order_quantity", L, "Units on order"),
        _f("stock_quantity", L, "Units on hand"),
    ]),
    required=("sales_date", "store_id", "item_code"),
    partition_by=("sales_date",),
    cluster_by=("store_id", "item_code"),
    key=("sales_date", "store_id", "item_code"),
    defaults={"order_quantity": 0, "stock_quantity": 0},
)

SALES_BY_DATE_STORE = TableSpec(
    "sales_by_date_store",
    "Daily store summary: net sales and distinct receipts per trading day and store.",
    T.StructType([
        _f("sales_date", D, "Trading day"),
        _f("store_id", S, "Store"),
        _f("total_sales_amount", F64, "Net sales of the store-day"),
        _f("total_transaction_count", L, "Distinct receipts of the store-day"),
    ]),
    required=("sales_date", "store_id", "total_sales_amount", "total_transaction_count"),
    partition_by=("sales_date",),
    cluster_by=("store_id",),
    key=("sales_date", "store_id"),
)

SALES_BY_TIME_RANGE_DATE_STORE_ITEM = TableSpec(
    "sales_by_time_range_date_store_item",
    "Item summary: units, net sales and profit per trading day, store, SKU and time block.",
    T.StructType([
        _f("sales_date", D, "Trading day"),
        _f("store_id", S, "Store"),
        _f("item_code", S, "SKU"),
        _f("time_range", S, "Time block; null is its own group"),
        _f("sales_quantity", L, "Units"),
        _f("sales_amount", F64, "Net sales"),
        _f("profit", F64, "Profit"),
    ]),
    required=("sales_date", "store_id", "item_code", "sales_quantity", "sales_amount", "profit"),
    partition_by=("sales_date",),
    cluster_by=("store_id", "item_code"),
    key=("sales_date", "store_id", "item_code", "time_range"),
)

SALES_TICKETS_BY_DATE_CATEGORY = TableSpec(
    "sales_tickets_by_date_category",
    "Receipt summary: sums and a mergeable sketch of the distinct receipts per trading day and category.",
    T.StructType([
        _f("sales_date", D, "Trading day"),
        _f("category", S, "Item category; null for unknown items"),
        _f("sales_quantity", L, "Units"),
        _f("sales_amount", F64, "Net sales"),
        _f("tickets", T.BinaryType(), "HyperLogLog sketch of the receipts that touch the category"),
    ]),
    required=("sales_date", "tickets"),
    cluster_by=("sales_date",),
    key=("sales_date", "category"),
)

MISSING_ITEM_MONTHLY = TableSpec(
    "missing_item_monthly",
    "Assortment gap: per period, active store and top-ranked item, whether the store sold, stocked or ordered it.",
    T.StructType([
        _f("from_date", D, "First day of the period"),
        _f("to_date", D, "Last day of the period"),
        _f("store_id", S, "Active store"),
        _f("category", S, "Item category"),
        _f("rank", L, "Rank of the item in its category"),
        _f("item_code", S, "Top-ranked SKU"),
        _f("bpsd", F64, "Network sales per store-day of the item"),
        _f("sales_amount", F64, "The store's period sales of the item"),
        _f("order_quantity", L, "Units on order summed over the period's snapshots"),
        _f("stock_quantity", L, "Largest stock on hand over the period's snapshots"),
        _f("missing_item", S, "'missing' when the store neither sold, stocked nor ordered it"),
    ]),
    required=("from_date", "to_date", "store_id", "item_code"),
    partition_by=("from_date",),
    cluster_by=("to_date", "store_id"),
    key=("from_date", "to_date", "store_id", "item_code"),
    ordered=True,
)

INPUT_TABLES = {t.name: t for t in (STORE_DETAIL, ITEM_DETAIL, FACT_SALES, FACT_INVENTORY)}
SUMMARY_TABLES = {t.name: t for t in (SALES_BY_DATE_STORE, SALES_BY_TIME_RANGE_DATE_STORE_ITEM)}
STAR_TABLES = {**INPUT_TABLES, **SUMMARY_TABLES}
ALL_TABLES = {**STAR_TABLES, **{t.name: t for t in (SALES_TICKETS_BY_DATE_CATEGORY, MISSING_ITEM_MONTHLY)}}
