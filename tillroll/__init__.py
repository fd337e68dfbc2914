"""Retail sales and assortment analytics on Spark DataFrames.

The package turns point-of-sale receipt lines, a store list, a product
catalogue and stock snapshots into a date-partitioned star schema, computes
store-day KPIs that stay correct under product filters, and finds assortment
gaps: best sellers that an active store neither sold, stocked nor ordered.

Layout:

- ``functions``: column expressions (exact money sums, safe ratios, periods).
- ``sources``: table schemas, raw reads, the path-based warehouse.
- ``operators``: building blocks (dimensions, summaries, store-days,
  item velocity and ranks, inventory, quality checks, enrichment).
- ``plans``: end-to-end jobs (the gap family, KPI reports, loads).
- ``streaming``: incremental upkeep of the summaries and the monthly gap.
"""

from tillroll.functions.period import Period

__all__ = ["Period"]
