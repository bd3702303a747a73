"""gridspread: half-hourly British electricity-market analytics on Apache Spark.

The package stages landed API feeds (system prices, generation by fuel,
demand forecasts), turns gas and carbon quote files into a gap-filled daily
dimension, and joins them into a fact table of wind share, fuel and carbon
costs and (clean) spark spreads.  Reports, data-quality gates, audits,
legacy-table migrations and streaming variants sit on top.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function so Catalyst can plan the whole chain; I/O happens only in
``gridspread.sources`` and ``gridspread.plans``.
"""

from gridspread.params import MarketConstants, DEFAULTS

__all__ = ["MarketConstants", "DEFAULTS"]
