"""giftlens: market analytics for on-chain collectible tokens, built on Spark.

The package turns a raw token event feed, a transaction message log and a few
small lookup tables into clean tables and market data marts (daily volume,
marketplace share, wallet leaderboards, holder concentration, mint-to-sale
funnels, collection heat, whale heatmaps, anomaly signals, price overlays).

Layout:
    sources/    fixed schemas, readers, ingest jobs with quarantine
    functions/  column-level helpers (bucketing, safe division, calendar)
    operators/  DataFrame -> DataFrame transforms shared by the marts
    plans/      the marts and maintenance jobs, one function per output
    streaming/  Structured Streaming jobs over the event feed
"""

__all__ = ["config", "session"]
