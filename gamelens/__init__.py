"""gamelens: review analytics on Spark.

Scraped game reviews and a keyed-JSON game catalogue are landed as files, cleaned into a lake,
loaded into typed tables, deduplicated, joined into a month-partitioned review fact and
aggregated into a monthly per-game mart that answers questions about sentiment, activity and
the best-reviewed games.

Layout:
    functions/  column expressions (text cleaning, time parsing, keys, JSON text)
    operators/  DataFrame -> DataFrame building blocks (dedup, fact, mart, reports, ...)
    sources/    readers for landed files, the lake and the partitioned tables
    sinks/      writers for the lake, the typed tables and keyed tables
    plans/      the pipeline stages chained from sources, operators and sinks
    streaming/  Structured Streaming versions of the ingest and the mart
    jobs/       one callable per published query, taking (spark, data_dir)
"""

__all__ = ["schemas", "session"]
