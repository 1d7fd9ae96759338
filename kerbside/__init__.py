"""kerbside: Spark-native analytics for urban parking feeds.

The package turns raw landed JSON feeds of car park availability, tariffs,
season rates, rainfall, traffic incidents, attractions and public holidays
into typed tables, enriches every availability reading through space-time and
tariff-band joins, computes the dashboard aggregates, and trains, updates and
evaluates a linear utilisation model.  Every step is a DataFrame plan, so it
runs unchanged on a laptop or on a large cluster.

Layout:
    sources/    landed-table readers, JSON feed parsers, stored-table sinks
    functions/  Column expressions: projection, distances, parsing, regions
    operators/  table-to-table operators: cleaning, spatial joins, statistics
    plans/      composed jobs: features, dashboard, model, data quality
    streaming/  Structured Streaming ingest and live state
    jobs.py     one function per named job, taking (spark, landing_dir)
"""

__version__ = "0.1.0"
