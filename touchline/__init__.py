"""touchline: match analytics and result prediction on Apache Spark.

The library loads raw football match records and club rating histories,
profiles and validates them, fills missing ratings with point-in-time
lookups, stores the curated table as Parquet partitioned by country and
league, builds model features, trains and compares MLlib classifiers, and
summarises the logged training runs.

Every operator takes and returns DataFrames on the caller's own
SparkSession; only sinks and model fits trigger work.
"""

__version__ = "0.1.0"
