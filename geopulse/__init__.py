"""geopulse: geo-located rating events on Spark, as tables and as streams.

The library turns raw rating feeds into city-tagged messages with a distributed
point-in-polygon join, counts them per city in event-time windows, raises
deduplicated threshold alerts, lands the count changelog in date-partitioned
tables and serves "latest value" queries. Every step is a DataFrame operator;
the jobs in :mod:`geopulse.plans` and :mod:`geopulse.streaming` compose them.
"""

__version__ = "0.1.0"
