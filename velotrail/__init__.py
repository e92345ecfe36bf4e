"""Spark-native trip analytics for monthly bike-share deliveries.

The package turns delivered trip files into a partitioned landing table, cleans
them into typed trips, keeps daily and per-station tables correct as months are
loaded or re-loaded, checks data quality and answers the ridership reports.
Every transformation is a lazy ``DataFrame -> DataFrame`` function; I/O lives at
the edges (``sources``, ``warehouse``) and the jobs in ``plans`` and
``streaming`` compose them.
"""

__all__ = ["schemas", "session"]
