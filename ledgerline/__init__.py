"""Spark-native jobs for a retail and brokerage event workload.

The library turns raw keyed logs (purchases, trades, news, customer names,
beer sales and order requests) into typed tables and derived feeds: strict
decoding with quarantine, card masking, department routing, time-bounded
purchase correlation, running reward points, share volumes and rankings,
trade sessions, as-of enrichment, currency conversion and order events.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so the same code plans as a batch job over a table or, where
Structured Streaming allows it, as a micro-batch query.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
