"""marketpulse: e-commerce analytics on Spark.

Three data flows and the reports over them, expressed as DataFrame plans:

* app logs: parse, stamp, archive and route received logs, then count daily
  active devices, new devices and hourly activity;
* orders: turn the order database's change log into typed, masked orders and
  sum revenue by day and hour;
* sales search: publish the warehouse's daily sale table with search tokens,
  then answer keyword searches with BM25 ranking, paging and buyer shares.

Every transform is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in column expressions, so the same code serves batch queries
and Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
