"""feedlens: trend analytics for polled story-and-comment feeds, on Spark.

A poller lands raw API responses; feedlens captures them into a raw log
(bronze), normalises them into story snapshots and first-seen comments
(silver), and computes trending keywords, story velocity and rising or falling
link domains (gold), each with a top-N ranking.  Every step is a DataFrame
function built from Spark's own expressions, so the same code runs as a batch
job, inside a Structured Streaming ``foreachBatch``, or over years of history.

Layout:

* ``feedlens.functions``  column expressions: JSON field access, tokens, domains
* ``feedlens.sources``    table readers with explicit schemas, streaming readers
* ``feedlens.operators``  DataFrame -> DataFrame building blocks
* ``feedlens.plans``      named jobs over a folder of tables, plus the store
* ``feedlens.streaming``  continuous capture, normalisation and running totals
"""

from feedlens.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
