"""curate: turn raw order feeds into trusted analytics tables with Spark.

The package is organised by role:

- ``curate.functions``  column expressions (time text, amounts, statuses, days)
- ``curate.sources``    readers for database, API, file and columnar feeds
- ``curate.operators``  DataFrame-to-DataFrame steps: cleanse, quality, marts
- ``curate.sinks``      partitioned, catalog, compressed and compacted writes
- ``curate.plans``      end-to-end jobs over a folder of input tables
- ``curate.streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
