"""geotally: Spark DataFrame jobs for word statistics over text corpora and
tag statistics over geotagged photo metadata.

The package is organised as

* ``functions``  column-level rules (splitting, decoding, parsing),
* ``sources``    readers for the landed tables and raw files, and text sinks,
* ``operators``  table-level DataFrame -> DataFrame transformations,
* ``plans``      named reports and batch jobs over a folder of tables,
* ``streaming``  Structured Streaming versions of the ingest and count jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
