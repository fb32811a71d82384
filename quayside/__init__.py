"""Validated file ingestion with dead-lettering, built on Spark.

Carriers drop comma-delimited ``event_date,payload`` files into landing
folders.  This package reads them (in batch or as a stream), cleans and
splits every line, checks its field count and timestamp shape, appends the
good records to an existing table and writes everything that fails to
hourly dead-letter text files.  Every step is a DataFrame operator made of
Spark's built-in functions, so the same code serves batch and streaming.

Layout:

* ``quayside.functions`` -- column expressions (cleaning, splitting,
  timestamp checks, JSON rendering, path globs, time slots).
* ``quayside.operators`` -- DataFrame -> DataFrame steps (routing, sink
  checks, error lines, file selection, windows).
* ``quayside.sources`` -- batch and streaming readers of landed lines.
* ``quayside.sinks`` -- the destination table and the error files.
* ``quayside.streaming`` -- the streaming ingest and its windowing rules.
* ``quayside.plans`` -- whole jobs and reports over a folder of tables.
"""

__version__ = "0.1.0"
