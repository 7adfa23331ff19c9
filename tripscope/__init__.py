"""tripscope: taxi-trip analytics on Apache Spark.

The library is a set of lazy ``DataFrame -> DataFrame`` functions over one
trip table (a trip feed joined to a fare feed), grouped by what they do:

* ``tripscope.functions`` - column expressions shared by many reports
  (calendar parts, payment-code cleanup, speed, distance bands, CSV fields,
  point-in-polygon).
* ``tripscope.sources`` - readers and writers: the stored trip table, raw
  feed lines, zone polygons and single-file CSV reports.
* ``tripscope.operators`` - the reports, feed parsing and joining, zone
  assignment, clustering and the surcharge model.
* ``tripscope.plans`` - runnable jobs over a data folder: one function per
  report taking ``(spark, data_dir)``, the report-writing entry points and
  the monthly ingest.
* ``tripscope.streaming`` - the same reports and the feed ingest kept
  current with Structured Streaming.
"""

__version__ = "0.1.0"
