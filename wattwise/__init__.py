"""wattwise: hourly power-market analytics on Spark.

The package cleans raw generation and day-ahead price exports, flattens
cross-border flow documents into hourly exports and imports, joins the three
into a partitioned hourly market fact, and derives hourly, daily and
share/price marts plus the reports that read them.

Layout:

* ``functions`` -- column expressions (number parsing, rounding, labels,
  calendar parts, header names).
* ``sources`` -- readers and writers (raw tables, Parquet, CSV, the
  partitioned fact, the flow history).
* ``operators`` -- DataFrame-to-DataFrame steps (cleaning, flows, market
  layers, reports, data-quality checks, export diagnostics).
* ``plans`` -- composed jobs: the stored model layers and one entry point
  per report, each taking ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming jobs over landed flow responses
  and price exports.
"""

__version__ = "0.1.0"
