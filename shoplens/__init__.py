"""shoplens: online-shop and warehouse-sensor analytics on Apache Spark.

The package turns the raw order, customer, product and sensor tables of an
online shop into a partitioned star schema, the reports built on it, the
dashboard document and live streams. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans it and the work is spread over the cluster.

Sub-packages:

* ``functions`` – exact money arithmetic, alert rules, discount bands and
  strict text parsing, as reusable Column expressions.
* ``sources`` – readers and writers of the source tables, CSV staging and
  the landed order feed.
* ``operators`` – the reports: sales, customers, sensors, dashboard and
  data quality.
* ``plans`` – jobs over a folder of source tables: loading the star schema,
  statistics, keyed updates, incremental loads, the load log, the JSON
  dashboard document and one runnable job per report.
* ``streaming`` – Structured Streaming versions of the 5-minute revenue
  report and the sensor alert feed.
"""

__version__ = "0.1.0"
