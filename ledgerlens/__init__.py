"""ledgerlens: business reporting on Spark.

Cleaning pipelines and reports for four domains -- retail order lines, an
online shop, workforce attrition and a cricket league -- written as
DataFrame-in, DataFrame-out functions over built-in Spark expressions, so the
same code runs on a laptop and on a cluster.

Layout:

* ``sources``   -- declared schemas, table readers, CSV and table sinks.
* ``functions`` -- scalar column expressions (exact rounding, day spans, ...).
* ``operators`` -- reusable relational building blocks (rates, shares, top-k,
  bins, histograms, distributed running sums and tiles, profiling).
* ``plans``     -- the domain reports, one function per report.
* ``streaming`` -- incremental versions of three daily reports.
* ``jobs``      -- one ``(spark, data_dir)`` entry point per report.
"""

__version__ = "0.1.0"
