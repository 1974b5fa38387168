"""orderloom: warehouse ETL and reporting for a wholesale importer, built on Spark.

The package reads raw extracts (orders, invoices, stock items, a JSON purchase
order feed), loads typed targets all or nothing, renders reports as JSON or XML
documents and keeps streaming aggregates current.  Every job is a composition
of DataFrame operations so that Catalyst plans it and executors run it.

Layout:
    sources/    reading extracts and the purchase order feed
    functions/  column expressions (JSON values, strict conversions, XML names)
    operators/  DataFrame -> DataFrame building blocks (totals, links, documents)
    plans/      write side: typed targets, atomic publishing, load plans
    streaming/  Structured Streaming jobs
    jobs/       runnable jobs: (spark, source_dir, **parameters) -> DataFrame
"""

__version__ = "0.1.0"
