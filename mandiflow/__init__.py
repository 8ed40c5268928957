"""mandiflow: crop-market observations to ML-ready feature tables, on Spark.

The library turns daily market price quotes (per market and commodity, with
the district's weather) into a fixed 32-column feature table: it enriches the
quotes with soil and crop lookups, derives agronomic and profitability
features, encodes six categorical columns and publishes the result as Parquet
and CSV.  Around that core it ingests each (day, district, commodity) once
against a ledger, decodes stored weather API responses and price report pages,
and offers streaming forms of the ingest and transform steps.

Packages:

* ``functions`` -- Column expressions (feature formulas, text, JSON, HTML).
* ``operators`` -- DataFrame -> DataFrame steps (joins, encoding, ledger...).
* ``sources``   -- readers and writers (tables, batch store, CSV, Parquet).
* ``plans``     -- end-to-end jobs composed from the operators.
* ``streaming`` -- Structured Streaming forms of the jobs.
* ``jobs``      -- one function per published query, taking (spark, tables_dir).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
