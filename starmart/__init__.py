"""starmart: a star-schema engine for retail sales on Apache Spark.

Raw point-of-sale exports and master files go in; customer, product, store
and date dimensions plus a sales fact with dense surrogate keys come out,
checked for nulls, duplicates and broken foreign keys, published as files or
catalog tables, and queried by analytic reports.

Packages:

* ``starmart.sources``   - readers and writers for the raw, staging and curated zones
* ``starmart.functions`` - column expressions (names, flags, money, dates)
* ``starmart.operators`` - reusable DataFrame operators (dense keys, lookups,
  first-row-per-key, quality checks, profiles)
* ``starmart.plans``     - the retail model: dimensions, fact, quality suite,
  analytic reports, refresh jobs, warehouse tables, incremental loads
* ``starmart.streaming`` - Structured Streaming ingest and running aggregates
"""

__version__ = "0.1.0"
