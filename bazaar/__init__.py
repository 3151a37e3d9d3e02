"""bazaar: an online-marketplace sales warehouse on Apache Spark.

The package reads eight marketplace feeds (customers, sellers, products,
category translations, order headers, order items, payments and reviews),
checks their keys, widths, nulls and timestamp texts, loads them into a star
schema of seven dimensions and four facts, and answers revenue, category,
retention and customer-behaviour questions over them.  Every operator is an
ordinary DataFrame-to-DataFrame function, so Catalyst plans the whole job.

Layout:

* ``bazaar.schemas``      -- declared feed schemas, widths, keys and required columns
* ``bazaar.sources``      -- Parquet and CSV readers and writers for the feeds
* ``bazaar.functions``    -- column expressions: timestamp parsing, day keys, dense keys
* ``bazaar.operators``    -- dimensions, facts, quality checks, analyses, generators
* ``bazaar.plans``        -- jobs of ``(spark, feeds_dir)`` that compose the operators
* ``bazaar.streaming``    -- Structured Streaming ingestion and rolling aggregates
"""

__all__ = ["schemas", "session"]
