"""Marketplace analytics on Spark.

Supplier dashboards over nested orders, catalog search, cart pricing and
checkout, stock settlement, promotions, ratings, bulk merges of API requests and
throttled alerts -- each computed for every supplier, customer or product in one
distributed job.

Layout:

* ``sources``    -- reading snapshot tables under fixed schemas, typing JSON text
                    columns, deduplicating and typing the request log.
* ``functions``  -- column expressions shared by several operators.
* ``operators``  -- DataFrame-in, DataFrame-out operators.
* ``plans``      -- jobs: read a snapshot folder, run operators, return or write
                    results.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

DEFAULT_AS_OF = "2027-01-01 12:00:00"
