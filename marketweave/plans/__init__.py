"""Jobs: each reads a snapshot folder, runs operators and returns the result.

Every job takes ``(spark, root)`` where ``root`` is a folder holding one Parquet
file per table (``users.parquet``, ``requests.parquet`` ...). Jobs that change
state also accept an ``out`` folder and then write the new snapshot tables there.
Modules that can state their result in SQL carry it as a ``*_SQL`` constant,
written for DuckDB over views named like the tables.
"""
