"""Structured Streaming jobs.

The incremental jobs read a table as a stream (a folder of Parquet files, new
files arriving over time) and keep result tables current. Sinks are written
per micro-batch into a folder named after the batch id, replacing that folder
when a batch is re-run after a failure, and every job keeps a Spark checkpoint.
Together these make a restart neither lose nor repeat input.
"""
