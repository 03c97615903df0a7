"""sluice: incremental lakehouse ingestion on Spark.

Dated CSV deliveries land in day folders. sluice parses them, cleans and
enriches each row, upserts the rows into a current-state table (slowly
changing dimension, type 1) whose schema grows with the data, publishes one
curated Parquet partition per day and loads each day into a warehouse table
exactly once. Every step is a DataFrame operator built from Spark's own
functions, so Catalyst plans the whole job.
"""

from sluice.config import SalesRules, SALES

__all__ = ["SalesRules", "SALES"]
