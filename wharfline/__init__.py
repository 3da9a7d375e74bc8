"""wharfline: incremental warehouse loading on Spark.

Landed customer and order CSV files become an append-only raw layer with row
lineage, a clean layer holding the latest version of every record, and a star
schema (customer, date, priority and market-segment dimensions around an order
fact).  Every step is a DataFrame transformation, so the same code runs as a
full rebuild, as an incremental catch-up over many load cycles, or inside a
Structured Streaming micro-batch.
"""

__all__ = ["schemas"]
