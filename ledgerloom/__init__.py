"""ledgerloom: categorise card-account bank transactions with Spark.

The library loads landed statement pages into an append-only raw table,
refreshes merchant-category-code dictionaries and category rules, builds a
categorised staging table, keeps a review queue of transactions that need a
person's decision and applies those decisions in bulk.  Everything is a
``DataFrame -> DataFrame`` function; reading and writing happen at the edges.
"""

__all__ = ["session", "workspace", "schemas"]
