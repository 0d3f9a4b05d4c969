"""salesgrid: monthly vehicle-sales series from fetched pages, image answers and PDF grids, on Spark.

The package turns landing tables of already-fetched documents into typed monthly facts,
merges them by natural key, checks them and exports them. Every step is a
``DataFrame -> DataFrame`` function; ``salesgrid.jobs`` wires them to the landing tables.
"""

__all__ = ["session"]
