"""tidepool: batch and streaming analytics over social, spatial, clustering,
review and text tables, written as composable Spark DataFrame operators.

Every operator takes and returns DataFrames and leaves physical planning to
Catalyst; jobs under ``tidepool.plans`` add reading, writing and restart logic.
"""

__all__ = ["session"]
