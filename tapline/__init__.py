"""Daily directory snapshots on Spark.

The library lands paged JSON listings, tracks whether each day's extraction is
complete, types and deduplicates the records, enriches them into a
date-partitioned table that any day can be reloaded into, and answers coverage,
change, history and data-quality questions.  Every operator is a DataFrame to
DataFrame function; I/O lives in :mod:`tapline.sources` and the runnable jobs in
:mod:`tapline.plans`.
"""

__all__ = ["schemas"]
