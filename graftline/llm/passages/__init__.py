"""Exact substring deduplication with suffix arrays. See :mod:`graftline.llm.passages.dedup` for the Spark job."""
