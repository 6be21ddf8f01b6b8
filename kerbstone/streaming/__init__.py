"""Structured Streaming jobs that incrementally update stored tables.

Records can arrive years late and must still be processed, so no watermark could safely evict state.
The jobs therefore keep their state in the Parquet tables they already maintain, rather than in an
unbounded state store, and each micro-batch runs as a batch job with the same skew handling.
Tables used for key lookups are bucketed, so a batch reads only the buckets that it needs.
"""
