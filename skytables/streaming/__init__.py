"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows can arrive arbitrarily late and duplicates can appear in any later batch, so a watermark could never
evict state. Jobs therefore keep their state in partitioned Parquet tables rather than in a state store that
would grow without bound. Each micro-batch reads only the partitions that its own rows touch.
"""
