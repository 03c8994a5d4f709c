"""Structured Streaming jobs.

Rows can arrive hours late and none may be dropped, so state can't be bounded with a watermark. It is stored in
partitioned Parquet tables instead, and each batch reads and rewrites only the affected hourly or daily partitions.
"""
