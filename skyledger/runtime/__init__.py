"""Spark runtime utilities: session setup, checkpointing, sizing, file system access and concurrency."""
