"""Storage layer: fully overwritten datasets, date-partitioned tables and the raw store."""
