"""Warehouse models as DataFrame transformations: staging, marts, dashboard datasets and column tests."""
