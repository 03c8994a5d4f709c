"""Shared row builders and comparison helpers for tests."""
