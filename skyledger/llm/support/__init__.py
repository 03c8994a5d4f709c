"""Shared utilities for corpus operators: column helpers, text arrays, running totals and connected components."""
