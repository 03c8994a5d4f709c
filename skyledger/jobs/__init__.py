"""Batch jobs that read and write the lakehouse. Each can be interrupted at any point and safely rerun."""
