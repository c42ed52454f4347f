"""Batch jobs. Each reads messages or tables, writes tables, and reports its results."""
