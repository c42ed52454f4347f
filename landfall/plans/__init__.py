"""Maintenance and backfill plans, as DataFrames. Planning never modifies or deletes existing data."""
