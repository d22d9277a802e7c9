"""Batch jobs. Each takes DataFrames and output locations, and is safe to rerun."""
