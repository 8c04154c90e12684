"""Idempotent batch jobs. Each takes its sources as DataFrames and a `Warehouse` as its target."""
