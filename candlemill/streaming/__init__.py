"""Structured Streaming jobs.

Quotes may arrive arbitrarily late, so these streams have no watermarks and their state is unbounded. State is stored
in warehouse tables rather than executor memory, and each micro-batch reads only the month partitions it affects.
Micro-batches are idempotent, which gives exactly-once results across restarts.
"""
