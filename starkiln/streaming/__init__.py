"""Structured Streaming jobs that incrementally update warehouse tables between full loads.

Each ``start_*`` function takes a streaming DataFrame and returns the running query. Results do not
depend on batch boundaries, arrival order or restarts. Order lines can arrive more than a year late
and must still be processed, so no job sets a watermark.
"""
