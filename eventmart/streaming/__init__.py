"""Streaming jobs that incrementally update tables from events.

Each ``start_*`` function returns its running query. None sets a watermark, so late events are never
dropped. Results are independent of batch boundaries, arrival order and restarts from a checkpoint.
"""
