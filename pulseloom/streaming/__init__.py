"""Structured Streaming jobs that incrementally update warehouse tables.

Wristbands can upload months late, so no watermark is long enough and a state store could never evict state.
These jobs keep their state in tables instead: each micro-batch appends partial results that are merged on read.
Late rows are never dropped, and replaying a micro-batch after a restart is idempotent.
"""
