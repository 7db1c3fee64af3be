"""Structured Streaming entry points.

Each job processes all available source data, updates its tables under `<out>/<job name>` in micro-batches,
and returns its main table. When restarted with the same `out`, it resumes from its checkpoint.
If `every` is set, it keeps running with that trigger interval instead.

Late-arriving back-office records must never be dropped, so no job sets a watermark.
"""
