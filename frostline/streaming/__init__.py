"""Structured Streaming jobs that incrementally update stored tables.

Station data can arrive weeks late and no row may be dropped, so none of these jobs uses a watermark.
Their results do not depend on arrival order, batching or restarts: aggregates are mergeable, and
micro-batch replays are idempotent. Each job stores its tables and its checkpoint in one folder;
restart it with the same folder to resume.
"""
