"""Structured Streaming jobs that update tables incrementally as data arrives.

Each job takes a streaming DataFrame and a dedicated folder for its checkpoint and tables, and
returns the running query. When restarted on the same folder, it resumes from its checkpoint.
Results do not depend on arrival order or micro-batch boundaries.

No job sets a watermark: late rows are always processed, and a mistyped date far in the future
must not cause valid rows to be dropped as late.
"""
