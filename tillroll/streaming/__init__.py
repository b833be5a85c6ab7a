"""Structured Streaming jobs over the invoice feed.

Feed data can arrive arbitrarily late, so no job uses a watermark: late lines are never dropped,
and results do not depend on micro-batch boundaries. Each job stores its tables and checkpoints
under one `root` directory on shared storage, and resumes from it with exactly-once semantics.
"""
