"""Structured Streaming jobs that update tables incrementally as files arrive.

Rows can arrive months late and must not be dropped, so no job sets a watermark. Results do not
depend on arrival order, batching or restarts. Each job stores its checkpoint in its output table's
directory and resumes from it on restart.
"""
