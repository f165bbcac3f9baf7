"""Structured Streaming jobs.

Test-bench data arrives weeks late and no row may be dropped, so no job sets a watermark. Each job stores its
checkpoint and tables in one output folder and resumes from there. With ``every=None``, a job processes all
available input and returns its table; with a trigger interval such as "1 minute", it keeps running.
"""
