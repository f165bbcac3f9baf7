"""Batch jobs that compose operators, write their results to an output folder and report on them."""
