"""Batch jobs that write their output and return a run report."""
