"""Structured Streaming jobs.

Keys, captures and records can arrive months late and must still be processed, so these jobs do not use
watermarks. State is stored in tables rather than in executor memory. Each job can be stopped at any
point and restarted with the same output folder.
"""
