"""Structured Streaming jobs that incrementally maintain a stored table.

Each job takes a streaming DataFrame and a root folder, processes all available data, and returns the stored table.
Rerunning a job with the same root resumes from its checkpoint. Late data is never dropped.
"""
