"""Structured Streaming jobs over the flow feed, detector events and analyst triage notes.

Rerunning a job with the same ``out_dir`` resumes it from its checkpoint.
"""
