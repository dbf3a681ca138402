"""Structured Streaming versions of the data lake jobs, built from the same operators as batch.

Every stream resumes from its checkpoint with exactly-once semantics. No watermarks are used,
because late data from these sources must always be processed.
"""
