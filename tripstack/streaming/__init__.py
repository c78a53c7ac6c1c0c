"""Structured Streaming jobs: landing months as they are published, feeding the raw layer,
and keeping monthly counts and the null profile current.

Every stream keeps its progress in a checkpoint folder, so a stopped job resumes where it left
off, and its sinks are written idempotently per micro-batch (dynamic partition overwrite keyed by
month or batch), so a replayed batch replaces its own output instead of adding to it.
"""
