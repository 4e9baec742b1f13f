"""Structured Streaming jobs.

Every job reads a landing folder with a declared schema, keeps its
progress (and any state) in a checkpoint folder, and writes through a sink
that is safe to replay, so a job can be stopped and started again at any
point without losing or repeating input.
"""
