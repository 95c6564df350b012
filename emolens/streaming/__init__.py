"""Structured Streaming jobs: post ingest, scoring, label counts and request metrics.

Every query keeps a checkpoint, so a stopped or failed query restarts where
it left off without losing or repeating output.
"""
