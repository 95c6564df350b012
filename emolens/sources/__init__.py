"""Readers and writers: post tables, message folders, the prediction log, models, runs, verdicts."""
