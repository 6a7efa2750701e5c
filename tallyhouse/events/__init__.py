"""Batch processing of the event log: event derivation, payload parsing and replay."""
