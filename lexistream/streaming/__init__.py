"""Structured Streaming jobs: the gate, the check store, live panels and analysis."""
