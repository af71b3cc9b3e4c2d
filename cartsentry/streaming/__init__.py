"""Structured Streaming jobs that keep label, payment and history tables current."""
