"""Structured Streaming jobs that anonymize and monitor data as it arrives."""
