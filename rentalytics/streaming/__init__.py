"""Structured Streaming jobs over the revision and payment feeds."""
