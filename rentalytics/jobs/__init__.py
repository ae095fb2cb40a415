"""Runs that land extracts and publish reports as partitioned tables."""
