"""Reusable relational building blocks that Spark has no single call for."""
