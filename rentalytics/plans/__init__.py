"""Report plans: pure functions from source tables to result DataFrames."""
