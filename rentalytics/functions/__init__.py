"""Column expressions and reporting-period helpers (all JVM-side built-ins)."""
