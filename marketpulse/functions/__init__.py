"""Column expressions shared by every flow (all built-in, JVM-side)."""
