"""Column-level building blocks: parse patterns and parse expressions."""
