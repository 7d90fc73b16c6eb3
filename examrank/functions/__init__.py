"""Column-level building blocks: JSON payload reading, text rules, schemes."""
