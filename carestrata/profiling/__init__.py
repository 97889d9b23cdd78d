"""Schema-agnostic profiling of raw data: content, completeness, referential integrity and quality."""
