"""Column expressions: time rendering, log levels, width conversion, JSON and UTF-8 helpers."""
