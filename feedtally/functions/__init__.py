"""Column expressions: text, time, crypto, JSON, URLs, file names, statistics."""
