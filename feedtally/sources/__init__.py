"""Table schemas and readers (batch and streaming)."""
