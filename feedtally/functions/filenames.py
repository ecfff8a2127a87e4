"""File-name checks."""

from __future__ import annotations

from pyspark.sql import Column

# The nine characters reserved in file names: \ / : * ? " < > |
RESERVED_CHARACTERS = r'[\\/:*?"<>|]'


def is_valid_filename(name: Column) -> Column:
    """False when ``name`` holds a reserved character, true otherwise, null for null."""
    return ~name.rlike(RESERVED_CHARACTERS)
