"""Host and path of logged URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtally.functions.crypto import java_trim

# scheme, host (up to '/', '?' or end), path (from that '/' up to '?' or end)
HTTP_URL = r"^https?://([^/?]*)([^?]*)"


def url_host(url: Column) -> Column:
    """Host of an ``http://`` or ``https://`` URL after trimming; null for anything else."""
    t = java_trim(url)
    return F.when(t.rlike(r"^https?://"), F.regexp_extract(t, HTTP_URL, 1))


def url_path(url: Column) -> Column:
    """Path of an ``http://`` or ``https://`` URL (empty when none); null for anything else."""
    t = java_trim(url)
    return F.when(t.rlike(r"^https?://"), F.regexp_extract(t, HTTP_URL, 2))
