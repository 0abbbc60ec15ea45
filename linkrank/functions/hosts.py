"""Host names of page addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_host(url: Column | str) -> Column:
    """Host of ``url``: text after ``://`` up to ``/``, ``?``, ``#`` or the end,
    without ``:port``, lower-cased. ``www.`` is kept. Null when there is no ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    authority = F.regexp_extract(url, r"://([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(authority, r":[0-9]*$", ""))
    return F.when(url.isNull() | ~url.contains("://"), F.lit(None).cast("string")).otherwise(host)
