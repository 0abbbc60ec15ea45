"""Normalisation of link-change events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIONS = ("add", "remove")  # the two link changes a feed may carry


def normalized_action(action: Column | str) -> Column:
    """``action`` trimmed of white space and lower-cased; null unless it is ``add`` or ``remove``."""
    action = F.col(action) if isinstance(action, str) else action
    clean = F.lower(F.regexp_replace(action, r"^\s+|\s+$", ""))
    return F.when(clean.isin(*ACTIONS), clean)


def utc_hour(time: Column | str) -> Column:
    """Start of the UTC hour that holds ``time``, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def utc_date(time: Column | str) -> Column:
    """The UTC date of ``time``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
