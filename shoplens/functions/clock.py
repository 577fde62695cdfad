"""The report clock: an explicit as-of time instead of the wall clock.

Reports that look back from "now" take ``as_of`` as text in UTC
(``yyyy-MM-dd HH:mm:ss``) or a datetime, so reruns give the same answer.
"""

from __future__ import annotations

import datetime as _dt


def as_of_text(as_of) -> str:
    """``as_of`` as ``yyyy-MM-dd HH:mm:ss`` text (UTC)."""
    if isinstance(as_of, _dt.datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    return str(as_of)


def day_start(as_of, days_back: int) -> str:
    """Midnight (UTC) of ``days_back`` days before the date of ``as_of``, as text."""
    moment = _dt.datetime.fromisoformat(as_of_text(as_of).replace("Z", ""))
    return (moment.date() - _dt.timedelta(days=days_back)).strftime("%Y-%m-%d 00:00:00")
