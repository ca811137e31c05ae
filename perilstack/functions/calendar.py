"""Calendars built from parameters: month-end series and month grids.

Their size depends only on the date range asked for, never on the data.
"""

from __future__ import annotations

import calendar
import datetime as dt



def last_day(d: dt.date) -> dt.date:
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def month_ends(start: dt.date, end: dt.date) -> list[dt.date]:
    """Last day of every month from ``start``'s month to ``end``'s month.

    When ``end`` is not a month-end, the month-end following it is the last.
    """
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append(last_day(dt.date(y, m, 1)))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_starts(start: dt.date, end: dt.date) -> list[dt.date]:
    """First day of every month from ``start``'s month to ``end``'s month."""
    return [d.replace(day=1) for d in month_ends(start, end)]
