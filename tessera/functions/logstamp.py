"""Parsing of application-log header stamps such as ``Jun 16, 2012 5:20:54 PM``.

A header line begins with: an English month abbreviation, a space, a 1- or 2-digit
day, a comma and a space, a 4-digit year, a space, a 1- or 2-digit hour 1-12,
``:MM:SS``, a space and ``AM``/``PM``, then the end of the line or a space.  Lines in
24-hour or ISO form, messages and stack traces do not match and are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# English month abbreviations, January to December.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

HEADER_STAMP = (r"^(" + "|".join(MONTHS) + r") (\d{1,2}), (\d{4}) "
                r"(\d{1,2}):(\d{2}):(\d{2}) (AM|PM)(?: |\z)")


def _part(line: Column, group: int) -> Column:
    return F.regexp_extract(line, HEADER_STAMP, group)


def stamp_hour(line) -> Column:
    """Hour of day 0-23 of a header line, NULL for any other line."""
    line = F.col(line) if isinstance(line, str) else line
    matched = line.rlike(HEADER_STAMP)
    h12 = _part(line, 4).try_cast("int")
    pm = _part(line, 7) == F.lit("PM")
    hour = F.pmod(h12, F.lit(12)) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(matched & h12.between(1, 12), hour.cast("int"))


def stamp_date(line) -> Column:
    """Calendar date of a header line (NULL for other lines or impossible dates)."""
    line = F.col(line) if isinstance(line, str) else line
    numbers = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    month = F.element_at(numbers, _part(line, 1))
    text = F.concat_ws("-", _part(line, 3), month.cast("string"), _part(line, 2))
    return F.when(stamp_hour(line).isNotNull(), F.try_to_date(text, "yyyy-M-d"))
