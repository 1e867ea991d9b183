"""Extraction of titles, bodies and link targets from a one-page-per-line wiki dump.

A page's title sits between ``<title>`` and ``</title>`` and its body after the opening
``<text ...>`` tag up to ``</text>``; dumps that escaped the angle brackets spell the
same tags ``&lttitle&gt``, ``&lt/title&gt``, ``&lttext xml:space...&gt`` and ``&lt/text&gt``.

Link rules, applied to each shortest ``[...]`` match from left to right: with ``s`` = 2
when the match starts with ``[[`` and 1 otherwise, reject it when it is shorter than
``s + 2`` or longer than 100 characters, when its character at ``s`` is one of
``# , . & ' - {``, or when it contains ``:``, ``,`` or ``&``.  The target is the text
from ``s`` up to the first ``]``, ``|`` or ``#``, with whitespace turned into ``_``;
empty targets are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

TITLE_PLAIN = r"(?s)<title>(.*?)</title>"
TITLE_ESCAPED = r"(?s)&lttitle&gt(.*?)&lt/title&gt"
BODY_PLAIN = r"(?s)<text(?:\s[^>]*)?>(.*?)</text>"
BODY_ESCAPED = r"(?s)&lttext xml:space.*?&gt(.*?)&lt/text&gt"
LINK_CANDIDATE = r"(?s)\[.+?\]"
# Characters that may not open a link target.
REJECTED_FIRST = "#,.&'-{"
# Characters that may not appear anywhere in a link.
REJECTED_ANYWHERE = r"[:,&]"
MAX_LINK_LENGTH = 100


def _first_match(text: Column, plain: str, escaped: str) -> Column:
    """Group 1 of the plain-tag pattern, else of the escaped one; NULL if neither."""
    return (F.when(text.rlike(plain), F.regexp_extract(text, plain, 1))
            .when(text.rlike(escaped), F.regexp_extract(text, escaped, 1)))


def page_title(line) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return _first_match(line, TITLE_PLAIN, TITLE_ESCAPED)


def page_body(line) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return _first_match(line, BODY_PLAIN, BODY_ESCAPED)


def page_name(title) -> Column:
    """Commas and whitespace in a title become ``_``."""
    title = F.col(title) if isinstance(title, str) else title
    return F.regexp_replace(title, r"[,\s]", "_")


def _accepted(m: Column) -> Column:
    s = F.when(m.startswith("[["), F.lit(2)).otherwise(F.lit(1))
    first = F.substring(m, s + 1, 1)
    return ((F.length(m) >= s + 2) & (F.length(m) <= MAX_LINK_LENGTH)
            & ~first.isin(*REJECTED_FIRST)
            & ~m.rlike(REJECTED_ANYWHERE))


def _target(m: Column) -> Column:
    s = F.when(m.startswith("[["), F.lit(2)).otherwise(F.lit(1))
    inner = F.substring(m, s + 1, MAX_LINK_LENGTH + 1)
    raw = F.regexp_extract(inner, r"^[^\]|#]*", 0)
    return F.regexp_replace(raw, r"\s", "_")


def link_targets(body) -> Column:
    """Array of accepted link targets of a page body, in order, repeats kept."""
    body = F.col(body) if isinstance(body, str) else body
    candidates = F.regexp_extract_all(body, F.lit(LINK_CANDIDATE), 0)
    targets = F.transform(F.filter(candidates, _accepted), _target)
    return F.filter(targets, lambda t: t != F.lit(""))
