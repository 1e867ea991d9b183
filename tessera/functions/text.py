"""Tokenizers and line splitting as Spark column expressions.

Three token kinds are used by the text jobs:
  whitespace  maximal runs of characters other than space, tab, LF, CR and form feed,
              kept byte for byte (case, punctuation and non-ASCII letters stay)
  word        the text lower-cased, then maximal runs of ASCII letters, digits and '_'
  alpha       maximal runs of ASCII letters, case kept
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F, types as T

WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"
WORD_TOKEN = r"[a-z0-9_]+"
ALPHA_TOKEN = r"[a-zA-Z]+"
LINE_BREAK = r"\r\n|\r|\n"

TOKEN_MODES = ("whitespace", "word", "alpha")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text, mode: str = "whitespace") -> Column:
    """Array of the tokens of ``text`` in order; NULL text gives an empty array."""
    text = _col(text)
    if mode == "whitespace":
        arr = F.regexp_extract_all(text, F.lit(WHITESPACE_TOKEN), 0)
    elif mode == "word":
        arr = F.regexp_extract_all(F.lower(text), F.lit(WORD_TOKEN), 0)
    elif mode == "alpha":
        arr = F.regexp_extract_all(text, F.lit(ALPHA_TOKEN), 0)
    else:
        raise ValueError(f"unknown token mode {mode!r}; expected one of {TOKEN_MODES}")
    return F.coalesce(arr, F.array().cast(T.ArrayType(T.StringType())))


def _drop_empty_tail(arr: Column) -> Column:
    """Drop the last element when it is '' (text after the last line break)."""
    return F.when(F.element_at(arr, -1) == F.lit(""),
                  F.slice(arr, 1, F.size(arr) - 1)).otherwise(arr)


def lines(text) -> Column:
    """Lines of ``text`` split at CRLF, LF or lone CR, without terminators.

    Text after the last terminator is a line only if it is not empty, so an empty
    text has no lines and a trailing line break does not add an empty line.
    """
    raw = F.split(_col(text), LINE_BREAK, -1)
    return F.coalesce(_drop_empty_tail(raw), F.array().cast(T.ArrayType(T.StringType())))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _exclusive_prefix_sums(lengths: pd.Series) -> pd.Series:
    """Start offset of every piece, given the byte length of each piece."""
    def starts(a):
        if a is None:
            return None
        a = np.asarray(a, dtype=np.int64)
        out = np.zeros(len(a), dtype=np.int64)
        if len(a) > 1:
            np.cumsum(a[:-1], out=out[1:])
        return out
    return lengths.map(starts)


LINE_WITH_OFFSET = T.StructType([T.StructField("offset", T.LongType()),
                                 T.StructField("line", T.StringType())])


def lines_with_offsets(text) -> Column:
    """Array of struct(offset bigint, line string): each line and its UTF-8 byte offset.

    Byte lengths are measured in the JVM (``octet_length``); only the running sum of
    those integers is done per row with numpy, which keeps the work linear in the
    number of lines of a file.
    """
    text = _col(text)
    raw = F.split(text, LINE_BREAK, -1)
    breaks = F.regexp_extract_all(text, F.lit(LINE_BREAK), 0)
    # zip_with pads the shorter break list with NULL for the last piece.  Lambdas
    # here only see their own elements, so no array is rebuilt per element.
    piece_bytes = F.zip_with(
        raw, breaks, lambda piece, brk: F.octet_length(piece)
        + F.coalesce(F.octet_length(brk), F.lit(0)))
    starts = _exclusive_prefix_sums(piece_bytes)
    zipped = F.arrays_zip(starts, raw).cast(T.ArrayType(LINE_WITH_OFFSET))
    kept = _drop_empty_tail_struct(zipped)
    return F.coalesce(kept, F.array().cast(T.ArrayType(LINE_WITH_OFFSET)))


def _drop_empty_tail_struct(arr: Column) -> Column:
    last = F.element_at(arr, -1)
    return F.when(last.getField("line") == F.lit(""),
                  F.slice(arr, 1, F.size(arr) - 1)).otherwise(arr)
