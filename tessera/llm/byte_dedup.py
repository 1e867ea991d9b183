"""Remove every long byte string that occurs more than once in the corpus.

This is a radix sort of all suffixes, most significant digit first, that stops at
``length`` bytes: suffixes that agree so far are a repeated string, and the order of the
rest does not matter.  A suffix's first digit is its anchor, the short gram with the
smallest hash among its first ``length`` bytes; the second is the run of neighbouring
suffixes around that anchor, all compared at once; the last is its whole first ``length``
bytes.  After each pass, groups that hold one suffix or are equal throughout are
finished, so the last pass sees only the suffixes next to a difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.documents import KEY, with_keys
from tessera.llm.repeats import Search, covered, repeated_places
from tessera.llm.tokens import mix

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def read_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _BYTE_VALUES[data], offsets


def _keep_bytes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode()
                gone = runs = 0
                sizes.append(len(data))
                if places.is_valid:
                    again = covered(places.values.to_numpy(), length, len(data))
                    gone = int(again.sum())
                    runs = int(again[0]) + int((again[1:] & ~again[:-1]).sum())
                    data = np.frombuffer(data, np.uint8)[~again].tobytes()
                removed.append(gone)
                spans.append(runs)
                kept.append(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)),
                 pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeated_bytes(docs: DataFrame, length: int = 200, doc_id: str = "doc_id",
                          text: str = "text", frequent: int = 64) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: texts without repeated byte strings.

    A byte of a text's UTF-8 form goes when it lies in a string of ``length`` bytes that
    starts at any other place too, in the same document or another; all copies go, the
    first included.  Strings never cross documents and are judged on the input.
    ``n_spans`` counts the maximal runs removed; ``kept`` is binary, as a cut may fall
    inside a character.

    ``frequent`` only steers how work is dealt out: strings with more different
    surroundings than this in one batch are compared one by one across tasks.

    A null text reads as empty.  Rows that repeat an id, or have none, count as documents
    of their own.
    """
    docs = with_keys(docs, doc_id, text)
    search = Search(read_bytes, length, gram=max(1, length * 8 // 25), first_stays=False,
                    frequent=frequent)
    places = repeated_places(docs, search)
    return (docs.join(places, KEY, "left").select("doc_id", "text", "places")
            .mapInArrow(_keep_bytes(length), "doc_id long, n_bytes long, n_removed long, "
                                             "n_spans long, kept binary"))
