"""Remove passages of words that already occurred earlier in the corpus.

The corpus is read as a de Bruijn graph whose edges are runs of ``window`` neighbouring
words.  Edges that follow each other without a branch are compacted into paths while a
text is read; Spark then brings equal paths together, and opens into single edges only
the paths that branch, that is, paths around one anchor that differ somewhere.  Each path
carries its source coordinates (document, position), which tell the first copy of a
passage from the later ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.documents import KEY, with_keys
from tessera.llm.repeats import Search, covered, repeated_places
from tessera.llm.tokens import word_hashes, words


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, firsts = words(data, offsets)
    return word_hashes(data, start, end), firsts


def _keep_words(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                found = (text.as_py() or "").encode().split()
                gone = 0
                counts.append(len(found))
                if places.is_valid:
                    again = covered(places.values.to_numpy(), window, len(found))
                    gone = int(again.sum())
                    found = compress(found, ~again)
                removed.append(gone)
                kept.append(b" ".join(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 20, doc_id: str = "doc_id",
                             text: str = "text", frequent: int = 64) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each document without words seen before.

    Words are separated by ASCII white space and compared as they are.  A word goes when
    some ``window`` consecutive words around it also start earlier: in a document with a
    smaller id, or further up in the same one.  Removing is judged on the input, so the
    first copy of a passage always stays whole.  Kept words are joined by one space.

    ``frequent`` only steers how work is dealt out: passages with more different
    surroundings than this in one batch are compared window by window across tasks.

    A null or empty text has no words and gives an empty text.  Rows that repeat an id,
    or have none, count as documents of their own, ordered by id and then text.
    """
    docs = with_keys(docs, doc_id, text)
    search = Search(read_words, window, gram=max(1, window * 2 // 5), first_stays=True,
                    frequent=frequent)
    places = repeated_places(docs, search)
    return (docs.join(places, KEY, "left").select("doc_id", "text", "places")
            .mapInArrow(_keep_words(window),
                        "doc_id long, n_words long, n_removed long, text string"))
