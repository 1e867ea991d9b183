"""Find every window of a fixed number of tokens that repeats anywhere in a corpus.

The search narrows in passes, and only what is still undecided goes on to the next:

1. Each task cuts its documents into spans (see ``windows``) and compares the spans of
   its own Arrow batches, so copies collapse before anything is shuffled.
2. One span of each kind is shuffled by anchor.  Equal spans settle all their windows.
3. Spans that share an anchor but differ meet again with their tokens, and their
   single windows are compared.
4. Windows of very frequent anchors are dealt out by window instead, so that a passage
   which a third of all documents hold is spread over all tasks.

A group that may continue in another Arrow batch counts as very frequent, so no result
depends on where batches or partitions end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.documents import KEY, save
from tessera.llm.tokens import mix, text_chunks
from tessera.llm.windows import find_spans

#: What is known of a span.
KEYED, SETTLED, OPEN, SPREAD = range(4)

_SPAN = f"anchor long, content long, {KEY} long, place long"

#: Reads the bytes of several rows and their offsets as 64-bit tokens and each row's first.
Reader = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Search(NamedTuple):
    """What to look for.

    ``first_stays`` leaves the earliest of equal windows alone.  An anchor with more than
    ``frequent`` different spans in one batch is very frequent.
    """
    read: Reader
    window: int
    gram: int
    first_stays: bool
    frequent: int = 64


def _pack(start, count, state):
    return start << 12 | count << 2 | state


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and state of packed places."""
    return place >> 12, place >> 2 & 1023, place & 3


def _table(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names.split())


def _repeats(groups: np.ndarray, first_stays: bool) -> np.ndarray:
    """Which rows of sorted groups repeat; ``groups`` marks rows equal to the one before."""
    if first_stays:
        return groups
    return groups | np.append(groups[1:], False)


def _compare(anchor, content, key, place, first_stays):
    """Sort spans; return the order, the repeats, which are a kind's first, and for each
    row the number of its kind within its anchor and the number of such kinds."""
    order = np.lexsort((place, key, content, anchor))
    a, c = anchor[order], content[order]
    same_anchor = np.zeros(len(a), bool)
    same_anchor[1:] = a[1:] == a[:-1]
    same = same_anchor.copy()
    same[1:] &= c[1:] == c[:-1]
    kinds = np.cumsum(~same)
    begin = np.flatnonzero(~same_anchor)
    size = np.diff(np.append(begin, len(a)))
    kind = kinds - np.repeat(kinds[begin], size)
    last = begin + size - 1
    return order, _repeats(same, first_stays), ~same, kind, np.repeat(kind[last] + 1, size)


def _scan(search: Search):
    """Spans of whole texts, those that the batch settles by itself marked so."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch.column(0).to_numpy(), []
            for first, _, data, offsets in text_chunks(batch.column(1)):
                values, firsts = search.read(data, offsets)
                spans, _ = find_spans(values, firsts, search.window, search.gram)
                row = np.searchsorted(firsts, spans.start, "right") - 1
                found.append((spans.anchor, spans.content, keys[first + row],
                              _pack(spans.start - firsts[row], spans.count, KEYED)))
            if not found:
                continue
            anchor, content, key, place = map(np.concatenate, zip(*found))
            order, repeat, first_of_kind, kind, kinds = _compare(
                anchor, content, key, place, search.first_stays)
            anchor, content, key, place = (x[order] for x in (anchor, content, key, place))
            frequent = kinds > search.frequent
            state = np.where(frequent, np.where(kind < search.frequent, OPEN, SPREAD), KEYED)
            # Settled and widely spread rows need no company, so any task may take them.
            alone = mix((key ^ place << 20).view(np.uint64)).view(np.int64)
            route = np.where(state == SPREAD, alone, anchor)
            yield _table(f"anchor content {KEY} place", route[first_of_kind],
                         content[first_of_kind], key[first_of_kind],
                         (place | state)[first_of_kind])
            yield _table(f"anchor content {KEY} place", alone[repeat], np.zeros(
                repeat.sum(), np.int64), key[repeat], (place | SETTLED)[repeat])
    return run


def _settle(search: Search):
    """Compare spans sorted by anchor; pass on the settled and the undecided ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, content, key, place = (c.to_numpy() for c in batch.columns)
            edge = (anchor == anchor[0]) | (anchor == anchor[-1]) if len(anchor) else anchor
            state = place & 3
            passed = (state == SETTLED) | (state == SPREAD)
            yield _table(f"{KEY} place", key[passed], place[passed])
            edge, state, anchor, content, key, place = (
                x[~passed] for x in (edge, state, anchor, content, key, place))
            if not len(anchor):
                continue
            order, repeat, first_of_kind, _, kinds = _compare(
                anchor, content, key, place & ~3, search.first_stays)
            edge, state, key, place = (x[order] for x in (edge, state, key, place & ~3))
            yield _table(f"{KEY} place", key[repeat], place[repeat] | SETTLED)
            anchor = anchor[order]
            begin = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            size = np.diff(np.append(begin, len(anchor)))
            frequent = np.repeat(np.maximum.reduceat(state, begin), size) == OPEN
            spread = first_of_kind & (edge | frequent)
            opened = first_of_kind & ~spread & (kinds > 1)
            yield _table(f"{KEY} place", key[spread], place[spread] | SPREAD)
            yield _table(f"{KEY} place", key[opened], place[opened] | OPEN)
    return run


def _cut_out(search: Search):
    """The tokens of undecided spans: one row each, keyed by anchor or dealt out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = batch.column(0).to_numpy(), batch.column(2)
            per_row = np.diff(places.offsets.to_numpy())
            all_places = places.flatten().to_numpy()
            ends = np.cumsum(per_row)
            for first, end, data, offsets in text_chunks(batch.column(1)):
                values, firsts = search.read(data, offsets)
                place = all_places[ends[first] - per_row[first]:ends[end - 1]]
                row = np.repeat(np.arange(end - first), per_row[first:end])
                start, count, state = unpack(place)
                length = count + search.window - 1
                slices = np.concatenate([[0], np.cumsum(length)])
                at = np.arange(slices[-1]) + np.repeat(firsts[row] + start - slices[:-1], length)
                tokens = values[at]
                spans, _ = find_spans(tokens, slices, search.window, search.gram)
                key = keys[first + row]
                alone = mix((key ^ place << 20).view(np.uint64)).view(np.int64)
                buffer = pa.py_buffer(tokens.tobytes())
                cut = pa.Array.from_buffers(pa.large_binary(), len(place), [
                    None, pa.py_buffer((slices * 8).astype(np.int64).tobytes()), buffer])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(state == SPREAD, alone, spans.anchor)), pa.array(key),
                     pa.array(place), cut.cast(pa.binary())],
                    names=["anchor", KEY, "place", "tokens"])
    return run


def _open(search: Search):
    """Compare the single windows of undecided spans sorted by anchor.

    Windows of frequent anchors come out with their hash, to be compared across tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            anchor, key, place = (batch.column(i).to_numpy() for i in range(3))
            start, count, state = unpack(place)
            spread = (state == SPREAD) | (anchor == anchor[0]) | (anchor == anchor[-1])
            for part, across in ((~spread, False), (spread, True)):
                if not part.any():
                    continue
                chosen = batch.column(3).filter(pa.array(part))
                tokens = np.frombuffer(b"".join(chosen.to_pylist()), np.uint64)
                length = count[part] + search.window - 1
                firsts = np.concatenate([[0], np.cumsum(length)])
                _, hashes = find_spans(tokens, firsts, search.window, search.gram)
                n = count[part]
                shift = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                value = hashes[np.repeat(firsts[:-1], n) + shift]
                at, owner = np.repeat(start[part], n) + shift, np.repeat(key[part], n)
                if across:
                    yield _table(f"value {KEY} place", value, owner, _pack(at, 1, SPREAD))
                    continue
                order = np.lexsort((at, owner, value))
                same = np.append(False, value[order][1:] == value[order][:-1])
                repeat = np.sort(order[_repeats(same, search.first_stays)])
                at, owner = at[repeat], owner[repeat]
                if not len(at):
                    continue
                new = np.append(True, (repeat[1:] != repeat[:-1] + 1) | (owner[1:] != owner[:-1])
                                | (at[1:] != at[:-1] + 1))
                begin = np.flatnonzero(new)
                size = np.diff(np.append(begin, len(at)))
                yield _table(f"value {KEY} place", np.zeros(len(begin), np.int64),
                             owner[begin], _pack(at[begin], size, SETTLED))
    return run


def repeated_places(docs: DataFrame, search: Search) -> DataFrame:
    """``doc_key, places``: for each document, the packed runs of its repeated windows.

    ``docs`` has ``doc_key`` and ``text``.  With ``first_stays`` the earliest of equal
    windows, by key and then position, does not count as repeated.
    """
    texts = docs.select(KEY, "text")
    spans = (texts.mapInArrow(_scan(search), _SPAN)
             .repartition("anchor").sortWithinPartitions("anchor"))
    found = save(spans.mapInArrow(_settle(search), f"{KEY} long, place long"), "spans")
    state = F.col("place").bitwiseAND(3)
    undecided = (found.filter(state != SETTLED).groupBy(KEY)
                 .agg(F.collect_list("place").alias("places")))
    windows = save(
        texts.join(undecided, KEY)
        .mapInArrow(_cut_out(search), f"anchor long, {KEY} long, place long, tokens binary")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_open(search), f"value long, {KEY} long, place long"), "windows")
    equal = Window.partitionBy("value").orderBy(KEY, "place")
    repeated = F.row_number().over(equal) > 1
    if not search.first_stays:
        repeated = repeated | F.lead("place").over(equal).isNotNull()
    across = (windows.filter(state == SPREAD).withColumn("repeated", repeated)
              .filter("repeated").select(KEY, "place"))
    return (found.filter(state == SETTLED)
            .unionByName(windows.filter(state == SETTLED).select(KEY, "place"))
            .unionByName(across)
            .groupBy(KEY).agg(F.collect_list("place").alias("places")))


def covered(places: np.ndarray, window: int, length: int) -> np.ndarray:
    """Which of a document's tokens lie in one of its repeated windows."""
    start, count, _ = unpack(places)
    change = np.zeros(length + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, start + count + window - 1, -1)
    return np.cumsum(change[:-1]) > 0
