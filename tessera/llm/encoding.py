"""Encode whole texts with a public tokenizer inside Spark tasks."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tessera.llm.documents import KEY
from tessera.llm.tokens import text_chunks, word_hashes

#: Slots of a worker's table of encoded parts, and parts kept before it starts anew.
_SLOTS, _REMEMBERED = 1 << 22, 3_000_000

# Byte classes: white space, ASCII letters, other ASCII characters, all else.
_CLASS = np.full(256, 3, np.uint8)
_CLASS[:128] = 2
_CLASS[[ord(c) for c in " \n\r\t"]] = 0
_CLASS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
_CLASS[[*range(ord("0"), ord("9") + 1)]] = 3


def tokenizer_json(path: str) -> str:
    """The tokenizer file's content, which travels to the tasks with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes many texts at once, each part that they share only one time.

    A byte-level tokenizer always splits a text where white space begins and where a
    letter meets punctuation, so the parts between encode on their own.  Parts are told
    apart by a 64-bit hash.  Other kinds of tokenizers encode text by text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        described = json.loads(definition)
        split = described.get("pre_tokenizer") or {}
        self.by_part = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                        and split.get("use_regex", True) and not described.get("normalizer"))
        self.special = [t["content"].encode() for t in described.get("added_tokens") or []]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(_SLOTS, np.uint64)
        self.parts = np.zeros(_SLOTS, np.int64)
        self.first, self.size, self.apart = (np.zeros(0, t) for t in (np.int64, np.int64, bool))
        self.ids = np.zeros(0, np.uint32)

    def _whole(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(
            text.decode(), add_special_tokens=False).ids, np.uint32)

    def _learn(self, parts: list[str]) -> None:
        encoded = self.tokenizer.encode(parts, is_pretokenized=True, add_special_tokens=False)
        size = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(parts))
        self.first = np.append(self.first, len(self.ids) + np.cumsum(size) - size)
        self.size = np.append(self.size, size)
        self.ids = np.append(self.ids, np.array(encoded.ids, np.uint32))
        # White space of other kinds at a part's end would join with a space after it.
        self.apart = np.append(self.apart, [
            p[-1].isspace() and p[-1] not in " \n\r\t" for p in parts])

    def _find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of each part, learning those not met before."""
        if len(self.size) > _REMEMBERED:
            self._forget()
        hashes = word_hashes(data, start, end) | np.uint64(1)
        slots = (hashes >> np.uint64(40)).astype(np.int64) & (_SLOTS - 1)
        found = self.parts[slots]
        new = np.flatnonzero(self.hashes[slots] != hashes)
        if len(new):
            _, one, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            one = new[one]
            text = data.tobytes()
            found[new] = len(self.size) + which
            self.hashes[slots[one]] = hashes[one]
            self.parts[slots[one]] = len(self.size) + np.arange(len(one))
            self._learn([text[a:b].decode() for a, b in zip(start[one].tolist(),
                                                            end[one].tolist())])
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids end to end, without added special tokens, and each row's first."""
        text, rows = data.tobytes(), len(offsets) - 1
        alone = np.full(rows, not self.by_part)
        ids, firsts = np.zeros(0, np.uint32), np.zeros(rows + 1, np.int64)
        if self.by_part and len(data):
            kind = _CLASS[data]
            cut = np.ones(len(data), bool)
            cut[1:] = ((kind[1:] == 0) & (kind[:-1] != 0)) | ((kind[1:] == 2) & (kind[:-1] == 1))
            cut[offsets[:-1][offsets[:-1] < len(data)]] = True
            start = np.flatnonzero(cut)
            part = self._find(data, start, np.append(start[1:], len(data)))
            size = self.size[part]
            ends = np.cumsum(size)
            at = np.repeat(self.first[part] - ends + size, size)
            at += np.arange(len(at))
            ids = self.ids[at]
            row = np.searchsorted(start, offsets)
            firsts = np.append(0, ends)[row]
            apart = np.flatnonzero(self.apart[part])
            alone[np.searchsorted(offsets, start[apart], "right") - 1] = True
            for special in self.special:
                at = text.find(special)
                while at >= 0:
                    alone[np.searchsorted(offsets, at, "right") - 1] = True
                    at = text.find(special, at + 1)
        if alone.any():
            each = [self._whole(text[offsets[i]:offsets[i + 1]]) if alone[i] else
                    ids[firsts[i]:firsts[i + 1]] for i in range(rows)]
            return np.concatenate(each), np.cumsum([0, *map(len, each)])
        return ids, firsts


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per Python worker, kept between its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


def encoded_lengths(docs: DataFrame, tokenizer: str, *carried: str) -> DataFrame:
    """``doc_key, n_tokens`` and the ``carried`` columns of keyed documents.

    ``n_tokens`` counts the ids of the whole text; a null text counts as empty.
    """
    definition = tokenizer_json(tokenizer)
    docs = docs.select(KEY, "text", *carried)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                _, firsts = encode(data, offsets)
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(KEY), pa.array(np.diff(firsts)), *map(rows.column, carried)],
                    names=[KEY, "n_tokens", *carried])
    schema = StructType([docs.schema[KEY], StructField("n_tokens", LongType()),
                         *(docs.schema[name] for name in carried)])
    return docs.mapInArrow(run, schema)
