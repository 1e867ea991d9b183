"""Record files: an exact round trip of every text's ids."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.documents import with_keys
from tessera.llm.encoding import encoded_lengths
from tessera.llm.token_records import (frame, index_path, index_token_records, read_frames,
                                       token_positions, write_token_records)

TEXTS = ["a  b", "x \n y", None, "", "tab\t\tx  ", "a\x0b b", "a  　 b", "it's <|endoftext|> x",
         "don't they'll 'tis 3.14,5 a1 1a", "é. ÉT́E z", "word " * 9000, "\n\n a.b ..c .'s"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_round_trip(spark, scratch, tokenizer):
    docs = spark.createDataFrame(
        [(50 - i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n int")
    width = write_token_records(docs, f"{scratch}/records", tokenizer, file_bytes=9000)
    rows = token_positions(index_token_records(spark, f"{scratch}/records", width)).collect()
    plain, start = Tokenizer.from_file(tokenizer), 0
    assert len({r["path"] for r in rows}) > 1
    for row, text in zip(sorted(rows, key=lambda r: r["doc_key"]), TEXTS[::-1], strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(ids.tobytes())
        with open(row["path"].removeprefix("file:"), "rb") as file:
            file.seek(row["offset"])
            (_, payload), = read_frames(file.read(row["size"]))
        assert payload[8:] == ids.astype(f"<u{width}").tobytes()
        start += len(ids)
    lengths = encoded_lengths(with_keys(docs), tokenizer).collect()
    assert {r[0]: r[1] + 1 for r in lengths} == {r["doc_key"]: r["n_tokens"] for r in rows}


def test_stored_index_fetches_single_records(spark, scratch, tokenizer):
    docs = spark.createDataFrame([(i, f"text {i} " * i) for i in range(40)], "doc_id long, text string")
    width = write_token_records(docs, f"{scratch}/records", tokenizer, file_bytes=3000)
    index_token_records(spark, f"{scratch}/records", width)
    place = spark.read.parquet(index_path(f"{scratch}/records")).filter("doc_key = 23").first()
    with open(place["path"].removeprefix("file:"), "rb") as file:
        file.seek(place["offset"])
        (_, payload), = read_frames(file.read(place["size"]))
    ids = np.frombuffer(payload, f"<u{width}", offset=8).tolist()
    assert ids == [*Tokenizer.from_file(tokenizer).encode(
        "text 23 " * 23, add_special_tokens=False).ids, 0]


def test_odd_rows(spark, scratch, tokenizer):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    width = write_token_records(docs, f"{scratch}/odd", tokenizer)
    assert index_token_records(spark, f"{scratch}/odd", width).count() == 3
    width = write_token_records(docs.limit(0), f"{scratch}/none", tokenizer)
    assert token_positions(index_token_records(spark, f"{scratch}/none", width)).count() == 0


def test_damage_is_found():
    record = frame(b"12345678abcd") + b"\n"
    assert list(read_frames(record * 2)) == [(0, b"12345678abcd"), (29, b"12345678abcd")]
    for at in range(len(record)):
        damaged = bytearray(record)
        damaged[at] ^= 1
        with pytest.raises(Exception):
            list(read_frames(bytes(damaged)))
