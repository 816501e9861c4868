import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm import binary_packing, bit_planes
from keyloom.llm.tokenizing import WordEncoder, encoded_rows, tokenizer_definition
from keyloom.session import scratch_path

FILES = {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}
ENCODERS = {name: WordEncoder(tokenizer_definition(path), capacity=50) for name, path in FILES.items()}
ROWS = [(3, "One two, two."), (1, None), (2, ""), (2, "tie  \n x"), (None, "no key"), (9, "long word " * 30_000), (3, "One two, two.")]


def whole(name: str, text: str | None) -> np.ndarray:
    ids = ENCODERS[name].tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], dtype="<u4")


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab Zé'’s.,!|\n\t\r\x1c\x85  ́_$3½<|>漢")), max_size=4))
def test_words_give_the_ids_of_whole_texts(name, texts):
    for text, ids in zip(texts, ENCODERS[name].encode(pa.array(texts, pa.string()))):
        assert ids == whole(name, text)[:-1].tobytes()


def test_jobs_that_share_workers_take_less_text_at_a_time():
    texts = pa.array(["word " * 300_000] * 6)
    batch = pa.record_batch([pa.array(range(6)), texts], names=["key", "text"])
    definition = tokenizer_definition(FILES["word_bpe_49k.json"])
    alone, shared = ([ids for _, ids in encoded_rows([batch], definition, 2, keep)] for keep in (True, False))
    assert max(map(len, alone)) == 5
    assert max(map(len, shared)) <= 3
    assert sum(alone, []) == sum(shared, [])


@pytest.mark.parametrize("bits", [False, True])
def test_written_ids_come_back(spark, bits):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "1 as part", "2 as ids")
    path = scratch_path(spark, "ids")
    bit_planes.write_ids(docs, path, FILES["byte_bpe_50k.json"], end_id=2, bits=bits, block_ids=1000)
    got = sorted(bit_planes.read_ids(spark, path).collect(), key=lambda r: r.start)
    expected = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start = 0
    for row, (key, text) in zip(got, expected, strict=True):
        ids = whole("byte_bpe_50k.json", text)
        assert (row.key, row.start, row.n_tokens, bytes(row.ids)) == (key, start, len(ids), ids.tobytes())
        start += len(ids)


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = scratch_path(spark, "ids")
    bit_planes.write_ids(docs, path, FILES["byte_bpe_50k.json"])
    assert bit_planes.read_ids(spark, path).count() == 0
    assert binary_packing.pack(docs, FILES["word_bpe_49k.json"]).count() == 0


@given(st.integers(0, 100_000), st.sampled_from([1, 8, 4096]))
def test_lengths_are_binary_digits(n, longest):
    lengths = binary_packing.binary_lengths(n, longest)
    assert sum(lengths) == n and all(x & (x - 1) == 0 and x <= longest for x in lengths)
    assert len([x for x in lengths if x < longest]) == bin(n % longest).count("1")


def test_each_id_lies_in_one_piece(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "'x' as length")
    rows = binary_packing.pack(docs, FILES["word_bpe_49k.json"], end_id=2, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    got = sorted((r.key or 0, r.doc_tokens, r.start, r.length, zlib.crc32(r.ids)) for r in rows)
    expected = []
    for key, text in ROWS:
        ids, start = whole("word_bpe_49k.json", text), 0
        for length in binary_packing.binary_lengths(len(ids), 64):
            expected.append((key or 0, len(ids), start, length, zlib.crc32(ids[start : start + length].tobytes())))
            start += length
    assert got == sorted(expected)
