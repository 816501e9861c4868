"""Token ids of whole texts, with each distinct word encoded once per worker.

Both byte-level and word-end BPE files cut a text before a blank that a word follows,
whatever stands around the cut.  A text's ids are therefore the ids of its words in order:
Arrow numbers the distinct words of many texts at once, only new ones are encoded by the
tokenizers library, and Arrow puts the ids together.  Texts with other white space at the
start of a word are encoded whole.
"""

from __future__ import annotations

import os
import re
import sys
import types
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from keyloom.llm import worker_memory

# Words kept in a worker's cache; about 100 MB.
CACHED_WORDS = 500_000
# Bytes of text taken apart at once; a longer text is taken by itself.
BYTES_AT_ONCE = 8_000_000
# The same for jobs that share their workers' memory with other work: 120 MB less a worker, for 5 % more time.
CACHED_WORDS_SHARED = 200_000
BYTES_AT_ONCE_SHARED = 4_000_000
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"


def tokenizer_definition(path: str) -> str:
    """The tokenizer file's text, which travels with the job to the executors."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def ship(spark: SparkSession, path: str):
    return spark.sparkContext.broadcast(tokenizer_definition(path))


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    Strings that look like special tokens are ordinary text.
    """

    def __init__(self, definition: str, capacity: int = CACHED_WORDS):
        # Spark runs a task per core; more threads in each would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.capacity = capacity
        self.words: dict[str, bytes | None] = {}
        self.marks: dict[str, bytes] = {"": b""}
        # Letters with punctuation after them make two units in either file, so the letters can go to the model at once.
        self.simple = re.compile(rf"([{LETTERS}]+)([.,;:!?#$%&*]*)").fullmatch
        letters = re.findall(f"[{LETTERS}]", "".join(map(chr, range(256))))
        self.spelling = {ord(c): self._unit(c) for c in letters}
        self.blank = self._unit(" a").removesuffix(self._unit("a"))

    def _unit(self, text: str) -> str:
        """A text of one unit as the model reads it."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [_little_endian(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Ids of words after a blank, None for those that do not start at the blank."""
        others = []
        for word in new:
            parts = self.simple(word)
            if parts:
                letters, marks = parts.groups()
                if marks not in self.marks:
                    self.marks[marks] = self._whole([marks])[0]
                tokens = self.model.tokenize(self.blank + letters.translate(self.spelling))
                self.words[word] = _little_endian([t.id for t in tokens]) + self.marks[marks]
            elif not word or word[0].isspace():
                self.words[word] = None
            else:
                others.append(word)
        for i in range(0, len(others), 2_000):
            part = others[i : i + 2_000]
            self.words.update(zip(part, self._whole([" " + w for w in part])))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; none of them is null."""
        cut = pc.split_pattern(texts.cast(pa.large_string()), " ")
        starts = cut.offsets.to_numpy()
        coded = cut.values.dictionary_encode()
        different = coded.dictionary.to_pylist()
        new = [w for w in different if w not in self.words]
        if len(self.words) + len(new) > self.capacity:
            self.words = {w: self.words[w] for w in different if w in self.words}
        self._learn(new)
        ids = pa.array(map(self.words.__getitem__, different), pa.large_binary(), size=len(different)).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], dtype=np.int64)[ids.offset :]
        data = memoryview(ids.buffers()[2] or b"")
        # The first word of a text has no blank before it.
        heads = self._whole(cut.values.take(pa.array(starts[:-1])).to_pylist())
        out = [h + data[ends[a + 1] : ends[b]] for h, a, b in zip(heads, starts[:-1], starts[1:])]
        unclear = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
        unclear = unclear[~np.isin(unclear, starts)]
        for i in np.unique(np.searchsorted(starts, unclear, side="right") - 1).tolist():
            out[i] = self._whole([texts[i].as_py()])[0]
        return out


def _little_endian(ids: list[int]) -> bytes:
    a = array("I", ids)
    if sys.byteorder == "big":
        a.byteswap()
    return a.tobytes()


def worker_encoder(definition: str, capacity: int = CACHED_WORDS) -> WordEncoder:
    """The Python worker's encoder for this tokenizer, kept for its later tasks."""
    state = sys.modules.setdefault("keyloom_worker_state", types.ModuleType("keyloom_worker_state"))
    held = getattr(state, "encoder", None)
    if held is None or held[0] != definition:
        state.encoder = held = (definition, WordEncoder(definition))
    held[1].capacity = capacity
    return held[1]


def encoded_rows(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int | None, keep_encoder: bool = True
) -> Iterator[tuple[list, list[bytes]]]:
    """(keys, ids) of some rows at a time, from batches of (key, text).

    A null text counts as an empty one.  ``end_id`` is appended to each document.  Unless
    ``keep_encoder``, the worker keeps fewer words, takes fewer texts at a time and forgets the
    encoder when the batches end.
    """
    encoder = worker_encoder(definition, CACHED_WORDS if keep_encoder else CACHED_WORDS_SHARED)
    at_once = BYTES_AT_ONCE if keep_encoder else BYTES_AT_ONCE_SHARED
    end = _little_endian([end_id]) if end_id is not None else b""
    for batch in batches:
        texts = batch.column(1).fill_null("")
        block = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // at_once
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield batch.column(0)[a:b].to_pylist(), [ids + end for ids in encoder.encode(texts[a:b])]
    if not keep_encoder:
        del encoder
        sys.modules["keyloom_worker_state"].encoder = None
        worker_memory.give_back()
