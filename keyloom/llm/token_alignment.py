"""How the tokens of two tokenizers correspond, measured once per distinct text.

Copies are common in a corpus, so texts are shuffled by their whole text first: each
distinct one is tokenised and aligned once, counts as often as it occurs, and its measures
are joined back to all its documents.

Both token sequences spell the same bytes, a blank and the text.  Places where tokens of both
end cut them into groups, the smallest stretches that both can spell, and every token of a
group is linked to every token of the other side.  How many documents link a pair tells which
tokens stand for each other across the corpus.

Vocabulary A is a byte-level BPE file of the tokenizers library, B a sentencepiece model
with byte fallback.  Strings of special tokens are ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.tokenizing import encoded_rows, ship
from keyloom.session import scratch_path

# Rows of a lookup table that occur most often and are broadcast; at most so many exist.
MOST_FREQUENT = 50_000
# Links of a group that are listed one by one; larger groups are counted by distinct tokens.
SMALL_GROUP = 64
MEASURES = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = pa.schema(
    [
        ("digest", pa.binary()),
        ("copies", pa.int64()),
        *[(name, pa.int64()) for name in MEASURES],
        ("groups_sha256", pa.string()),
        ("pairs", pa.list_(pa.struct([("pair", pa.int64()), ("links", pa.int64())]))),
    ]
)
ALIGNED_SQL = (
    "digest binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "groups_sha256 string, pairs array<struct<pair:bigint,links:bigint>>"
)
# A pair is one number: the id of A above these bits, that of B below.
ID_BITS = 24


def byte_alphabet() -> dict[str, int]:
    """The letters with which byte-level files write bytes: printable Latin-1 characters
    stand for themselves, the other bytes for the characters from 256 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Vocabulary(NamedTuple):
    """What each token id spells, and its decimal number followed by either of two separators."""

    spelled: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, spelled: list[bytes], separators: str) -> Vocabulary:
        table = np.empty(len(spelled), dtype=object)
        table[:] = spelled
        numbers = np.empty((2, len(spelled)), dtype=object)
        for row, mark in enumerate(separators):
            numbers[row] = [f"{i}{mark}" for i in range(len(spelled))]
        return cls(table, np.array([len(s) for s in spelled], dtype=np.int64), numbers)


def vocabulary_a(tokenizer) -> Vocabulary:
    alphabet = byte_alphabet()
    entries = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    spell = lambda token: bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
    return Vocabulary.of([spell(entries.get(i, "")) for i in range(max(entries) + 1)], ",|")


def vocabulary_b(pieces) -> Vocabulary:
    def spell(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    return Vocabulary.of([spell(i) for i in range(pieces.get_piece_size())], ",;")


def counted_pairs(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs linked within ``n`` groups and how many links each has."""
    of_a, of_b = np.bincount(group_a, minlength=n), np.bincount(group_b, minlength=n)
    first_b = np.cumsum(of_b) - of_b
    small = (of_a * of_b <= SMALL_GROUP)[group_a]
    repeats = of_b[group_a] * small
    partner = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats) + np.repeat(first_b[group_a], repeats)
    pairs, links = [np.repeat(a, repeats) << ID_BITS | b[partner]], [np.ones(len(partner), dtype=np.int64)]
    first_a = np.cumsum(of_a) - of_a
    for g in np.flatnonzero(of_a * of_b > SMALL_GROUP).tolist():
        x, x_count = np.unique(a[first_a[g] : first_a[g] + of_a[g]], return_counts=True)
        y, y_count = np.unique(b[first_b[g] : first_b[g] + of_b[g]], return_counts=True)
        pairs.append((x[:, None] << ID_BITS | y).ravel())
        links.append(np.outer(x_count, y_count).ravel())
    different, place = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(different), dtype=np.int64)
    np.add.at(total, place, np.concatenate(links))
    return different, total


def align_tokens(a: np.ndarray, b: np.ndarray, first: Vocabulary, second: Vocabulary) -> tuple[list[int], str, np.ndarray, np.ndarray]:
    """(measures, digest of the groups, pairs, links) of one text from its ids."""
    end_a, end_b = np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b])
    # Both arrays rise, so the cut before a token is the number of common ends before its end.
    common_a = end_b[np.minimum(np.searchsorted(end_b, end_a), len(b) - 1)] == end_a
    common_b = end_a[np.minimum(np.searchsorted(end_a, end_b), len(a) - 1)] == end_b
    group_a, group_b = np.cumsum(common_a) - common_a, np.cumsum(common_b) - common_b
    n = int(common_a.sum())
    pairs, links = counted_pairs(group_a, a, group_b, b, n)
    # Written order: a group's A ids come after the B ids of earlier groups, its B ids after its A ids.
    of_a, of_b = np.bincount(group_a, minlength=n), np.bincount(group_b, minlength=n)
    written = np.empty(len(a) + len(b), dtype=object)
    written[np.arange(len(a)) + (np.cumsum(of_b) - of_b)[group_a]] = first.numbers[common_a.astype(int), a]
    written[np.arange(len(b)) + np.cumsum(of_a)[group_b]] = second.numbers[common_b.astype(int), b]
    digest = sha256("".join(written.tolist())[:-1].encode()).hexdigest()
    return [len(a), len(b), n, int(links.sum())], digest, pairs, links


def _aligner(definition: str, model: bytes):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        pieces = SentencePieceProcessor(model_proto=model)
        first, second = vocabulary_a(Tokenizer.from_str(definition)), vocabulary_b(pieces)

        def spaced() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = pa.array([" " + t for t in batch["text"].to_pylist()], pa.large_string())
                rows = pa.StructArray.from_arrays([batch["digest"], batch["copies"], batch["text"]], ["digest", "copies", "text"])
                yield pa.RecordBatch.from_arrays([rows, texts], ["row", "text"])

        for rows, ids in encoded_rows(spaced(), definition, None):
            out = []
            for row, coded in zip(rows, ids):
                a = np.frombuffer(coded, dtype="<u4").astype(np.int64)
                b = np.array(pieces.encode(row["text"], num_threads=1), dtype=np.int64)
                whole = b" " + row["text"].encode()
                if b"".join(first.spelled[a].tolist()) == whole == b"".join(second.spelled[b].tolist()):
                    out.append((row["digest"], row["copies"], *align_tokens(a, b, first, second)))
                else:
                    nothing = np.zeros(0, dtype=np.int64)
                    out.append((row["digest"], row["copies"], [0] * len(MEASURES), "", nothing, nothing))
            digests, copies, measures, groups, pairs, links = zip(*out)
            listed = pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, pairs)]).astype(np.int32),
                pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (pairs, links)], ["pair", "links"]),
            )
            columns = [digests, copies, *zip(*measures), groups]
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c, f.type) for c, f in zip(columns, ALIGNED)], listed], schema=ALIGNED
            )

    return align


def look_up(rows: DataFrame, table: DataFrame, key: str, weight: str) -> DataFrame:
    """Inner join of ``rows`` with a table of unique keys that stays even if keys are frequent.

    ``weight`` is about how many rows have the key.  Keys with at least one part in
    ``MOST_FREQUENT`` of all weight are broadcast, and there are no more than that many; the
    others are too rare to burden one task.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    frequent = F.col(weight) * MOST_FREQUENT >= total
    often = F.broadcast(table.where(frequent))
    seldom = rows.join(F.broadcast(table.where(frequent).select(key)), key, "left_anti").join(table.where(~frequent), key)
    return rows.join(often, key).unionByName(seldom)


def align(docs: DataFrame, file_a: str, file_b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    The count of a pair is the number of documents that link it.  ``n_best`` are the links
    whose pair has the highest count of all with its A id, ties included; ``count_sum`` adds
    the counts of all links.  ``groups_sha256`` digests ``a1,a2|b1;a3|b2``, the ids of all
    groups in order.  A null or empty text, and one that a tokenizer does not give back
    unchanged, has no tokens: zeros and ''.  Rows with null or repeated keys stay as they are.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-alignment")
    texts = docs.select(F.col(text).alias("text")).where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    definition, model = ship(spark, file_a), spark.sparkContext.broadcast(Path(file_b).read_bytes())
    worker = lambda batches: _aligner(definition.value, model.value)(batches)
    texts.select(digest_of("text").alias("digest"), "copies", "text").mapInArrow(worker, ALIGNED_SQL).write.parquet(f"{path}/texts")
    aligned = spark.read.parquet(f"{path}/texts")

    _count_pairs(aligned, f"{path}/pairs")
    counts = spark.read.parquet(f"{path}/pairs")
    links = aligned.select("digest", F.inline("pairs"))
    summed = look_up(links, counts, "pair", "texts").groupBy("digest").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("count")).alias("count_sum"),
    )
    aligned.drop("pairs").join(summed, "digest", "left").write.parquet(f"{path}/measures")
    measures = spark.read.parquet(f"{path}/measures")

    names = [*MEASURES, "n_best", "count_sum"]
    rows = docs.select(F.col(key).alias("key"), digest_of(text).alias("digest"))
    known = look_up(rows.where("digest is not null"), measures, "digest", "copies")
    filled = known.select("key", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names], "groups_sha256")
    none = rows.where("digest is null").select("key", *[F.lit(0).cast("long").alias(n) for n in names], F.lit("").alias("groups_sha256"))
    return filled.union(none)


def digest_of(text: str) -> Column:
    """SHA-256 of a text, null for a null or empty one."""
    return F.when(F.col(text) != "", F.unhex(F.sha2(F.col(text).cast("binary"), 256)))


def _count_pairs(aligned: DataFrame, path: str) -> None:
    """Write pair, count, texts and whether no pair with the same A id has a higher count."""
    spark = aligned.sparkSession
    aligned.select("copies", F.explode("pairs.pair").alias("pair")).groupBy("pair").agg(
        F.sum("copies").alias("count"), F.count("*").alias("texts")
    ).write.parquet(f"{path}-counted")
    counted = spark.read.parquet(f"{path}-counted").withColumn("a", F.shiftright("pair", ID_BITS))
    # One row per id of A, so no more than its vocabulary has.
    highest = counted.groupBy("a").agg(F.max("count").alias("highest"))
    counted.join(F.broadcast(highest), "a").select(
        "pair", "count", "texts", (F.col("count") == F.col("highest")).alias("best")
    ).write.parquet(path)
