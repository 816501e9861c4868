import os
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keyloom.llm import token_alignment

FILE_A, FILE_B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made-up texts, among them strings that look like special tokens.
TEXTS = [
    "The aligned tokens, of course.", "The aligned tokens, of course.", None, "", " ", "  two  blanks\n\n\tand tabs ",
    "a <|endoftext|> b <s></s>", "漢字 and 𝔘nicode é", "unbelievable counterexamples " * 40, "z" * 3000, "The The the",
]


def plain_groups(text, tokenizer, pieces):
    """[(A ids, B ids)] by walking through the bytes of both token sequences."""
    encoded = tokenizer.encode(" " + text, add_special_tokens=False)
    alphabet = token_alignment.byte_alphabet()
    a = [(i, len(bytes(alphabet[c] for c in t))) for i, t in zip(encoded.ids, encoded.tokens)]
    b = [(i, 1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode())) for i in pieces.encode(text)]
    groups, left, right, gap = [], [], [], 0
    while a or b:
        if gap <= 0:
            i, n = a.pop(0)
            left.append(i)
            gap += n
        else:
            i, n = b.pop(0)
            right.append(i)
            gap -= n
        if gap == 0:
            groups.append((left, right))
            left, right = [], []
    return groups


@pytest.mark.parametrize("most_frequent", [50_000, 3])
def test_measures_equal_a_plain_version(spark, monkeypatch, most_frequent):
    monkeypatch.setattr(token_alignment, "MOST_FREQUENT", most_frequent)
    tokenizer, pieces = Tokenizer.from_file(FILE_A), SentencePieceProcessor(model_file=FILE_B)
    tokenizer.encode_special_tokens = True
    groups = [plain_groups(t, tokenizer, pieces) if t else [] for t in TEXTS]
    links = [Counter(p for a, b in g for p in product(a, b)) for g in groups]
    counts = Counter(p for link in links for p in link)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    expected = []
    for k, (g, link) in enumerate(zip(groups, links)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        expected.append((
            k, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), link.total(),
            sum(n for p, n in link.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in link.items()),
            sha256(written.encode()).hexdigest() if g else "",
        ))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 as digest", "2 as key")
    assert sorted(map(tuple, token_alignment.align(docs, FILE_A, FILE_B).collect())) == expected


def test_large_groups_count_like_small_ones(monkeypatch):
    rng = np.random.default_rng(3)
    group_a, group_b = np.sort(rng.integers(0, 5, 60)), np.sort(np.r_[np.arange(5), rng.integers(0, 5, 60)])
    group_a = np.sort(np.r_[np.arange(5), group_a])
    a, b = rng.integers(0, 4, len(group_a)), rng.integers(0, 4, len(group_b))
    plain = Counter((x, y) for g, x in zip(group_a, a) for h, y in zip(group_b, b) if g == h)
    for limit in (0, 150, 10_000):
        monkeypatch.setattr(token_alignment, "SMALL_GROUP", limit)
        pairs, links = token_alignment.counted_pairs(group_a, a, group_b, b, 5)
        assert {(p >> token_alignment.ID_BITS, p & (1 << token_alignment.ID_BITS) - 1): n for p, n in zip(pairs.tolist(), links.tolist())} == plain


def test_repeated_and_null_keys_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (1, None)], "doc_id long, text string")
    found = token_alignment.align(docs, FILE_A, FILE_B).collect()
    assert sorted(r.count_sum for r in found) == [0, 6, 6, 6]
    assert token_alignment.align(docs.limit(0), FILE_A, FILE_B).count() == 0
