"""Token alignment against plain loops over the bytes of each text."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import queries, token_alignment
from shelfspark.llm.incidence import Rows
from shelfspark.llm.piece_encoder import PieceEncoder, byte_level_tokens, sentence_piece_tokens
from tests.llm.frames import ODD_TEXTS, SCHEMA, documents, real_texts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
MORE = ["\r\n(); \r x", "<s> <|endoftext|>  x", "a ▁ mark", "  \n\n tail  ", "it's 123　 wide \xa0 b", "\n", " "]


def owners(ids, tokens):
    """The place of the token that each byte belongs to."""
    return [place for place, i in enumerate(ids) for _ in tokens[i]]


def brute_force(texts):
    """Both tokenizers on whole texts, then a walk over every byte."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    a_tokens, b_tokens = byte_level_tokens(first), sentence_piece_tokens(second)
    rows = []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if any(b"".join(tokens[i] for i in ids) != (" " + text).encode() for ids, tokens in ((a, a_tokens), (b, b_tokens)) if text):
            a, b = [], []
        at_a, at_b = owners(a, a_tokens), owners(b, b_tokens)
        links = [(a[i], b[j]) for i, j in dict.fromkeys(zip(at_a, at_b))]
        groups, mates, start = [], [], 0
        for end in range(1, len(at_a) + 1):
            if end == len(at_a) or (at_a[end - 1] != at_a[end] and at_b[end - 1] != at_b[end]):
                own = [ids[at[start] : at[end - 1] + 1] for ids, at in ((a, at_a), (b, at_b))]
                groups.append("|".join(",".join(map(str, ids)) for ids in own))
                mates += [(i, j) for i in own[0] for j in own[1]]
                start = end
        rows.append((a, b, groups, links, mates))
    counts = Counter(link for r in rows for link in r[3])
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    figures = [(len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups)) for a, b, groups, links, _ in rows]
    return figures, counts, Counter(m for r in rows for m in r[4])


@pytest.mark.parametrize("pairs, slice_bytes", [(1 << 22, 1 << 20), (4096, 50)])
def test_alignment_equals_comparing_all_tokens(spark, small, monkeypatch, pairs, slice_bytes):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", pairs)
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", slice_bytes)
    texts = [*real_texts(spark, small, 60).values(), *[t for t in ODD_TEXTS if len(t or "") < 10_000], *MORE, *MORE]
    docs = documents(spark, texts, row=F.lit("clash"), a=F.lit(1)).repartition(3)
    found = {r[0]: tuple(r[1:]) for r in token_alignment.align_tokenizers(docs, *FILES).collect()}
    figures, links, mates = brute_force(texts)
    assert found == dict(enumerate(figures))
    encoded = token_alignment.encode_twice(docs, *FILES)
    sizes = token_alignment.token_sizes(*FILES)
    for kind, expected in (("overlaps", links), ("groupmates", mates)):
        assert {(r.a, r.b): r.n for r in token_alignment.pair_counts(encoded, *sizes, kind).collect()} == expected
    assert token_alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), *FILES).count() == 0


def test_alignment_query_hashes_the_groups(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    figures, _, _ = brute_force([r.text for r in docs])
    expected = Counter((r.doc_id, *f[:-1], hashlib.sha256(f[-1].encode()).hexdigest() if f[0] else "") for r, f in zip(docs, figures))
    assert Counter(map(tuple, queries.tokenizer_alignment(spark, odd).collect())) == expected


def test_sparse_product_equals_the_dense_one():
    random = np.random.default_rng(5)
    for shape in ((5, 7, 3), (1, 1, 1), (20, 4, 30)):
        dense = [random.integers(0, 4, s) * (random.random(s) < 0.4) for s in (shape[:2], shape[1:])]
        left, right = [Rows(np.concatenate([[0], np.cumsum((m > 0).sum(1))]), np.nonzero(m)[1], m[m > 0]) for m in dense]
        got, product = left @ right, np.zeros((shape[0], shape[2]), np.int64)
        product[got.pairs()] = got.values
        assert (product == dense[0] @ dense[1]).all()
        turned = left.transposed(shape[1])
        back = np.zeros(shape[1::-1], np.int64)
        back[turned.pairs()] = turned.values
        assert (back == dense[0].T).all()


def test_pieces_keep_their_ids_when_nothing_can_be_remembered():
    class Letters(PieceEncoder):
        def encode_joined(self, text):
            return np.frombuffer(text.encode(), np.uint8).astype(np.int64)

        def encode_each(self, texts):
            return list(map(self.encode_joined, texts))

    from shelfspark.llm.piece_encoder import TextPieces

    encoder = Letters([b"x"] * 256, remembered=8)
    for text in ("one two three two\nfour", "five six one seven eight nine ten eleven twelve one", " one  two \n x"):
        ids, begins = encoder.ids(TextPieces(np.frombuffer(text.encode(), np.uint8), np.array([0, 3, len(text)])))
        assert bytes(ids.astype(np.uint8)).decode() == text and begins.tolist() == [0, 3, len(text)]
