"""Lexical search against a brute-force ranking, and sharding against its rules."""

import glob
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfspark.llm import lexical_search, queries, sharding
from shelfspark.llm.lexical_search import rank_documents
from tests.llm.frames import ODD_TEXTS, SCHEMA, documents, real_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    """Every document scored for every item."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = set()
    for item, words in wanted.items():
        scored = []
        for doc, c in counts:
            length = 50 + 50 * c.total() * n_docs // n_terms if n_terms else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in words if c[t])
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored, key=lambda s: s[:3])[:k], 1)}
    return rows


@pytest.mark.parametrize("block", [4_000_000, 300])
def test_search_ranks_as_scoring_all_documents_does(spark, small, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", block)
    texts = [*real_texts(spark, small).values(), *ODD_TEXTS, "Same words", "same WORDS", "same words"]
    items = [(1, texts[3]), (2, "same words"), (2, "wide spaces"), (3, None), (4, "?!"), (5, "nowherefound"), (None, "café naïve"), (7, " ".join(t or "" for t in texts[:20]))]
    docs = documents(spark, texts, score=F.lit("clash"), rank=F.lit(1))
    found = rank_documents(docs.repartition(3), spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert {tuple(r) for r in found.collect()} == brute_force(list(enumerate(texts)), items, 7)


def test_search_in_several_passes_and_over_nothing(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 3)
    texts = ["a b c", "a a b", None, "c d e f", "b"]
    items = [(f"q{i}", t) for i, t in enumerate(["a c", "b", "e f a", "d"])]
    schema = "item_id string, text string"
    found = rank_documents(documents(spark, texts), spark.createDataFrame(items, schema), k=2)
    assert {tuple(r) for r in found.collect()} == brute_force(list(enumerate(texts)), items, 2)
    assert rank_documents(documents(spark, texts), spark.createDataFrame([], schema)).count() == 0
    assert rank_documents(spark.createDataFrame([], SCHEMA), spark.createDataFrame(items, schema)).count() == 0


def test_item_search_reads_whole_tables(spark, small):
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    assert {tuple(r) for r in queries.item_search(spark, small).collect()} == brute_force(docs, items, 50)


def test_shards_follow_weights_and_move_few_keys(spark):
    keys = spark.range(20_000).select(F.col("id").alias("doc_id"))
    shards = keys.select("doc_id", *[sharding.shard_of("doc_id", w).alias(n) for n, w in {"even": (1, 1, 1), "more": (1, 1, 1, 1), "heavy": (1, 2, 1), "gone": (1, 0, 1)}.items()]).toPandas()
    assert ((shards.even == shards.more) | (shards.more == 3)).all()
    assert ((shards.even == shards.heavy) | (shards.heavy == 1)).all()
    assert ((shards.even == shards.gone) | (shards.even == 1)).all()
    assert shards.more.value_counts(normalize=True).between(0.23, 0.27).all()
    assert 0.48 < (shards.heavy == 1).mean() < 0.52
    with pytest.raises(ValueError):
        sharding.shard_of("doc_id", (0, 0))


def test_slots_have_no_gaps_whatever_key_is_frequent(spark, scratch):
    rows = [(None if i % 9 == 0 else 7 if i % 3 else i, f"text {i}", "old") for i in range(3000)]
    records = spark.createDataFrame(rows, "`a key` long, text string, shard string").repartition(7)
    placed = sharding.place_in_shards(records, (1, 3, 1, 0), key="a key")
    got = placed.toPandas()
    assert sorted(got.text) == sorted(r[1] for r in rows)
    assert got.groupby("a key", dropna=False).shard.nunique().max() == 1
    for _, slots in got.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    sharding.write_shards(placed, f"{scratch}/shards", rows_per_file=500)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(tuple, back.select("text", "shard", "slot").collect())) == sorted(map(tuple, got[["text", "shard", "slot"]].itertuples(index=False)))
    assert back.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 500
    assert sharding.place_in_shards(spark.createDataFrame([], SCHEMA), (1, 1)).count() == 0


def test_document_shards_of_odd_tables(spark, odd):
    import zlib

    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = queries.document_shards(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key") or r.doc_id is None
        assert r.grown_shard in (r.shard, 16)


def test_document_shards_hold_whole_documents(spark, scratch):
    from shelfspark.session import work_path

    documents = spark.createDataFrame([(i, None if i % 7 == 0 else f"text {i} " * (i % 5), f"source {i % 3}") for i in range(400)], "doc_id long, text string, source string")
    documents.write.parquet(f"{scratch}/documents.parquet")
    assert queries.document_shards(spark, scratch).count() == 400
    written = max(glob.glob(work_path(spark, "document-shards").removeprefix("file:") + "/*"), key=os.path.getmtime)
    assert {name for name in os.listdir(written) if name.startswith("shard=")} == {f"shard={i}" for i in range(16)}
    assert sorted(map(repr, spark.read.parquet(written).select(documents.columns).collect())) == sorted(map(repr, documents.collect()))
