"""Operators that compare or combine documents, and the pipeline, against plain Python."""

import os
from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfspark.llm import near_duplicates, passages, source_mix, token_files, toxicity
from shelfspark.llm.components import connected_components
from shelfspark.llm.huffman import Code, code_lengths, decode
from tests.llm.frames import ODD_TEXTS, SCHEMA, documents, real_texts


def _groups(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(201, 202), (202, 203), (203, 201), (300, 300), (205, 203)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    links = [x for x in links if x[0] != x[1]]
    want = _groups(links, {n for link in links for n in link})
    assert found == want


def _word_set(text, size):
    words = [w.lower() for w in (text or "").encode().split()]
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, small, size):
    random = np.random.default_rng(8)
    base = " ".join(f"w{i}" for i in random.integers(0, 500, 120))
    edited = []
    for _ in range(60):  # near-copies of one text, some of which only others link to it
        words = base.split()
        for at in random.integers(0, 120, random.integers(1, 9)):
            words[at] = f"x{random.integers(0, 9)}"
        edited.append(" ".join(words))
    texts = [*ODD_TEXTS, "WORD", "Two  Words", base, base, *edited, *list(real_texts(spark, small).values())[:60]]
    rows = near_duplicates.near_duplicates(documents(spark, texts, n=F.lit(1), component_id=F.lit(1)), size).collect()
    sets = [_word_set(t, size) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = _groups(links, range(len(texts)))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_near_duplicates_of_repeated_rows_and_missing_ids(spark):
    rows = [(5, "a b c"), (5, "a b c"), (2, "a b c"), (None, "a b c"), (7, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (2, 2), (5, 2), (5, 2), (7, 7)]
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_passages(spark):
    random = np.random.default_rng(2)
    fresh = lambda n: [f"v{i}" for i in random.integers(0, 10**6, n)]
    passage, short, twin = fresh(80), fresh(30), fresh(300)
    fuzzy = passage.copy()
    fuzzy[20], fuzzy[50:51] = "changed", ["two", "words"]
    texts = [fresh(200) + passage + fresh(100), fresh(40) + passage, fuzzy + fresh(70), fresh(150) + short, short + fresh(150), fresh(400), twin, twin]
    rows = passages.shared_passages(documents(spark, [*(" ".join(t).upper() for t in texts), *ODD_TEXTS], start=F.lit(1))).collect()
    found = {(r.doc_id, r.start, r.end, r.other_id) for r in rows}
    assert {(0, 200, 280, 1), (1, 40, 120, 0), (2, 0, 81, 0), (6, 0, 300, 7), (7, 0, 300, 6)} <= found
    assert {r.doc_id for r in rows} == {0, 1, 2, 6, 7}


def test_copies_are_passages_of_all_their_words(spark):
    texts = ["Ünï-code, 2 words\x00more " * 12, "too short", None]
    rows = passages.shared_passages(documents(spark, [*texts, *texts])).collect()
    assert {tuple(r) for r in rows} == {(0, 0, 60, 3, 0, 60, 60), (3, 0, 60, 0, 0, 60, 60)}


def test_chains_follow_both_texts():
    stretches = np.array([[0, 10, 50, 60], [12, 30, 62, 80], [32, 40, 5, 13], [45, 60, 95, 110], [400, 420, 450, 470]])
    assert sorted(map(tuple, passages.chain(stretches))) == [(0, 1, 3), (2,), (4,)]


def test_alignment_counts_equal_words_between_insertions():
    a = np.arange(100, 160, dtype=np.uint64)
    b = np.insert(a, [20, 34], [1, 2])
    assert passages.align(a, b, np.array([[5, 13, 5, 13], [40, 48, 42, 50]]), 50, 0.8) == [(0, 60, 0, 62, 60)]
    assert passages.align(a, b, np.array([[5, 13, 5, 13]]), 50, 0.8) == [(0, 60, 0, 62, 60)]


def test_passages_with_evenly_spread_edits(spark):
    random = np.random.default_rng(4)
    fresh = lambda n: [f"v{i}" for i in random.integers(0, 10**6, n)]
    texts = []
    for every in (5, 8, 10, 12):
        for length in (50, 60, 200):
            passage, first = fresh(length), random.integers(0, every)
            edited = [f"edit{random.integers(0, 10**6)}" if i % every == first else word for i, word in enumerate(passage)]
            texts += [fresh(60) + passage + fresh(60), fresh(30) + edited + fresh(90)]
    rows = passages.shared_passages(documents(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, r.other_id) for r in rows} == {(i, i ^ 1) for i in range(len(texts))}


def test_passages_behind_earlier_excerpts(spark):
    random = np.random.default_rng(5)
    fresh = lambda n: [f"v{i}" for i in random.integers(0, 10**6, n)]
    passage = fresh(60)
    excerpts = [fresh(50) + passage[i % 21 : i % 21 + 40] + fresh(50) for i in range(40)]
    edited = [f"edit{i}" if i % 10 == 9 else word for i, word in enumerate(passage)]
    texts = [*excerpts, fresh(70) + passage + fresh(30), fresh(10) + passage + fresh(80), fresh(10) + edited + fresh(20)]
    rows = passages.shared_passages(documents(spark, [" ".join(t) for t in texts])).collect()
    assert {r.doc_id for r in rows} == {40, 41, 42}


def test_mix_meets_targets(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("preference", F.col("doc_id") % 3 + 1).withColumn("size", F.lit("clash"))
    weights = spark.createDataFrame([(f"src{i}", float(1 + i % 4)) for i in range(19)], "source string, weight double")
    plan = source_mix.plan_mix(docs, weights)
    rows = plan.copies(docs.withColumn("words", source_mix.word_count())).select("source", "preference", "words", "mix.target", "mix.source_size", "mix_copies").collect()
    assert sorted(r.words for r in rows) == sorted(len((r.text or "").encode().split()) for r in docs.collect())
    by = defaultdict(list)
    for r in rows:
        by[r.source].append(r)
        assert 0 <= r.mix_copies <= 3
    assert sum(v[0].target for v in by.values()) == pytest.approx(sum(v[0].source_size for v in by.values()))
    for name, own in by.items():
        assert own[0].source_size == sum(r.words for r in own)
        assert abs(sum(r.words * r.mix_copies for r in own) - own[0].target) <= max(r.words for r in own), name
    liked = [np.mean([r.mix_copies for r in rows if r.preference == p]) for p in (1, 2, 3)]
    assert liked[0] < liked[1] < liked[2]
    assert source_mix.mix_sources(docs, plan).count() == sum(r.mix_copies for r in rows)
    assert sorted(source_mix.plan_mix(docs, weights).copies(docs).select("doc_id", "mix_copies").collect()) == sorted(plan.copies(docs).select("doc_id", "mix_copies").collect())


def test_mix_targets_are_capped_and_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 1000), ("d", 0)], "source string, source_size long")
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), (None, 1.0), ("d", 5.0)], "source string, weight double")
    assert {r.source: r.target for r in source_mix.source_targets(sizes, weights, 3.0).collect()} == {"a": 30, "b": 300, None: 780, "d": 0}


def test_mix_of_odd_rows(spark):
    for texts in (ODD_TEXTS, []):
        docs = documents(spark, texts) if texts else spark.createDataFrame([], SCHEMA)
        weights = docs.select("source").distinct().withColumn("weight", F.lit(1.0))
        assert source_mix.plan_mix(docs, weights).copies(docs).count() == len(texts)


@pytest.mark.parametrize(("symbols", "limit"), [(1, 16), (2, 16), (300, 9), (300, 16), (40000, 18)])
def test_huffman_round_trip(symbols, limit):
    random = np.random.default_rng(symbols)
    counts = np.floor(1e6 / (random.permutation(symbols) + 1) ** 1.2).astype(np.int64)
    lengths = code_lengths(counts, limit)
    assert lengths.max() <= limit and (symbols == 1 or (2.0 ** -lengths[lengths > 0].astype(float)).sum() == 1)
    heap = [int(c) for c in counts if c]
    heapify(heap)
    least = 0
    while len(heap) > 1:
        least += (both := heappop(heap) + heappop(heap))
        heappush(heap, both)
    assert (lengths * counts).sum() >= least and (lengths.max() == limit or symbols == 1 or (lengths * counts).sum() == least)
    ids = random.choice(symbols, 5000, p=counts / counts.sum())
    begins = np.array([0, 0, 3, 259, 259, 4000, 5000])
    code = Code(lengths)
    payload, _, bits, _ = code.encode(ids, begins)
    assert (decode(payload, np.diff(begins), bits, code.table()) == ids).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, small, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    spaces = [" a  b\n\n c\t\td   e\x1c\x1cf \n", "it's they'll 've\n's", "x\r\ny 　 z", "!\x1cfoo 12 34ab"]
    texts = [*ODD_TEXTS, *spaces, *real_texts(spark, small).values()]
    token_files.write_token_files(documents(spark, texts, ids=F.lit(1)).repartition(5), f"{scratch}/tokens", file, part_ids=20_000)
    rows = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    at = 0
    for i, (text, row) in enumerate(zip(texts, rows, strict=True)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (i, at, ids)
        at += len(ids)
    assert spark.read.parquet(f"{scratch}/tokens/blocks").select("part").distinct().count() > 1
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch}/none", file)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_toxicity_network_slopes():
    random = np.random.default_rng(1)
    shapes = {"unit": (6, toxicity.INPUT), "attention": (2 * toxicity.STATE,), "out": (2 * toxicity.STATE,), "constant": (1,)}
    for side in ("forth", "back"):
        shapes |= {f"in_{side}": (toxicity.INPUT, 3 * toxicity.STATE), f"bias_{side}": (3 * toxicity.STATE,), f"state_{side}": (toxicity.STATE, 3 * toxicity.STATE)}
    model = toxicity.Network(np.zeros(0, np.uint64), {k: random.normal(0, 0.5, s) for k, s in shapes.items()})
    at = np.arange(2 * toxicity.WINDOW).reshape(2, -1)
    at[1, 9:] = -1
    x = random.normal(0, 1, (at.size + 1, toxicity.INPUT))
    logit, run = model.forward(model.gate_inputs(x), at)
    slopes, _ = model.backward(x, at, run, np.array([1.0, -2.0]))
    for name, slope in slopes.items():
        place = tuple(random.integers(0, n) for n in slope.shape)
        step = 1e-2
        model.weights[name][place] += step
        up = model.forward(model.gate_inputs(x), at)[0] @ [1, -2]
        model.weights[name][place] -= 2 * step
        down = model.forward(model.gate_inputs(x), at)[0] @ [1, -2]
        model.weights[name][place] += step
        assert (up - down) / (2 * step) == pytest.approx(slope[place], abs=0.02, rel=0.05), name


def test_toxicity_learns_words_and_beginnings(spark):
    # Made up for this test: "grumble" and words that begin with "snarl" count as toxic.
    random = np.random.default_rng(6)
    texts, labels = [], []
    for i in range(500):
        words = [f"{a}{b}" for a, b in zip(random.choice(["lo", "mi", "tar", "ne"], 90), random.choice(["ra", "sel", "to", "vin"], 90))]
        if i % 4 == 0:
            words[int(random.integers(0, 90))] = "Grumble!" if i % 8 else f"snarl{random.choice(['ra', 'sel', 'to', 'vin'])}"
        texts.append(" ".join(words))
        labels.append(float(i % 4 == 0))
    rows = documents(spark, texts).select("doc_id", "text", F.array(*map(F.lit, labels))[F.col("doc_id").cast("int")].alias("label"))
    model = toxicity.fit(rows.where("doc_id < 360"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(rows, model).collect()}
    assert np.mean([(scores[i] >= 0.7) == (labels[i] == 1) for i in range(360, 500)]) > 0.95
    odd = toxicity.toxicity_scores(documents(spark, ODD_TEXTS, score=F.lit(1)), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)
    untrained = toxicity.fit(rows.where("label = 0"))
    assert {r.score for r in toxicity.toxicity_scores(rows, untrained).collect()} == {0.5}


def test_pipeline_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, odd).cache()
        assert kept.columns == columns and 0 < kept.count()
        assert all(r.text == texts[r.doc_id] for r in kept.select("doc_id", "text").collect())
        if name == "language":
            assert kept.count() == sum(any(c.isalpha() for c in t or "") for t in texts.values())
        if name == "near_duplicates":
            groups = near_duplicates.near_duplicates(docs)
            assert kept.count() == groups.select("component_id").distinct().count()
        docs = kept
    rows = corpus_pipeline.write_tokens(spark, docs, odd).collect()
    assert len(rows) == docs.count()
    first = min(rows, key=lambda r: r.start)
    assert first.start == 0 and first.doc_id == min(r.doc_id for r in rows)


def test_pipeline_of_an_empty_table(spark, small):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).count() == 0
