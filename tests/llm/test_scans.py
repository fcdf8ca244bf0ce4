"""Operators that look at one document at a time, against plain Python."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import decontamination, language, pii, queries, quality_classifier, quality_rules
from shelfspark.llm.labelled import labelled_sample
from shelfspark.llm.words import PLAIN_WORDS, Words
from tests.llm.frames import ODD_TEXTS, SCHEMA, documents, real_texts

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_words_equal_a_regular_expression():
    texts = [t or "" for t in ODD_TEXTS]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *(len(t.encode()) for t in texts)])
    for classes, pattern in ((None, SPACED), (PLAIN_WORDS, PLAIN)):
        words = Words(data, bounds) if classes is None else Words(data, bounds, classes)
        found = [data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)]
        assert found == [w for t in texts for w in pattern.findall(t)]
        hashes = dict(zip(found, words.hashes()))
        assert [hashes[w] for w in found] == list(words.hashes()) and len(set(hashes.values())) == len(hashes)


def _counts(text):
    words = SPACED.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)]


def test_statistics_equal_plain_counts(spark, small):
    texts = [*ODD_TEXTS, *real_texts(spark, small).values(), "a b a b a b x y", "# a\n# a\n&|<>"]
    trees = quality_rules.fit_trees(np.zeros((0, 9)), np.zeros(0), [0] * 9)
    rows = quality_rules.quality_verdicts(documents(spark, texts, kept=F.lit("clash")), trees).orderBy("doc_id").collect()
    assert [[r[c] for c in quality_rules.COUNTS] for r in rows] == [_counts(t or "") for t in texts]
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in rows)
    assert not any(r.kept and r.base_failed for r in rows)


def test_trees_learn_and_stay_monotonic():
    random = np.random.default_rng(3)
    x = random.random((3000, 2))
    y = ((x[:, 0] < 0.5) ^ (random.random(3000) < 0.1)).astype(float)
    trees = quality_rules.fit_trees(x, y, [-1, 0])
    assert ((trees.margins(x) > 0) == (x[:, 0] < 0.5)).mean() > 0.97
    line = np.stack([np.linspace(0, 1, 500), np.full(500, 0.3)], 1)
    assert (np.diff(trees.margins(line)) <= 1e-12).all()


def _base_spans(text):
    spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0:
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


# Made up for this test; none of these belongs to anybody.
IDENTIFYING = [
    "mail a.b+c@ex-ample.co.uk, a@b, @x.y, a@@b.c d@e.f@g.h x@y..z",
    "1.2.3.4.5.6.7.8 999.1.1.1 1.2.3 0001.2.3.255 12.13.14.15.16",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111 5500005555555559000",
    "+1 (659) 555-3949 +49 30 +1-2 ++123456789 +1234567890123456 1+22 333 44 55",
    "see https://example.com/a?b=c. IBAN: DE89 3704 0044 0532 0130 00, account no. 12345678",
]


def test_pii_keeps_the_base_spans(spark, small):
    random = np.random.default_rng(5)
    noise = ["".join(random.choice(list("0123456789.+-@ a()"), 60)) for _ in range(400)]
    texts = [*ODD_TEXTS, *IDENTIFYING, *noise, *real_texts(spark, small).values()]
    rows = pii.find_pii(documents(spark, texts, spans=F.lit(1))).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        assert [(s.start, s.rank, s.end) for s in row.spans if s.rank < 4] == _base_spans(text or "")
    added = {(s.kind, IDENTIFYING[4][s.start : s.end]) for s in rows[len(ODD_TEXTS) + 4].spans}
    assert added >= {("url", "https://example.com/a?b=c"), ("account", "DE89 3704 0044 0532 0130 00"), ("account", "12345678")}


def _hits(text, items, window):
    words = PLAIN.findall(text.translate(LOWER))
    hit, ids = set(), set()
    for item_id, item in items:
        own = PLAIN.findall(item.translate(LOWER))
        for i in range(max(len(own) - window + 1, min(len(own), 1))):
            part = own[i : i + window]
            for j in range(len(words) - len(part) + 1):
                if words[j : j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    ids.add(item_id)
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("part_bytes", [1 << 20, 60])
def test_benchmark_hits_equal_a_search(spark, part_bytes):
    items = [("7", "One two three, four five"), ("12", "two THREE four"), ("3", "café"), ("4", "??"), ("5", None), (None, "text"), ("6", ""), ("12", "six six six six"), ("8", "one two three four nine")]
    texts = [*ODD_TEXTS, "one two three four five", "One, two\nthree four five six six six six six", "zero two three·four", "CAFÉ cafés café", "two three", "four five", "x one two three four nine"]
    found = decontamination.benchmark_hits(documents(spark, texts, items=F.lit(1)), spark.createDataFrame(items, "item_id string, text string"), 3, part_bytes)
    usable = [x for x in items if None not in x]
    rows = found.orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, sorted(r["items"])) for r in rows] == [_hits(t or "", usable, 3) for t in texts]
    for text, row in zip(texts, rows, strict=True):
        assert sum(len(PLAIN.findall(text[s.start : s.end])) for s in row.spans) == row.n_hit


def test_languages_on_held_out_documents(spark, data_root):
    rows = queries.document_language(spark, f"{data_root}/sf0.01").join(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id").where("held_out")
    right, n = rows.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right / n > 0.97


def test_languages_of_odd_texts(spark):
    sample = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en")], "doc_id long, text string, label string")
    profiles = language.fit(sample)
    rows = language.languages(documents(spark, [*ODD_TEXTS, "the dog", "und der"], score=F.lit("x")), profiles).orderBy("doc_id").collect()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in t or "")) and 0 <= r.score <= 1 for r, t in zip(rows, ODD_TEXTS))
    assert [r.lang_pred for r in rows[-2:]] == ["en", "de"]
    assert {r.lang_pred for r in language.languages(documents(spark, ["a b"]), {}).collect()} == {"und"}


def test_a_text_scores_alike_whatever_stands_beside_it(spark, small):
    texts = [t for t in real_texts(spark, small).values()][:40]
    sample = documents(spark, texts).select("doc_id", "text", (F.col("doc_id") % 2).alias("label"))
    weights, profiles = quality_classifier.fit(sample), language.fit(sample.withColumn("label", F.col("label").cast("string")))
    for score in (lambda d: quality_classifier.quality_scores(d, weights), lambda d: language.languages(d, profiles)):
        together = {r.doc_id: r.score for r in score(documents(spark, texts).coalesce(1)).collect()}
        apart = {r.doc_id: r.score for r in score(documents(spark, texts).repartition(40, "doc_id")).collect()}
        assert together == pytest.approx(apart, abs=1e-12)


def test_quality_on_held_out_documents(spark, data_root):
    rows = queries.document_quality(spark, f"{data_root}/sf0.01").join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id").where("held_out")
    right, n = rows.agg(F.sum((F.col("quality") == F.col("predicted")).cast("int")), F.count("*")).first()
    assert n > 50 and right / n > 0.93


def test_empty_tables_and_single_labels(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    sample = labelled_sample(empty, labels, "quality", 10)
    weights, trees, profiles = quality_classifier.fit(sample), quality_rules.fit(sample), language.fit(sample.withColumn("label", F.col("label").cast("string")))
    for result in (quality_classifier.quality_scores(empty, weights), quality_rules.quality_verdicts(empty, trees), language.languages(empty, profiles), pii.find_pii(empty), decontamination.benchmark_hits(empty, empty.withColumn("item_id", F.lit("1")))):
        assert result.count() == 0
    rows = quality_classifier.quality_scores(documents(spark, ODD_TEXTS), weights).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.score == 0.5 for r in rows)


def test_digest_of_spans(spark, small):
    rows = queries.document_pii(spark, small).collect()
    texts = real_texts(spark, small)
    names = ["email", "ip", "card", "phone"]
    for row in rows:
        spans = _base_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in names] == [sum(s[1] == i for s in spans) for i in range(4)]


def test_address_parts_may_have_any_number_of_zeros():
    text = f"at 1.2.3.{'0' * 5000} and 1.2.3.{'0' * 5000}256"
    assert [s for s in pii.find_spans(text) if s[2] == "ip"] == [(3, 5009, "ip")]
