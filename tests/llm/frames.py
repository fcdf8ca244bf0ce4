"""Small document tables for the tests of corpus operators."""

import os

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Made up for these tests: odd texts that every operator has to accept.
ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "word",
    "two words",
    "...!?",
    "  wide spaces\x1cand\x85controls　",
    "café École 你好 \U0001f600 naïve",
    "same line\nsame line\n\nsame line \nsame line",
    "a" * 5000,
    "long text of many words " * 4000,
    "\x00 null \x00bytes\x00",
]


def documents(spark, texts, **more):
    """Documents with ids from 0, a source of their own every third row, and extra columns."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    for name, value in more.items():
        df = df.withColumn(name, value)
    return df


def real_texts(spark, folder, limit=200):
    """(doc_id, text) of the documents in a folder of tables."""
    return {r[0]: r[1] for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").limit(limit).collect()}
