"""Token-ID output: texts as ids of a tokenizer, in Huffman-coded files."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.huffman import Code, code_lengths, decode
from shelfspark.llm.piece_encoder import BytePairEncoder, TextPieces
from shelfspark.llm.words import byte_slices, text_blocks
from shelfspark.session import fresh_work_path

#: Longest code in bits; the decoding table has an entry for each value of so many bits.
MAX_BITS = 18
#: Ids in a block, at least one document's.
BLOCK_IDS = 1 << 20
#: Ids in a part, about.
PART_IDS = 1 << 23


@lru_cache(1)
def _encoder(definition: str) -> BytePairEncoder:
    """One encoder for all tasks of a worker."""
    return BytePairEncoder(definition)


def encode_texts(documents: DataFrame, tokenizer_file: str, end_id: int | None = 0) -> DataFrame:
    """Ids of every whole text: (doc_id, ids), one row for each input row.

    ``ids`` holds little-endian unsigned integers of two bytes, or four if the
    vocabulary needs them, with ``end_id`` behind each text's own (none if it
    is None). Null and empty texts have only that. The tokenizer is one of the
    ``tokenizers`` library whose splitting rule keeps white space with the
    word behind it, as byte-level ones do.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def encode(batches):
        encoder = _encoder(definition.value)
        for batch, data, bounds in text_blocks(batches):
            ids, begins = encoder.ids(TextPieces(data, bounds))
            if end_id is not None:
                ids, begins = np.insert(ids, begins[1:], end_id), begins + np.arange(len(begins))
            values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(begins * ids.itemsize), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column(0), values.cast(pa.binary())], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def _flat(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """A binary column as one array of integers, and where each row's begin."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    flat = np.frombuffer(values, np.uint8)[ends[0] : ends[-1]] if values is not None else np.zeros(0, np.uint8)
    return flat.view(kind) if flat.ctypes.data % kind().itemsize == 0 else flat.copy().view(kind), (ends - ends[0]) // kind().itemsize


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int | None = 0, part_ids: int = PART_IDS) -> None:
    """Encode every whole text and write the ids in ascending doc_id order.

    ``path`` gets two Parquet tables. ``codes`` has the code length of each id
    (id, length), from the counts of all ids of all documents; the codes are
    the canonical ones. ``blocks`` has the coded ids: a row is a block of whole
    documents that can be decoded by itself (part, first: ids before it in its
    part, doc_id and count of each document, bits of each stretch of 256 ids,
    payload). Parts follow each other by number, blocks in a part by ``first``.

    Rows without an id come first; rows that share an id stand side by side,
    ordered by their ids' bytes. The ids are written to the shared folder once
    and coded from there, so no text is encoded twice.
    """
    from tokenizers import Tokenizer

    spark = documents.sparkSession
    kind = np.uint16 if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else np.uint32
    work = fresh_work_path(spark, "token-ids")
    encode_texts(documents, tokenizer_file, end_id).write.option("compression", "zstd").parquet(work)
    encoded = spark.read.parquet(work)

    def count(batches):
        total = np.zeros(1, np.int64)
        for part in byte_slices(batches, 0):
            own = np.bincount(_flat(part.column(0), kind)[0])
            total = np.pad(total, (0, max(0, len(own) - len(total))))
            total[: len(own)] += own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    found = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max((r[0] for r in found), default=0) + 1, np.int64)
    for number, n in found:
        counts[number] = n
    lengths = code_lengths(counts, max(MAX_BITS, len(found).bit_length() + 1))
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id long, length int").coalesce(1).write.parquet(f"{path}/codes")
    code = spark.sparkContext.broadcast(Code(lengths))

    parts = max(1, -(-int(counts.sum()) // part_ids))
    cuts = encoded.where("doc_id is not null").approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    cuts = np.unique(np.array(cuts, np.int64))

    def compress(batches):
        for part in byte_slices(batches, 1):
            ids, begins = _flat(part.column(1), kind)
            payload, at, bits, stretches = code.value.encode(ids, begins)
            cut = lambda data, ends: pa.array([data[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            number = np.searchsorted(cuts, pc.fill_null(part.column(0), np.iinfo(np.int64).min).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(number.astype(np.int32)), part.column(0), pa.array(np.diff(begins)), cut(bits, stretches), cut(payload, at)], ["part", "doc_id", "n", "bits", "payload"])

    coded = encoded.mapInArrow(compress, "part int, doc_id long, n long, bits binary, payload binary")
    ordered = coded.repartition(parts, "part").sortWithinPartitions("part", F.asc_nulls_first("doc_id"), "n", "payload")
    ordered.mapInArrow(_pack, _BLOCK).write.option("compression", "none").parquet(f"{path}/blocks")


_BLOCK = "part int, first long, n long, doc_ids array<long>, counts array<long>, bits binary, payload binary"


def _pack(batches):
    """Join sorted documents to blocks; a block ends with its part or once it has ``BLOCK_IDS`` ids."""
    rows, part, first, n = [], None, 0, 0

    def block():
        doc_ids, counts, bits, payload = zip(*rows, strict=True)
        values = {"part": part, "first": first, "n": n, "doc_ids": list(doc_ids), "counts": list(counts), "bits": b"".join(bits), "payload": b"".join(payload)}
        types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values.values(), types, strict=True)], list(values))

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if rows and (row[0] != part or n >= BLOCK_IDS):
                yield block()
                rows, first, n = [], first + n, 0
            if row[0] != part:
                part, first = row[0], 0
            rows.append(row[1:])
            n += row[2]
    if rows:
        yield block()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files of ``write_token_files``: (doc_id, start, ids), one row for each document.

    ``start`` is the number of ids of all documents before it, ``ids`` its own
    as little-endian unsigned integers of four bytes. Only the sizes of the
    parts come to the driver.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = dict(blocks.groupBy("part").agg(F.sum("n")).collect())
    starts = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1))])
    lengths = dict(spark.read.parquet(f"{path}/codes").collect())
    table = np.zeros(max(lengths, default=0) + 1, np.int64)
    table[list(lengths)] = list(lengths.values())
    code = spark.sparkContext.broadcast(table)

    def read(batches):
        symbols = Code(code.value).table()
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, _, doc_ids, counts, bits, payload = (c[row] for c in batch.columns)
                counts = counts.values.to_numpy()
                ids = decode(np.frombuffer(payload.as_buffer(), np.uint8), counts, np.frombuffer(bits.as_buffer(), np.uint16), symbols)
                ends = np.cumsum(counts)
                own = pa.array([ids[a:b].tobytes() for a, b in zip(ends - counts, ends, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(starts[part.as_py()] + first.as_py() + ends - counts), own], ["doc_id", "start", "ids"])

    return blocks.mapInArrow(read, "doc_id long, start long, ids binary")
