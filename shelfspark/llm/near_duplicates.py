"""MinHash near-duplicates: an LSH forest proposes pairs, full shingle sets confirm them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.components import connected_components
from shelfspark.llm.words import SPACED_WORDS, U64, Words, byte_slices, distinct_in_texts, mix, shingles, sums, text_blocks
from shelfspark.session import fresh_work_path

#: Sorted orders of the forest. Two sets of similarity s share the first d values of one with probability s ** d.
TREES = 16
#: Prefix lengths at which neighbours in an order are sought, deepest first.
DEPTHS = (6, 3)
_VALUES = TREES * DEPTHS[0]
_FACTORS = np.random.default_rng(77).integers(0, 2**63, _VALUES, dtype=U64) * U64(2) + U64(1)
#: Bits of the sketches of two sets that may differ. At a similarity of 0.8, 19 differ on average, and over 42 once in 100,000 pairs.
SKETCH_LIMIT = 42
#: Up to so many ids are broadcast, about 80 MB.
BROADCAST_IDS = 2_000_000
#: Nodes in a block when groups are compared with what is left beside them.
BLOCK = 128


def _sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(data, bounds, SPACED_WORDS, lower=True)
    return distinct_in_texts(*shingles(words.hashes(), words.first, size))


def _signatures(documents: DataFrame, size: int) -> DataFrame:
    """For each document: the size and two hashes of its shingle set, a sketch, and the prefixes of its place in each tree."""

    def sign(batches):
        for batch, data, bounds in text_blocks(batches):
            sets, first = _sets(data, bounds, size)
            some = np.flatnonzero(np.diff(first))
            low = np.zeros((batch.num_rows, _VALUES), U64)
            if len(some):
                for i, factor in enumerate(_FACTORS):
                    low[some, i] = np.minimum.reduceat((sets * factor) >> U64(32), first[some])
            bits = (low & U64(3)).reshape(-1, 3, 32) << (2 * np.arange(32, dtype=U64))
            columns = {"doc_id": batch.column(0), "n": pa.array(np.diff(first).astype(np.int64))}
            for name, factor in (("set_a", 0xD6E8FEB86659FD93), ("set_b", 0xA0761D6478BD642F)):
                columns[name] = pa.array(sums(mix(sets * U64(factor)), first).view(np.int64))
            columns["sketch"] = pa.array(list(bits.sum(2, dtype=U64).view(np.int64)), pa.list_(pa.int64()))
            tree = low.reshape(-1, TREES, DEPTHS[0])
            for depth in DEPTHS:
                prefix = np.broadcast_to(np.arange(TREES, dtype=U64), tree.shape[:2]).copy()
                for k in range(depth):
                    prefix = mix((prefix * U64(0x9E3779B97F4A7C15)) ^ tree[:, :, k])
                columns[f"depth_{depth}"] = pa.array(list(prefix.view(np.int64)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    arrays = ", ".join(f"depth_{d} array<long>" for d in DEPTHS)
    return documents.select("doc_id", "text").mapInArrow(sign, f"doc_id long, n long, set_a long, set_b long, sketch array<long>, {arrays}")


def texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents in a written table of ids, so that other texts aren't shuffled.

    Up to ``BROADCAST_IDS`` ids go to every executor; more are joined by shuffling.
    """
    ids = ids.toDF("wanted").distinct()
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return documents.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi")


def _confirmed(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share at least ``percent`` of their union."""
    texts = texts_of(documents, pairs.select("a").union(pairs.select("b")))
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")

    def confirm(batches):
        for part in byte_slices(batches, 2, 3, size=1 << 20):
            n = part.num_rows
            texts = pa.RecordBatch.from_arrays([pa.concat_arrays([part.column(2), part.column(3)])], ["text"])
            (_, data, bounds), = text_blocks([texts], max_bytes=1 << 62)
            sets, first = _sets(data, bounds, size)
            sizes = np.diff(first)
            keys = np.sort(np.repeat(np.tile(np.arange(n, dtype=U64), 2), sizes) << U64(54) | sets)
            shared = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> U64(54)).astype(np.int64), minlength=n)
            alike = (100 * shared >= percent * (sizes[:n] + sizes[n:] - shared)) & (shared > 0)
            yield part.select(["a", "b"]).filter(pa.array(alike))

    return both.mapInArrow(confirm, "a long, b long")


def _differing(x: str, y: str) -> Column:
    """Bits in which two sketches differ."""
    first, *more = (F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i])) for i in range(3))
    return sum(more, first)


def _close(x: str, y: str, percent: int) -> Column:
    """Whether two sets can be similar enough by their sizes and sketches."""
    return (100 * F.least(f"{x}.n", f"{y}.n") >= percent * F.greatest(f"{x}.n", f"{y}.n")) & (_differing(x, y) <= SKETCH_LIMIT)


def _linked_in_blocks(apart: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes that share a region but are in different parts.

    ``apart`` has a row for each node of a region with several parts: the node
    and its part (own), and the region's largest part (main). Nodes outside
    the main part are compared with all nodes around that part. Rather than a
    row for each pair, blocks of ``BLOCK`` nodes meet blocks of ``BLOCK`` nodes,
    and a task counts the shingles that they share by matrix products. Nodes
    that have nobody close by sketch and size are left out before. A node
    gives one link to each part that it is linked with.
    """
    near = (F.col("x.own.part") != F.col("y.own.part")) & (F.col("x.region") == F.col("y.region")) & _close("x.own", "y.own", percent)
    outside = F.col("own.part") != F.col("main")
    around = lambda one, other: one.alias("x").join(other.alias("y"), near, "left_semi").select("main", "own.node", "own.part").distinct()
    asking, asked = around(apart.where(outside), apart), around(apart, apart.where(outside))
    spark = apart.sparkSession
    tables = []
    for name, frame in (("asking", asking), ("asked", asked)):
        path = fresh_work_path(spark, name)
        frame.write.parquet(path)
        rows = spark.read.parquet(path)
        counts = rows.groupBy("main").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(f"{name}_blocks"))
        tables.append((rows, counts))
    (asking, own), (asked, others) = tables
    blocks = own.join(others, "main")
    place = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = asking.join(blocks, "main").select("main", "node", "part", F.lit(True).alias("asks"), place("asking_blocks").alias("i"), every("asked_blocks").alias("j"))
    sides = sides.union(asked.join(blocks, "main").select("main", "node", "part", F.lit(False), every("asking_blocks").alias("i"), place("asked_blocks").alias("j")))
    texts = texts_of(documents, asking.select("node").union(asked.select("node"))).withColumnRenamed("doc_id", "node")
    met = sides.join(texts, "node").groupBy("main", "i", "j").agg(F.collect_list(F.struct("node", "part", "asks", "text")).alias("nodes"))

    def compare(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                node, part, asks, text = batch.column(0)[k].values.flatten()
                node, part, asks = node.to_numpy(), part.to_numpy(), asks.to_numpy(zero_copy_only=False)
                sets, sizes = [], []
                for _, data, bounds in text_blocks([pa.RecordBatch.from_arrays([text], ["text"])]):
                    own, first = _sets(data, bounds, size)
                    sets.append(own)
                    sizes.append(np.diff(first))
                sizes = np.concatenate(sizes)
                _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
                owner, twice = np.repeat(np.arange(len(node)), sizes), count > 1
                number = np.cumsum(twice) - 1
                owner, shingle = owner[twice[shingle]], number[shingle[twice[shingle]]]
                shared = np.zeros((asks.sum(), (~asks).sum()), np.float32)
                row = np.where(asks, np.cumsum(asks), np.cumsum(~asks)) - 1
                for begin in range(0, int(twice.sum()), 8192):
                    here = (shingle >= begin) & (shingle < begin + 8192)
                    x, y = (np.zeros((n, 8192), np.float32) for n in shared.shape)
                    for table, side in ((x, asks), (y, ~asks)):
                        of = here & side[owner]
                        table[row[owner[of]], shingle[of] - begin] = 1
                    shared += x @ y.T
                alike = 100 * shared >= percent * (sizes[asks][:, None] + sizes[~asks] - shared)
                a, b = np.nonzero(alike & (part[asks][:, None] != part[~asks]))
                _, one = np.unique(np.stack([a, part[~asks][b]], 1), axis=0, return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(node[asks][a[one]]), pa.array(node[~asks][b[one]])], ["a", "b"])

    return met.select("nodes").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by near-copies: (doc_id, n_shingles, component_id), one row for each input row.

    Words are runs of anything but ASCII white space, without regard to the
    case of A to Z; a document's set are its distinct runs of
    ``shingle_words`` words, or all its words if it has fewer. Documents are
    linked if their sets share ``percent`` of their union, and
    ``component_id`` is the smallest doc_id that links lead to. Null texts and
    texts without words have empty sets, linked with nothing. Rows that share
    a doc_id are one document. Rows without one have no component. Other
    columns are ignored, whatever their names.

    How it works: documents with equal sets are one node, so masses of exact
    copies cost no pairs. A tree of the forest orders the nodes by their
    minimum hashes; nodes with a common prefix stand together there. Each
    node's candidate is, of those that share its longest prefix, the one with
    most company in all trees, as an original has among its copies: crowded
    regions are split by deep prefixes, sparse ones are joined by short ones.
    The nearest candidate of each node, by sketch, is confirmed
    on the full sets. What is then still apart although it shares a short
    prefix is compared with everything there that is not yet in its group,
    so no link depends on which node came first. Every step is a join or an
    aggregate on prefixes; its result is written to the shared folder.
    """
    spark = documents.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_work_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    signed = written(_signatures(documents, shingle_words), "signatures")
    known = signed.where("doc_id is not null and n > 0")
    arrays = ["sketch", *(f"depth_{d}" for d in DEPTHS)]
    nodes = written(known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.first("n").alias("n"), *(F.first(c).alias(c) for c in arrays)), "nodes")

    short = f"depth_{DEPTHS[-1]}"
    regions = nodes.select("node", F.explode(short).alias("region"))
    crowded = regions.groupBy("region").agg(F.count("*").alias("nodes")).where("nodes > 1")
    company = regions.join(crowded, "region").groupBy("node").agg((-F.sum("nodes")).alias("company"))
    places = nodes.join(company, "node").select(F.struct("company", "node", "n", "sketch").alias("own"), F.explode(F.arrays_zip(*(F.col(f"depth_{d}") for d in DEPTHS))).alias("at"))
    candidates = None
    for depth in DEPTHS:
        region = f"at.depth_{depth}"
        first = places.groupBy(F.col(region).alias("region")).agg(F.min("own").alias("first"), F.count("*").alias("nodes")).where("nodes > 1")
        joined = places.join(first.drop("nodes"), F.col(region) == F.col("region"), "left")
        beside = joined.where(F.col("first.node") != F.col("own.node"))
        places = joined.where(F.col("first").isNull() | (F.col("first.node") == F.col("own.node"))).select("own", "at")
        candidates = beside if candidates is None else candidates.unionByName(beside)
    nearest = candidates.where(_close("own", "first", percent)).groupBy(F.col("own.node").alias("a")).agg(F.min(F.struct(_differing("own", "first").alias("bits"), F.col("first.node").alias("b"))).alias("best"))
    tried = written(nearest.select("a", "best.b"), "candidates")
    links = written(_confirmed(tried, documents, shingle_words, percent), "near-links")

    groups = connected_components(links)
    members = (
        nodes.join(groups, "node", "left")
        .select(F.struct("node", "n", "sketch", F.coalesce("component", "node").alias("part")).alias("own"), F.explode(short).alias("region"))
    )
    parts = members.groupBy("region", "own.part").agg(F.count("*").alias("nodes"))
    mixed = parts.groupBy("region").agg(F.max(F.struct("nodes", "part")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    apart = written(members.join(mixed.select("region", F.col("largest.part").alias("main")), "region"), "apart")
    links = links.union(_linked_in_blocks(apart, documents, shingle_words, percent))

    groups = connected_components(links).withColumnRenamed("node", "linked")
    of_set = nodes.select("set_a", "set_b", "node").join(groups, F.col("node") == F.col("linked"), "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    found = signed.select("doc_id", "n", "set_a", "set_b").join(of_set, ["set_a", "set_b"], "left")
    component = F.when(F.col("doc_id").isNull(), None).when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
