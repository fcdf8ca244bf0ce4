import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfspark import queries as q
from shelfspark.plans.jobs import build_store_brand_tables, export_by_cluster
from shelfspark.sources.catalog_tables import append_assignments, create_assignment_table
from shelfspark.sources.tables import RAW_TABLES, RawInputs
from shelfspark.streaming.metrics_upsert import BrandMetricsUpsert
from shelfspark.streaming.space_stream import PlanogramSpaceStream
from tests.frames import normalised


def test_earlier_results_stay_readable_when_a_query_runs_again(spark, small):
    first = q.store_assignment_load(spark, small)
    again = q.store_assignment_load(spark, small)
    assert normalised(first.collect()) == normalised(again.collect())


def test_partitioned_export_one_folder_per_cluster(spark, small, scratch):
    master = q.brand_metrics(spark, small).withColumn("cluster", (F.col("store_id") % 3).cast("int"))
    counts = {r["cluster"]: r["rows"] for r in export_by_cluster(master, scratch).collect()}
    assert sum(counts.values()) == master.count()
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(scratch, "cluster=*"))) == [f"cluster={c}" for c in sorted(counts)]
    one = spark.read.parquet(os.path.join(scratch, "cluster=1"))
    assert one.count() == counts[1]


def test_assignment_table_refuses_long_text(spark, scratch):
    create_assignment_table(spark, "assign_test", os.path.join(scratch, "t"))
    rows = spark.createDataFrame([(1, 10, "NC", "SHORT"), (2, 10, "NC", "X" * 21)], "store_id long, dbkey long, state string, pog string")
    refused = append_assignments(spark, "assign_test", rows)
    assert [r["store_id"] for r in refused.collect()] == [2]
    append_assignments(spark, "assign_test", rows)
    assert sorted(r["store_id"] for r in spark.table("assign_test").collect()) == [1, 1]


def _split_words(src, out_dir, parts):
    table = pq.read_table(os.path.join(src, "pog_words.parquet"))
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out_dir, f"part-{i:03d}.parquet"))


def test_space_batches_can_be_processed_again(spark, small, scratch):
    raw = RawInputs(spark, small)
    stream = PlanogramSpaceStream(spark, f"{scratch}/again", raw.item_dims, raw.brand_aliases)
    half = F.crc32(F.col("file").cast("binary")) % 2
    results = []
    for batch_id in (0, 1, 1):
        stream.process_batch(raw.pog_words.where(half == batch_id), batch_id)
        results.append(sorted((r.dbkey, r.brand, round(r.space, 6)) for r in stream.current().collect()))
    assert results[1] == results[2] and len(results[0]) < len(results[1])


def test_many_planograms_share_folders(spark, small, scratch):
    raw = RawInputs(spark, small)
    words = spark.range(300).selectExpr("concat('many-', id, '.pdf') as file", "1 as page", "5D as x0", "6D as x1", "7D as y", "'word' as text")
    stream = PlanogramSpaceStream(spark, f"{scratch}/many", raw.item_dims, raw.brand_aliases)
    stream.process_batch(words, 0)
    assert spark.read.parquet(stream.words_path).select("dbkey").distinct().count() == 300
    assert len(glob.glob(f"{stream.words_path}/*=*")) <= 64


def test_space_stream_restarts_without_loss_or_double_counting(spark, small, scratch):
    staged = os.path.join(scratch, "staged")
    _split_words(small, staged, 6)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    files = sorted(os.listdir(staged))
    raw = RawInputs(spark, small)
    state = os.path.join(scratch, "state")
    for name in files[:3]:
        os.link(os.path.join(staged, name), os.path.join(source, name))
    PlanogramSpaceStream(spark, state, raw.item_dims, raw.brand_aliases).run(source, files_per_batch=1)
    for name in files[3:]:
        os.link(os.path.join(staged, name), os.path.join(source, name))
    # a new job object on the same state folder: a restart
    final = PlanogramSpaceStream(spark, state, raw.item_dims, raw.brand_aliases).run(source, files_per_batch=2)
    want = q.brand_space(spark, small)
    assert normalised(final.select(*want.columns).collect()) == normalised(want.collect())


def test_metrics_upsert_ends_equal_to_the_batch_table(spark, small, scratch):
    staged = os.path.join(scratch, "words")
    _split_words(small, staged, 3)
    raw = RawInputs(spark, small)
    schemas = {t: raw.table(t).schema for t in RAW_TABLES}
    job = BrandMetricsUpsert(spark, os.path.join(scratch, "state"), schemas, q.CATEGORY)
    final = job.run(small, files_per_batch=1, sources={"pog_words": staged})
    want = q.brand_metrics(spark, small)
    assert normalised(final.collect()) == normalised(want.collect())


def test_metrics_stream_keeps_the_types_of_its_rows(spark, small, scratch):
    raw = RawInputs(spark, small)
    schemas = {t: raw.table(t).schema for t in RAW_TABLES}
    arrivals = BrandMetricsUpsert(spark, scratch, schemas, q.CATEGORY).arrivals(small)
    assert {t: arrivals.schema[t].dataType.simpleString() for t in RAW_TABLES} == {t: s.simpleString() for t, s in schemas.items()}


def test_extraction_job_reads_planograms_once(spark, small, scratch):
    analysis = q.analysis(spark, small)
    tables = build_store_brand_tables(analysis, scratch)
    assert all(scratch in f for f in analysis.listing_lines.inputFiles())
    assert not any("pog_words" in f for f in analysis.linear_space.inputFiles())
    assert normalised(tables["brand_space"].collect()) == normalised(q.brand_space(spark, small).collect())


def test_streams_read_tables_that_are_folders_of_part_files(spark, small, scratch):
    raw = RawInputs(spark, small)
    for table in RAW_TABLES:
        raw.table(table).repartition(2).write.parquet(f"{scratch}/{table}.parquet")
    for name in ("planogram_space_stream", "brand_metrics_upsert"):
        want = getattr(q, name)(spark, small)
        assert want.count() > 0
        assert normalised(getattr(q, name)(spark, scratch).collect()) == normalised(want.collect())
