"""Scan a folder of raw files and decode them in parallel.

Planogram PDFs and sales workbooks arrive as files. ``scan_files`` reads every
file matching a glob as one binary row (path, content) and runs a decoder the
caller supplies on the executors, batch by batch, tagging every decoded row
with its file path. The decoder turns one file's bytes into a list of row
tuples matching ``schema`` (minus the leading ``file`` column); for example a
PDF text extractor that emits word boxes (page, x0, x1, y, text).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def scan_files(
    spark: SparkSession,
    folder: str,
    glob: str,
    decoder: Callable[[bytes], Iterable[tuple]],
    schema: StructType,
    recursive: bool = True,
) -> DataFrame:
    """Decode every file under ``folder`` whose name matches ``glob``.

    Returns rows of ``file`` (the path) followed by ``schema``'s columns.
    Files are spread over tasks by Spark's binary file source; each task
    decodes its own files, so nothing passes through the Spark driver.
    """
    out_schema = StructType([StructField("file", StringType(), False), *schema.fields])
    names = [f.name for f in out_schema.fields]
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(folder)
        .select("path", "content")
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                for row in decoder(bytes(content)):
                    rows.append((path, *row))
            yield pd.DataFrame(rows, columns=names)

    return files.mapInPandas(decode, out_schema)
