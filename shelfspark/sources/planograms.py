"""Planogram listings from PDF word boxes.

A planogram PDF is printed as a table. Its words arrive as boxes
(file, page, x0, x1, y, text). The table is rebuilt by cutting each page into
lines (a new line starts where y jumps by more than a tolerance) and columns
(fixed x separators), then typed listing lines are read under the header row.

Partitioning: lines are rebuilt page by page. A page holds a
bounded number of lines however large a file is, so a chain-wide planogram
with many pages spreads over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import decimal_or_null, planogram_key
from shelfspark.sources.layouts import PlanogramLayout


#: What each word of a page has of its own.
WORD_COLUMNS = ("x0", "y", "text")
#: Pages whose words are put in order together.
PAGES_AT_ONCE = 64
PAGE_ROWS = "file string, page int, row_no int, cells array<string>"


def _ranks(column: pa.ChunkedArray) -> np.ndarray:
    """Each text's place among all texts by code point, null first."""
    coded = column.combine_chunks().dictionary_encode()
    place = np.zeros(len(coded.dictionary) + 1, np.int64)
    place[pc.sort_indices(coded.dictionary).to_numpy()] = np.arange(1, len(place))
    return place[coded.indices.fill_null(len(place) - 1).to_numpy(zero_copy_only=False)]


def _numbers(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Values, with 0 for null, and whether each is not null."""
    return pc.fill_null(column, 0).to_numpy(), column.is_valid().to_numpy()


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it; the first one does."""
    return np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)])


def _order(texts: pa.ChunkedArray, *keys: np.ndarray) -> np.ndarray:
    """Rows by ``keys``, the last one first as in ``np.lexsort``, and by text where all of them are equal."""
    order = np.lexsort(keys)
    if len(order) and _changes(*(k[order] for k in keys)).all() and not any(np.isnan(k).any() for k in keys):
        return order
    return np.lexsort((_ranks(texts), *keys))


def _page_numbers(words: pa.Table, page: np.ndarray, paged: np.ndarray) -> np.ndarray:
    """A number for each word's page. Words come sorted by their page's hash, which two pages hardly ever share."""
    key, file = words.column("key").to_numpy(), words.column("file").combine_chunks()
    new = _changes(key)
    same_file = pc.fill_null(pc.equal(file[1:], file[:-1]), False).to_numpy(zero_copy_only=False)
    if np.all(new[1:] | (same_file & (page[1:] == page[:-1]) & (paged[1:] == paged[:-1]))):
        return np.cumsum(new)
    file = _ranks(words.column("file"))
    order = np.lexsort((page, paged, file))
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(_changes(file[order], page[order], paged[order]))
    return number


def _rebuild(words: pa.Table, layout: PlanogramLayout) -> pa.RecordBatch:
    """The printed rows of whole pages."""
    n_cols = len(layout.column_cuts) + 1
    (page, paged), (x0, has_x0), (y, has_y) = (_numbers(words.column(c)) for c in ("page", "x0", "y"))
    page = _page_numbers(words, page, paged)
    down = _order(words.column("text"), *((x0, y) if has_x0.all() and has_y.all() else (x0, has_x0, y, has_y)), page)
    new_page = _changes(page[down])
    # As in Spark, NaN is above all numbers, also above itself in a difference, and null is no distance.
    step = np.diff(y[down], prepend=0)
    known = has_y[down] & np.roll(has_y[down], 1)
    starts = ~new_page & known & ((step > layout.row_tolerance) | np.isnan(step))
    row = np.empty(len(down), np.int64)
    row[down] = np.cumsum(new_page | starts) - 1
    first = down[new_page | starts]
    number = np.cumsum(starts)[new_page | starts]
    number -= np.maximum.accumulate(np.where(new_page[new_page | starts], number, 0))

    column = sum(((x0 >= cut) | np.isnan(x0)) & has_x0 for cut in layout.column_cuts) + np.zeros(len(x0), np.int64)
    cell = row * n_cols + column
    order = _order(words.column("text"), x0, cell)
    order = order[(has_x0 & words.column("text").is_valid().to_numpy())[order]]
    begins = np.searchsorted(cell[order], np.arange(len(first) * n_cols + 1)).astype(np.int32)
    texts = words.column("text").combine_chunks().take(pa.array(order))
    cells = pc.binary_join(pa.ListArray.from_arrays(pa.array(begins), texts), " ")
    cells = pa.ListArray.from_arrays(pa.array(np.arange(0, len(cells) + 1, n_cols, dtype=np.int32)), cells)
    own = words.select(["file", "page"]).take(pa.array(first)).combine_chunks()
    return pa.RecordBatch.from_arrays([own.column("file").combine_chunks(), own.column("page").combine_chunks(), pa.array(number, pa.int32()), cells], ["file", "page", "row_no", "cells"])


def _packed(batches):
    """A row for each page in a batch, with lists of its words' places and texts."""
    for batch in batches:
        if batch.num_rows:
            key = batch.column("key").to_numpy()
            if (key[1:] < key[:-1]).any():
                batch = batch.take(pa.array(np.argsort(key, kind="stable")))
            words = pa.Table.from_batches([batch])
            begins = np.flatnonzero(_changes(_page_numbers(words, *_numbers(words.column("page")))))
            bounds = pa.array(np.append(begins, batch.num_rows).astype(np.int32))
            pages = batch.take(pa.array(begins))
            columns = [pa.ListArray.from_arrays(bounds, batch.column(c)) if c in WORD_COLUMNS else pages.column(c) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def _unpacked(batches: list[pa.RecordBatch]) -> pa.Table:
    """A row for each word again."""
    pages = pa.Table.from_batches(batches).combine_chunks()
    own = pc.list_parent_indices(pages.column("text"))
    return pa.table({c: pc.list_flatten(pages.column(c)) if c in WORD_COLUMNS else pages.column(c).take(own) for c in pages.column_names})


def page_rows(words: DataFrame, layout: PlanogramLayout = PlanogramLayout()) -> DataFrame:
    """Rebuild the printed rows of every page: (file, page, row_no, cells).

    Words are ordered by y, then x0 (then text, so ties repeat); a row starts
    at a word more than the layout's ``row_tolerance`` below the previous one. ``cells``
    always has one entry per column: the row's words in that column joined by
    single spaces in x0 order, or '' when the column is empty. Every row is
    kept, titles, headers, footers and repeated lines included.

    The words that a page has in a batch travel as one row, so a page's file
    is not repeated for each word. Pages are dealt to tasks by a hash and
    sorted by it alone, a number; the words of a few pages at a time are then
    put in order together with NumPy.
    """

    def rebuild(batches):
        kept = []
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                # The last page may go on behind these.
                part = batch.slice(at, PAGES_AT_ONCE)
                key = part.column("key").to_numpy()
                last = int(np.searchsorted(key, key[-1]))
                if last or (kept and kept[-1].column("key")[-1].as_py() != key[0]):
                    yield _rebuild(_unpacked([*kept, part.slice(0, last)]), layout)
                    kept = []
                kept.append(part.slice(last))
        if kept:
            yield _rebuild(_unpacked(kept), layout)

    keyed = words.select("file", "page", "x0", "y", "text", F.xxhash64("file", "page").alias("key"))
    types = {f.name: f.dataType.simpleString() for f in keyed.schema}
    packed = ", ".join(f"{c} array<{t}>" if c in WORD_COLUMNS else f"{c} {t}" for c, t in types.items())
    return keyed.mapInArrow(_packed, packed).repartition("key").sortWithinPartitions("key").mapInArrow(rebuild, PAGE_ROWS)


def file_keys(words: DataFrame) -> DataFrame:
    """One row per distinct file with its planogram key (NULL when the name carries none)."""
    return words.select("file").distinct().select("file", planogram_key("file").alias("dbkey"))


def unkeyed_files(words: DataFrame) -> DataFrame:
    """Files whose name gives no planogram key; their listings are skipped."""
    return file_keys(words).where(F.col("dbkey").isNull()).select("file")


# A row's place in its file packed into one long, (page, row_no) order kept,
# so that "earliest row" is a plain min() that hash aggregation handles.
_ROW_BITS = 32


def _position(page, row_no):
    return F.shiftleft(F.col(page).cast("long"), _ROW_BITS) + F.col(row_no).cast("long")


def _cell_at(index_col: str):
    return F.try_element_at(F.col("cells"), F.col(index_col))


def _header_index(name: str):
    pos = F.array_position(F.col("cells"), name)
    return F.nullif(pos, F.lit(0)).cast("int")


def listing_lines(words: DataFrame, layout: PlanogramLayout = PlanogramLayout()) -> DataFrame:
    """Typed listing lines: (file, page, row_no, dbkey, upc, facings, description)."""
    return printed_lines(words, layout).drop("printed_width")


def printed_lines(words: DataFrame, layout: PlanogramLayout = PlanogramLayout()) -> DataFrame:
    """Listing lines with the width printed on them: (file, page, row_no, dbkey, upc, facings, description, printed_width).

    Per file: rows with any empty cell are dropped; of rows with equal cells
    only the earliest (by page, then row) is kept, which removes the header
    repeated on every page and lines printed twice; the first remaining row
    is the header. Cells are picked by the layout's exact header texts; a
    missing header gives NULL. ``facings`` and ``printed_width`` are NULL
    unless the cell is a decimal number. Files without a key give no rows.
    Text is kept as printed.

    Plan: the de-duplication groups on (file, cells), which spreads even a
    chain-wide file over all tasks; the header is the per-file minimum of the
    de-duplicated rows (partially aggregated), joined back as a table with
    one row per file that adaptive execution broadcasts when it is small.
    """
    rows = page_rows(words, layout)
    # The key test runs on rebuilt rows, not on every word.
    complete = rows.where(planogram_key("file").isNotNull() & F.forall("cells", lambda c: c != F.lit(""))).select(
        "file", "cells", _position("page", "row_no").alias("pos")
    )
    # Every later step reads the de-duplicated rows, so the row rebuilding runs
    # once and its shuffle output is reused by the header branch.
    firsts = complete.groupBy("file", "cells").agg(F.min("pos").alias("pos"))
    headers = firsts.groupBy("file").agg(F.min("pos").alias("header_pos"), F.min_by("cells", "pos").alias("cells")).select(
        "file",
        "header_pos",
        _header_index(layout.upc).alias("upc_at"),
        _header_index(layout.facings).alias("facings_at"),
        _header_index(layout.description).alias("description_at"),
        _header_index(layout.width).alias("width_at"),
    )
    return (
        firsts.join(headers, "file")
        .where(F.col("pos") != F.col("header_pos"))
        .select(
            "file",
            F.shiftright(F.col("pos"), _ROW_BITS).cast("int").alias("page"),
            (F.col("pos") % F.lit(1 << _ROW_BITS)).cast("int").alias("row_no"),
            planogram_key("file").alias("dbkey"),
            _cell_at("upc_at").alias("upc"),
            decimal_or_null(_cell_at("facings_at")).alias("facings"),
            _cell_at("description_at").alias("description"),
            decimal_or_null(_cell_at("width_at")).alias("printed_width"),
        )
    )
