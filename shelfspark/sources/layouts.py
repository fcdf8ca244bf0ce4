"""File layouts: where planogram listings and sales workbooks hold what.

Retailers and data suppliers print the same facts in different places and
under different headings. Readers take these settings, so files in another
layout need other settings, not other code. The defaults describe the
nut-butter category's own files.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class PlanogramLayout:
    """A printed planogram table.

    column_cuts
        x positions that separate the columns, in points from the page's left
        edge. A word belongs to the column of its left edge.
    row_tolerance
        A word at most this many points below the one before is on the same line.
    upc, facings, description, width
        Header texts of the columns that are read, exactly as printed.
    """

    column_cuts: tuple[float, ...] = (63, 120, 155, 199, 219, 335, 362, 389, 419, 450, 487, 513)
    row_tolerance: float = 3.0
    upc: str = "UPC#"
    facings: str = "Fac..."
    description: str = "Long Description"
    width: str = "Width"


@dataclass(frozen=True)
class WorkbookLayout:
    """Sales workbooks, with a sheet for each brand or one long sheet.

    geography, store, price_zone, sales, product
        Header texts of the columns that are read.
    header_row, long_header_row
        The header's row, from 0, in workbooks of several sheets and of one.
    index_mark, total_mark
        Upper-case texts in the names of brand index sheets and total sheets.
    brand_separator
        What stands between a product's description and its brand.
    """

    geography: str = "Geography"
    store: str = "Store Number"
    price_zone: str = "Price Zone"
    sales: str = "Dollar Sales"
    product: str = "Product"
    header_row: int = 8
    long_header_row: int = 0
    index_mark: str = "INDEX"
    total_mark: str = "TOTAL"
    brand_separator: str = " - "


@dataclass(frozen=True)
class FileLayout:
    """The layout of all files of one retailer."""

    planograms: PlanogramLayout = field(default_factory=PlanogramLayout)
    workbooks: WorkbookLayout = field(default_factory=WorkbookLayout)
