"""Analysis parameters, kept together in one immutable object."""

from __future__ import annotations

from dataclasses import dataclass

FREED_SPACE_MODES = ("cohort", "donor", "share_gap")


@dataclass(frozen=True)
class ShelfConfig:
    """Business rules of one shelf-space analysis.

    priority_brand
        Brand that receives freed space in every store row where it
        over-indexes; it never gives space up.
    protected_brands
        Brands that never give space up.
    over_threshold, under_threshold
        A brand index at or above ``over_threshold`` is over-indexed (sells
        more than its shelf share); at or below ``under_threshold`` it holds
        more shelf than its sales justify.
    index_decimals
        Indexes are rounded to this many decimals before any comparison or
        ranking, so that 119.99999999999997 counts as 120.
    freed_space_mode
        ``cohort``: a brand that donates anywhere in a cohort frees its whole
        space in every store row of the cohort. ``donor``: only where it
        donates. ``share_gap``: total space times its share gap where it
        donates. For non-negative sales the totals obey
        share_gap <= donor <= cohort.
    k_max, n_components, seed
        k-means sweep bound, PCA dimensions, and the seed of every fit.
    """

    priority_brand: str
    protected_brands: tuple[str, ...] = ()
    over_threshold: float = 120.0
    under_threshold: float = 80.0
    index_decimals: int = 9
    freed_space_mode: str = "cohort"
    k_max: int = 25
    n_components: int = 2
    seed: int = 7

    def __post_init__(self):
        if self.freed_space_mode not in FREED_SPACE_MODES:
            raise ValueError(
                f"freed_space_mode must be one of {FREED_SPACE_MODES}, "
                f"got {self.freed_space_mode!r}"
            )
        if isinstance(self.protected_brands, str):
            object.__setattr__(self, "protected_brands", (self.protected_brands,))

    def with_mode(self, mode: str) -> "ShelfConfig":
        from dataclasses import replace

        return replace(self, freed_space_mode=mode)
