"""Which of a planogram's versions fits a store's sales best."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.session import fresh_work_path

#: Store rows, and versions, that are compared at a time.
PACK = 1024


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _packed(rows: DataFrame, name: str) -> DataFrame:
    """Rows of equal ``pog`` in packs of about ``PACK``: (pog, pack, one array for each other column)."""
    packs = rows.groupBy(F.col("pog").alias("__pog")).agg(F.ceil(F.count("*") / PACK).alias("__packs"))
    others = [c for c in rows.columns if c != "pog"]
    numbered = rows.join(packs, F.col("pog").eqNullSafe(F.col("__pog"))).withColumn("pack", F.pmod(F.xxhash64(*others[:-1]), "__packs"))
    lists = F.collect_list(F.struct(*others))
    return numbered.groupBy(F.col("pog").alias(f"{name}_pog"), F.col("pack").alias(f"{name}_pack")).agg(lists.alias(name))


def _compare(batches):
    """The best version of a pack for each store row of another."""
    for batch in batches:
        for stores, versions in zip(*(batch.column(i) for i in (0, 1))):
            stores, versions = stores.values, versions.values
            vectors = [np.stack(side.field("shares").to_numpy(zero_copy_only=False)) for side in (stores, versions)]
            misfit = np.zeros((len(stores), len(versions)))
            for sales, space in zip(vectors[0].T, vectors[1].T):
                misfit += np.abs(sales[:, None] - space[None, :])
            misfit /= 2
            keys = versions.field("version").to_numpy()
            current = stores.field("dbkey").to_numpy()[:, None] == keys[None, :]
            rounded = np.round(misfit, 9)
            least = rounded == rounded.min(axis=1, keepdims=True)
            choice = np.where(least, np.where(current, -1, np.argsort(np.argsort(keys))[None, :]), len(keys)).argmin(axis=1)
            rows = np.arange(len(stores))
            own = np.where(current, misfit, np.inf).min(axis=1)
            yield pa.RecordBatch.from_arrays(
                [stores.field("store_id"), stores.field("dbkey"), pa.array(own, mask=np.isinf(own)), pa.array(rounded[rows, choice]), pa.array(~current[rows, choice]), pa.array(keys[choice]), pa.array(misfit[rows, choice])],
                ["store_id", "dbkey", "current_misfit", "rounded", "changes", "best_dbkey", "best_misfit"],
            )


def best_versions(frame: DataFrame, assignments: DataFrame, space: DataFrame, brands: Column) -> DataFrame:
    """For each store row the planogram of its name whose space shares are nearest to the store's sales shares.

    The misfit is half the sum of the absolute differences over all brands:
    the part of the shelf that stands in the wrong place. Versions are all
    planograms with space that any store has under that exact name. Misfits
    are compared after rounding to 9 decimals; ties go to the current
    planogram, then to the smallest key.

    Store rows and versions meet in packs, so a name with most of all stores
    is spread over many tasks, and no row exists for each store and version.
    ``brands`` is the array of all brands in order. Both sides are written to
    the shared folder first: each is read more than once, and the plan behind
    them is long.
    """
    shares = F.transform("items", lambda x: F.coalesce(x["sales_share"], F.lit(0.0)))
    stores = _written(frame.select("pog", "store_id", "dbkey", shares.alias("shares")), "version-stores")
    by_brand = space.where(F.col("brand").isNotNull()).groupBy(F.col("dbkey").alias("version")).agg(F.map_from_entries(F.collect_list(F.struct("brand", F.coalesce("space_share", F.lit(0.0))))).alias("held"))
    vectors = by_brand.withColumn("every_brand", brands).select("version", F.transform("every_brand", lambda b: F.coalesce(F.try_element_at("held", b), F.lit(0.0))).alias("shares"))
    listed = assignments.select("pog", F.col("dbkey").alias("version")).distinct()
    versions = _written(listed.join(vectors, "version").select("pog", "version", "shares"), "versions")
    met = _packed(stores, "stores").join(_packed(versions, "versions"), F.col("stores_pog") == F.col("versions_pog"))
    spread = met.repartition("stores_pog", "stores_pack", "versions_pack").select("stores", "versions")
    found = spread.mapInArrow(_compare, "store_id long, dbkey long, current_misfit double, rounded double, changes boolean, best_dbkey long, best_misfit double")
    best = found.groupBy("store_id", "dbkey").agg(F.max("current_misfit").alias("current_misfit"), F.min(F.struct("rounded", "changes", "best_dbkey", "best_misfit")).alias("best"))
    return best.join(stores.select("store_id", "dbkey", "pog"), ["store_id", "dbkey"]).select("store_id", "dbkey", "pog", "current_misfit", "best.best_dbkey", "best.best_misfit")
