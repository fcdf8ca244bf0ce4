"""Spark-native shelf-space analytics.

From planogram listings, an item master, store sales workbooks and a store
list, the package measures each brand's share of shelf against its share of
sales, segments stores with PCA and k-means, recommends which brand should
receive under-used space and puts a dollar value on the move.

Every step is a DataFrame job: the functions take and return Spark
DataFrames, so the work is partitioned and shuffled by Spark.
"""

from shelfspark.config import ShelfConfig

__all__ = ["ShelfConfig"]
