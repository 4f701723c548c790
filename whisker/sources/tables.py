"""Keyed tables with upsert on plain Parquet.

A merge writes only its own rows, as a new layer, and the keys it touched. A
row counts unless a later layer touched its key. Once there are many layers,
the newest are written again as one, up to an older layer at least twice as
large as those together; so a row is rewritten a few times in its life,
however many merges follow. A list names the layers that make up the table. The newest finished
list counts, so a stop at any point leaves the table as it was, and readers
never see half a merge. Old files are kept; this is the table-format-free way
to get MERGE semantics (insert, update, delete).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whisker import runtime

#: Layers that may lie side by side before the newest become one.
MAX_LAYERS = 8
LAYER = "_layer"


def same_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> F.Column:
    """Whether rows agree in all `keys`; null equals null."""
    return reduce(lambda a, b: a & b, (left[k].eqNullSafe(right[k]) for k in keys))


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, sort_by: list[str] | None = None):
        """Layers written again are sorted by `sort_by` (the keys, if not given), so that
        a filter on these columns skips most of their files."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.sort_by = sort_by

    def _numbers(self, folder: str) -> list[int]:
        return sorted(int(name.rpartition("=")[2]) for name in runtime.child_folders(self.spark, f"{self.path}/{folder}"))

    def _layers(self) -> list[int]:
        """The layers of the table, oldest first."""
        for number in reversed(self._numbers("lists")):
            if runtime.finished(self.spark, f"{self.path}/lists/{number}"):
                return sorted(r[0] for r in self.spark.read.schema("layer int").parquet(f"{self.path}/lists/{number}").collect())
        return []

    def read(self) -> DataFrame | None:
        """The table, or None before its first merge."""
        return self._read(self._layers())

    def _part(self, part: str, layers: list[int]) -> DataFrame:
        found = self.spark.read.option("basePath", f"{self.path}/{part}").parquet(
            *(f"{self.path}/{part}/{LAYER}={n}" for n in layers))
        return found.withColumn(LAYER, F.col(LAYER).cast("int"))

    def _read(self, layers: list[int]) -> DataFrame | None:
        if not layers:
            return None
        rows = self._part("rows", layers)
        if len(layers) > 1:
            touched = self._part("keys", layers[1:])
            keys = [c for c in touched.columns if c != LAYER]
            rows = rows.join(touched, same_keys(rows, touched, keys) & (rows[LAYER] < touched[LAYER]), "left_anti")
        return rows.drop(LAYER)

    def _merge_layers(self, layers: list[int], keys: list[str]) -> list[int]:
        """Write the newest layers again as one, down to the first that is at least twice as large as they are."""
        sizes = [runtime.folder_bytes(self.spark, f"{self.path}/rows/{LAYER}={n}") for n in layers]
        first = len(layers) - 1
        while first and sizes[first - 1] < 2 * sum(sizes[first:]):
            first -= 1
        if first == len(layers) - 1:
            return layers
        number, order = layers[-1] + 1, self.sort_by or keys
        (self._read(layers[first:]).repartitionByRange(*order).sortWithinPartitions(*order)
         .write.parquet(f"{self.path}/rows/{LAYER}={number}"))
        self._part("keys", layers[first:]).select(*keys).distinct().write.parquet(f"{self.path}/keys/{LAYER}={number}")
        return [*layers[:first], number]

    def merge(self, incoming: DataFrame, keys: list[str], deleted: DataFrame | None = None) -> DataFrame:
        """Upsert `incoming` by `keys` (nulls are a key of their own); rows of
        `deleted` (key columns only) are removed. A table is always merged by the same keys."""
        layers = self._layers()
        number = max(self._numbers("rows"), default=0) + 1
        incoming.hint("rebalance").write.parquet(f"{self.path}/rows/{LAYER}={number}")
        touched = self._part("rows", [number]).select(*keys)
        if deleted is not None:
            touched = touched.unionByName(deleted.select(*keys))
        touched.distinct().write.parquet(f"{self.path}/keys/{LAYER}={number}")
        layers.append(number)
        if len(layers) > MAX_LAYERS:
            layers = self._merge_layers(layers, keys)
        (self.spark.createDataFrame([(n,) for n in layers], "layer int").coalesce(1)
         .write.parquet(f"{self.path}/lists/{max(self._numbers('lists'), default=0) + 1}"))
        return self._read(layers)
