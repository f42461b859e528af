"""Tables that are changed in parts, and that a failed write leaves as they were."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """A Parquet table in parts, named by the integer columns ``part_columns``.

    Each part has two places, ``<root>/data/place=<0 or 1>/<part>``, of which a version
    of the table uses one.  A write puts the parts that it changes into the places not in
    use, and then names the new version in a single small file under ``<root>/current``.
    That file appears whole or not at all, so a write that fails at any moment leaves the
    last version as it was, and the next write works.  There are two of these files as
    well, written in turn; the greater version counts.

    What :meth:`read` returns stays valid until the second write after it.
    """

    def __init__(self, spark: SparkSession, root: str, columns: str, part_columns: list[str]):
        self.spark, self.root, self.part_columns = spark, root.rstrip("/"), part_columns
        parts = ", ".join(f"{c} int" for c in part_columns)
        self.row_type = f"{columns}, place int, {parts}"
        self.version_type = f"version long, place int, {parts}"

    def _exists(self, path: str) -> bool:
        try:
            return bool(self.spark.read.format("binaryFile").load(path).columns)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def _current(self) -> tuple[int, dict[tuple[int, ...], int]]:
        """The last whole version, and the place that it uses of each part: as many rows as parts."""
        found = []
        if self._exists(f"{self.root}/current"):
            found = (self.spark.read.schema(self.version_type).option("recursiveFileLookup", True)
                     .parquet(f"{self.root}/current").collect())
        elif self._exists(f"{self.root}/{self.part_columns[0]}=*"):
            raise ValueError(f"{self.root} holds a table of another form")
        version = max((r.version for r in found), default=0)
        return version, {tuple(r)[2:]: r.place for r in found if r.version == version and r.place is not None}

    def _rows(self, places: dict[tuple[int, ...], int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.row_type).drop("place")
        folders = ["/".join([f"{self.root}/data/place={place}", *[f"{c}={v}" for c, v in zip(self.part_columns, part)]])
                   for part, place in places.items()]
        return self.spark.read.schema(self.row_type).option("basePath", f"{self.root}/data").parquet(*folders).drop("place")

    def read(self) -> DataFrame:
        return self._rows(self._current()[1])

    def merge(self, rows: DataFrame, keys: list[str], keep: Callable[[tuple[int, ...]], bool] = lambda part: True) -> None:
        """Replace the stored rows that share ``keys`` with new ones, add the others, and leave all else.

        ``rows`` has the table's columns, one row per part and key, and is read more than
        once.  Parts for which ``keep`` is false lose what they held.  Null keys are equal.
        """
        touched = {tuple(r) for r in rows.select(*self.part_columns).distinct().collect()}
        version, before = self._current()
        places = {part: place for part, place in before.items() if keep(part)}
        stored = self._rows({part: place for part, place in places.items() if part in touched}).alias("stored")
        same = F.lit(True)
        for c in [*self.part_columns, *keys]:
            same &= F.col(f"stored.{c}").eqNullSafe(F.col(f"new.{c}"))
        merged = stored.join(rows.alias("new"), same, "left_anti").unionByName(rows)
        free = {part: 1 - before.get(part, 1) for part in touched}
        chosen = self.spark.createDataFrame([(place, *part) for part, place in free.items()],
                                            "place int, " + ", ".join(f"{c} int" for c in self.part_columns))
        (merged.join(F.broadcast(chosen), self.part_columns).repartition(*self.part_columns)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("place", *self.part_columns)
         .parquet(f"{self.root}/data"))
        # The row without a place lets a table without parts have a version too.
        named = [(version + 1, None, *[None] * len(self.part_columns)),
                 *[(version + 1, place, *part) for part, place in (places | free).items()]]
        (self.spark.createDataFrame(named, self.version_type).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/current/{(version + 1) % 2}"))
