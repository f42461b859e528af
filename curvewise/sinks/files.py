"""Result folders, one for each result; CSV results come as lines that are quoted already.

Each result is written to its own folder with Spark's overwrite mode, so a
rerun -- including one after a stop part way -- leaves exactly the new
output in that folder and touches no other folder.  A job that publishes several
results empties all their folders first: if it stops, some results are missing,
but none is left from an earlier run beside new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def clear_results(spark: SparkSession, root: str, results: list[str]) -> None:
    """Leave the folders of ``results`` under ``root`` without lines; no other folder is touched."""
    for name in results:
        spark.createDataFrame([], "line string").write.mode("overwrite").text(f"{root.rstrip('/')}/{name}")


def write_lines(lines: DataFrame, root: str, results: list[str] | None = None) -> dict[str, str]:
    """Write the ``line`` column of each ``result`` to ``<root>/<result>``.

    ``lines`` is (result, line), as built by the export renderers.  Returns
    the folder of each result written.
    """
    names = results if results is not None else [
        r[0] for r in lines.select("result").distinct().collect()]
    out = {}
    for name in sorted(names):
        path = f"{root.rstrip('/')}/{name}"
        lines.filter(F.col("result") == name).select("line").write.mode("overwrite").text(path)
        out[name] = path
    return out
