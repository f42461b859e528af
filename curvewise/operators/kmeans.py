"""One-dimensional k-means run independently in every group (e.g. per month).

Points stay distributed.  They are sorted once and cut into blocks of neighbours,
whose exact sums come to the Spark driver: a bounded number, however many points
there are.  A cluster of numbers is a stretch of their order, so in each Lloyd
iteration nearly every block lies in one cluster, and its sums are all that is needed.
Only the few blocks with a boundary between two clusters are read again, by one job
for all groups.

Rules (fixed so that results are reproducible):

* start centre i of a group is lo + (hi − lo)(i + 0.5)/k, from the group's
  least and greatest value;
* a point joins the centre at least absolute distance, the lowest index
  winning a tie;
* a centre moves to the mean of its points; a centre with no points stays;
* means are taken over an exact decimal sum, so they do not depend on how
  the points are partitioned.

Once no centre moves, later iterations cannot change anything, so the loop
stops early and the remaining iterations repeat the last state.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curvewise.session import ensure_checkpoint_dir, new_work_path

SUM_TYPE = "decimal(38,18)"
# About so many blocks of sorted points, and the fewest points of one.
BLOCKS, LEAST_BLOCK = 10_000, 1_000


def range_init(points: DataFrame, keys: list[str], k: int, value: str = "slope") -> DataFrame:
    """Start centres spread evenly over each group's range: keys, cluster, centre."""
    lo, hi = F.col("_lo"), F.col("_hi")
    return (points.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
            .select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("cluster"))
            .select(*keys, F.col("cluster").cast("int"),
                    (lo + (hi - lo) * (F.col("cluster") + F.lit(0.5)) / F.lit(float(k))).alias("centre")))


def nearest(value: Column, centres: Column, k: int) -> tuple[Column, Column]:
    """(cluster index, distance) of the nearest of ``k`` centres in an array.

    The candidates are (distance, index) pairs, so the least pair is the
    nearest centre with the lowest index winning ties; a missing centre is
    infinitely far.  Fixed k keeps this a plain expression inside whole-stage
    code generation.
    """
    far = F.lit(float("inf"))
    pairs = F.array(*[F.named_struct(F.lit("d"), F.coalesce(F.abs(value - centres[i]), far),
                                     F.lit("i"), F.lit(i))
                      for i in range(k)])
    best = F.array_min(pairs)
    return best["i"].cast("int"), best["d"]


def centres_array(centres: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Long (keys, cluster, centre) to one row per group with a k-array."""
    arr = F.array(*[F.max(F.when(F.col("cluster") == i, F.col("centre"))) for i in range(k)])
    return centres.groupBy(*keys).agg(arr.alias("centres"))


def assign(points: DataFrame, centres: DataFrame, keys: list[str], k: int,
           value: str = "slope") -> DataFrame:
    """Label each point with its group's nearest centre; adds cluster, distance.

    Points of groups without centres drop out.
    """
    arrays = centres_array(centres, keys, k)
    joined = points.join(F.broadcast(arrays), keys)
    cluster, dist = nearest(F.col(value), F.col("centres"), k)
    return joined.withColumns({"cluster": cluster, "distance": dist}).drop("centres")


@dataclass
class LloydResult:
    """Outcome of :func:`lloyd`: labels and centres stay Spark DataFrames."""
    keys: list[str]
    k: int
    labels: DataFrame          # points + cluster (final assignment)
    centres: DataFrame         # keys, cluster, centre (after the last update)
    trace: DataFrame           # keys, iteration, cluster, centre, cost
    iterations_run: int = 0
    history: list = field(default_factory=list)


def _centre_schema(points: DataFrame, keys: list[str]) -> T.StructType:
    fields = [points.schema[k] for k in keys]
    return T.StructType([*fields, T.StructField("cluster", T.IntegerType(), False),
                         T.StructField("centre", T.DoubleType(), True)])


def sorted_blocks(points: DataFrame, keys: list[str], value: str) -> tuple[DataFrame, list]:
    """The points in order, cut into blocks of neighbours, and per group and block its range and exact sums.

    There are some ``BLOCKS`` blocks however many points there are, so their sums fit on the Spark driver.
    """
    spark, path = points.sparkSession, new_work_path(points.sparkSession, "sorted-points")
    size = max(points.count() // BLOCKS, LEAST_BLOCK)
    # The number of a row in its partition follows the order in it.
    block = F.floor(F.monotonically_increasing_id() / size)
    (points.select(*keys, value).repartitionByRange(*keys, value).sortWithinPartitions(*keys, value)
     .withColumn("block", block).write.parquet(path))
    ordered = spark.read.parquet(path)
    v = F.col(value)
    sums = (ordered.groupBy(*keys, "block")
            .agg(F.min(v).alias("low"), F.max(v).alias("high"), F.count(v).alias("n"), F.sum(v.cast(SUM_TYPE)).alias("total"),
                 F.sum(v * v).alias("squares")).collect())
    return ordered, sums


def lloyd(points: DataFrame, keys: list[str], k: int = 4, iterations: int = 20,
          value: str = "slope") -> LloydResult:
    """Fixed-start Lloyd k-means of ``value`` in every group of ``keys``, however large."""
    spark: SparkSession = points.sparkSession
    ensure_checkpoint_dir(spark)
    # Worked out once, in the shared checkpoint folder, so that a lost executor
    # does not force the plan above the points to run again.
    pts = points.filter(F.col(value).isNotNull()).checkpoint(eager=True)
    ordered, blocks = sorted_blocks(pts, keys, value)
    groups: dict[tuple, list] = {}
    for r in blocks:
        groups.setdefault(tuple(r[c] for c in keys), []).append(r)

    schema = _centre_schema(pts, keys)
    current = {}
    for group, own in groups.items():
        low, high = min(r.low for r in own), max(r.high for r in own)
        current |= {(*group, i): low + (high - low) * (i + 0.5) / k for i in range(k)}

    history: list[tuple[dict, dict]] = []   # (centres, cost per group) per iteration
    stopped_at = None
    for it in range(iterations + 1):
        cost = dict.fromkeys(groups, 0.0)
        sums: dict[tuple, list] = {}
        mixed = set()

        def add(key: tuple, total: Decimal, n: int, part: float) -> None:
            known = sums.setdefault(key, [Decimal(0), 0])
            known[0], known[1] = known[0] + total, known[1] + n
            cost[key[:-1]] += part

        for group, own in groups.items():
            centres = [current[*group, i] for i in range(k)]
            for r in own:
                first, last = (min(range(k), key=lambda i: abs(v - centres[i])) for v in (r.low, r.high))
                # The points of a cluster lie side by side: equal ends make an equal block.
                if first == last:
                    c = centres[first]
                    add((*group, first), r.total, r.n, max(r.squares - 2 * c * float(r.total) + r.n * c * c, 0.0))
                else:
                    mixed.add((*group, r.block))
        if mixed:
            cdf = spark.createDataFrame([(*key, c) for key, c in current.items()], schema)
            between = assign(ordered.where(F.col("block").isin(sorted({key[-1] for key in mixed}))), cdf, keys, k, value)
            for r in (between.groupBy(*keys, "block", "cluster")
                      .agg(F.sum(F.col(value).cast(SUM_TYPE)).alias("total"), F.count(F.lit(1)).alias("n"),
                           F.sum(F.col("distance") * F.col("distance")).alias("cost")).collect()):
                group = tuple(r[c] for c in keys)
                # A block may hold the end of one group and the start of the next.
                if (*group, r.block) in mixed:
                    add((*group, r.cluster), r.total, r.n, r.cost)
        moved = current | {key: float(total) / n for key, (total, n) in sums.items()}
        history.append((current, cost))
        if it == iterations:
            break
        if moved == current:
            stopped_at = it
            break
        current = moved

    run = len(history) - 1
    while len(history) < iterations + 1:         # converged: state repeats
        history.append(history[-1])

    trace_rows = []
    for it, (centres, cost) in enumerate(history):
        for key, c in centres.items():
            trace_rows.append((*key[:-1], it, key[-1], c, cost.get(key[:-1], 0.0)))
    trace_schema = T.StructType([*schema.fields[:-2],
                                 T.StructField("iteration", T.IntegerType(), False),
                                 T.StructField("cluster", T.IntegerType(), False),
                                 T.StructField("centre", T.DoubleType(), True),
                                 T.StructField("cost", T.DoubleType(), True)])
    trace = spark.createDataFrame(trace_rows, trace_schema)
    final = spark.createDataFrame([(*key, c) for key, c in history[-1][0].items()], schema)
    labels = assign(pts, final, keys, k, value).drop("distance")
    return LloydResult(keys=keys, k=k, labels=labels, centres=final, trace=trace,
                       iterations_run=run if stopped_at is None else stopped_at,
                       history=history)


def lloyd_of_small_groups(points: DataFrame, keys: list[str], k: int = 4, iterations: int = 20,
                          value: str = "slope") -> LloydResult:
    """:func:`lloyd` for groups of a bounded size, such as the top 50 of each month.

    Each group becomes one row with an array of its points, and all iterations are
    one expression on it, so the clustering adds no job to the query that it is part of.
    """
    rest = [c for c in points.columns if c not in keys]
    members = F.array_sort(F.collect_list(F.struct(value, *[c for c in rest if c != value])))
    groups = (points.where(F.col(value).isNotNull()).groupBy(*keys).agg(members.alias("_points"))
              .withColumn("_values", F.col(f"_points.{value}")))
    lo, hi = F.array_min("_values"), F.array_max("_values")
    start = F.array(*[lo + (hi - lo) * F.lit(i + 0.5) / F.lit(float(k)) for i in range(k)])
    # One digit less than the widest decimal, so that adding keeps the scale.
    exact = "decimal(37,18)"

    def moved(centres: Column) -> Column:
        means = []
        for i in range(k):
            own = F.filter("_values", lambda v: nearest(v, centres, k)[0] == i)
            total = F.aggregate(own, F.lit(0).cast(exact), lambda a, v: (a + v.cast(exact)).cast(exact))
            means.append(F.when(F.size(own) > 0, total.cast("double") / F.size(own)).otherwise(centres[i]))
        return F.array(*means)

    history = F.aggregate(F.array_repeat(F.lit(0), iterations), F.array(start),
                          lambda past, _: F.concat(past, F.array(moved(F.element_at(past, -1)))))
    fitted = groups.withColumn("_history", history)
    last = F.element_at("_history", -1)
    labels = (fitted.select(*keys, last.alias("_centres"), F.explode("_points").alias("_point"))
              .select(*keys, *[F.col("_point")[c].alias(c) for c in rest],
                      nearest(F.col("_point")[value], F.col("_centres"), k)[0].alias("cluster")))

    def cost(centres: Column) -> Column:
        return F.aggregate("_values", F.lit(0.0), lambda a, v: a + F.pow(nearest(v, centres, k)[1], F.lit(2.0)))

    trace = (fitted.select(*keys, "_values", F.posexplode("_history").alias("iteration", "_centres"))
             .select(*keys, "iteration", cost(F.col("_centres")).alias("cost"),
                     F.posexplode("_centres").alias("cluster", "centre")))
    return LloydResult(keys=keys, k=k, labels=labels, trace=trace, iterations_run=iterations,
                       centres=fitted.select(*keys, F.posexplode(last).alias("cluster", "centre")))


def cluster_summary(result: LloydResult, value: str = "slope") -> DataFrame:
    """Per group and cluster: centre, members, least and greatest member value.

    Every centre appears, empty clusters with 0 members and NULL range.
    """
    keys = result.keys
    members = (result.labels.groupBy(*keys, "cluster")
               .agg(F.count(F.lit(1)).cast("int").alias("members"),
                    F.min(value).alias("min_slope"), F.max(value).alias("max_slope")))
    return (result.centres.join(members, [*keys, "cluster"], "left")
            .select(*keys, "cluster", "centre",
                    F.coalesce("members", F.lit(0)).cast("int").alias("members"),
                    "min_slope", "max_slope"))


def clustering_cost(labels: DataFrame, centres: DataFrame, keys: list[str],
                    value: str = "slope") -> DataFrame:
    """Per group: number of points and Σ (value − centre of its cluster)²."""
    joined = labels.join(F.broadcast(centres), [*keys, "cluster"])
    return (joined.groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("int").alias("points"),
                 F.sum((F.col(value) - F.col("centre")) ** 2).alias("cost")))


def library_kmeans_centres(points: DataFrame, keys: list[str], k: int = 4,
                           max_iter: int = 20, seed: int = 1, value: str = "slope", at_once: int = 12) -> DataFrame:
    """Centres learned by MLlib's k-means in each group, numbered by ascending centre.

    MLlib's estimator has no group key, so one model is trained per group, ``at_once``
    of them side by side; each fit is itself a distributed job.  Only the group list and
    the learned centres reach the Spark driver.  A group with fewer than k distinct
    values yields fewer centres.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    pts = points.select(*keys, value).filter(F.col(value).isNotNull()).checkpoint(eager=True)
    groups = pts.select(*keys).distinct()
    assembler = VectorAssembler(inputCols=[value], outputCol="features")

    @inheritable_thread_target(spark)
    def fit(group: Row) -> list[tuple]:
        own = F.lit(True)
        for c in keys:
            own &= F.col(c).eqNullSafe(F.lit(group[c]))
        model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(assembler.transform(pts.filter(own)))
        return [(*group, i, c) for i, c in enumerate(sorted(float(c[0]) for c in model.clusterCenters()))]

    with ThreadPoolExecutor(at_once) as threads:
        rows = [row for found in threads.map(fit, groups.collect()) for row in found]
    return spark.createDataFrame(rows, _centre_schema(pts, keys))
