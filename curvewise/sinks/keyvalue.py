"""Key-value publishing of the serving records.

Records are ``(db, key, value, ord)``; a later record (greater ``ord``)
replaces an earlier one with the same ``(db, key)``.  Both writers first
reduce the records to the last one per key -- one aggregate, combined
map-side -- so every key is written exactly once and the outcome does not
depend on partitioning or task order.  Writing the same records again leaves
the store unchanged, and a rerun after a stop converges to the same store.

* :func:`write_key_value` sends records from the executors to an external
  store through a client factory (one client and batched writes per
  partition).  A connection error fails the task, so Spark retries it and
  finally fails the job instead of silently skipping records.
* :class:`TableKeyValueStore` keeps the store as Parquet files in versions, for deployments without a key-value server.
"""

from __future__ import annotations

from typing import Callable, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvewise.session import ensure_checkpoint_dir
from curvewise.shipping import ship_with_tasks
from curvewise.sinks.versioned import VersionedTable

ship_with_tasks(__name__)


class KeyValueClient(Protocol):
    def set_many(self, db: int, pairs: list[tuple[str, str]]) -> None: ...
    def close(self) -> None: ...


def last_per_key(records: DataFrame) -> DataFrame:
    """The last record (greatest ``ord``, then value) per ``(db, key)``."""
    pick = F.max(F.struct("ord", "value")).alias("_p")
    return records.groupBy("db", "key").agg(pick).select("db", "key", "_p.value")


def write_summary(records: DataFrame) -> DataFrame:
    """Per database: distinct keys set and records sent."""
    return (records.groupBy("db")
            .agg(F.countDistinct("key").alias("keys"), F.count(F.lit(1)).alias("records"))
            .select(F.col("db").cast("int"), F.col("keys").cast("bigint"),
                    F.col("records").cast("bigint")))


def write_key_value(records: DataFrame, client_factory: Callable[[], KeyValueClient],
                    batch_size: int = 1000) -> None:
    """Set every record's key in its database through clients made on the executors."""
    def send(rows):
        client = client_factory()
        try:
            pending: dict[int, list[tuple[str, str]]] = {}
            for row in rows:
                batch = pending.setdefault(row["db"], [])
                batch.append((row["key"], row["value"]))
                if len(batch) >= batch_size:
                    client.set_many(row["db"], batch)
                    pending[row["db"]] = []
            for db, batch in pending.items():
                if batch:
                    client.set_many(db, batch)
        finally:
            client.close()

    last_per_key(records).foreachPartition(send)


class RedisClientFactory:
    """Client factory for a Redis server (needs the ``redis`` package on the
    executors).  Picklable, so it travels with the task."""

    def __init__(self, host: str = "localhost", port: int = 6379):
        self.host, self.port = host, port

    def __call__(self) -> KeyValueClient:
        import redis

        host, port = self.host, self.port
        clients: dict[int, object] = {}

        class _Client:
            def set_many(self, db: int, pairs):
                conn = clients.get(db)
                if conn is None:
                    conn = clients[db] = redis.Redis(host=host, port=port, db=db)
                pipe = conn.pipeline(transaction=False)
                for k, v in pairs:
                    pipe.set(k, v)
                pipe.execute()

            def close(self):
                for conn in clients.values():
                    conn.close()

        return _Client()


class TableKeyValueStore:
    """A key-value store kept as Parquet files in versions (see :class:`VersionedTable`).

    Keys are spread over the parts of their database by hash, and a write touches only
    the parts that its records fall into.
    """

    PARTS = 16

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = VersionedTable(spark, self.root, "key string, value string", ["db", "part"])

    def read(self) -> DataFrame:
        return self.table.read().select("db", "key", "value")

    def upsert(self, records: DataFrame) -> DataFrame:
        """Set the keys of ``records``, keep all others, and return the per-database write summary."""
        return self.replace(records, [])

    def replace(self, records: DataFrame, databases: list[int]) -> DataFrame:
        """As :meth:`upsert`, but ``databases`` then hold nothing else."""
        ensure_checkpoint_dir(self.spark)
        part = F.pmod(F.xxhash64("key"), F.lit(self.PARTS)).cast("int").alias("part")
        latest = last_per_key(records).select(F.col("db").cast("int"), part, "key", "value").checkpoint()
        self.table.merge(latest, ["key"], keep=lambda part: part[0] not in databases)
        return write_summary(records)


def send_records(records: DataFrame, store: str, client_factory: Callable[[], KeyValueClient] | None = None) -> DataFrame:
    """Set the records through clients, or in the table at ``store`` where there is no
    ``client_factory``; return the per-database write summary."""
    if client_factory is None:
        return TableKeyValueStore(records.sparkSession, store).upsert(records)
    write_key_value(records, client_factory)
    return write_summary(records)
