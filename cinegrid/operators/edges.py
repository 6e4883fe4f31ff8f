"""A graph's edges, stored by source for algorithms that follow them again and again.

Each round of such an algorithm sends a value along all out-edges of some
vertices. The edges lie in bucketed files, which Spark joins in place: a round
moves the values, never the edges. A hub's edges are cut into parts by its
degree, so they lie in several buckets and are read by several tasks.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.operators.skew import join_heavy
from cinegrid.sources.storage import complete_partitions, stored

EDGES_PER_PART = 100_000
EDGES_PER_BUCKET = 4_000_000
KEYS = ("src", "part")


class StoredEdges:
    """Distinct directed edges ``(src, dst)`` under ``path``; ``table`` has them
    with the ``part`` of each."""

    def __init__(self, spark: SparkSession, path: str):
        (buckets,) = complete_partitions(spark, path, "buckets")
        name = f"edges_{uuid.uuid4().hex}"
        # A name is needed only while Spark learns how the files are bucketed.
        spark.sql(
            f"CREATE TABLE {name} (src BIGINT, part INT, dst BIGINT) USING parquet "
            f"CLUSTERED BY (src, part) SORTED BY (src, part) INTO {buckets} BUCKETS LOCATION '{path}/buckets={buckets}'"
        )
        self.table = spark.table(name)
        spark.sql(f"DROP TABLE {name}")
        self._hubs = spark.read.schema("src bigint, parts int").parquet(f"{path}/hubs")

    @classmethod
    def save(cls, spark: SparkSession, links: DataFrame, path: str, edges_per_part: int = EDGES_PER_PART) -> StoredEdges:
        """Store the edges of ``(id, adj)`` rows, of which a vertex may have
        several; repeated edges are stored once."""
        degrees = links.groupBy("id").agg(F.sum(F.size("adj")).alias("listed"))
        listed = degrees.agg(F.sum("listed")).first()[0] or 0
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(listed / EDGES_PER_BUCKET))
        hubs = degrees.where(F.col("listed") > edges_per_part)
        hubs = hubs.select(F.col("id").alias("src"), F.ceil(F.col("listed") / edges_per_part).cast("int").alias("parts"))
        hubs = stored(spark, hubs, f"{path}/hubs").select(F.col("src").alias("id"), "parts")
        edges = join_heavy(links.select("id", F.explode("adj").alias("dst")), hubs, "id", "dst")
        part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")
        placed = edges.select(F.col("id").alias("src"), part, "dst").repartition(buckets, *KEYS).dropDuplicates()
        name = f"edges_{uuid.uuid4().hex}"
        writer = placed.write.format("parquet").bucketBy(buckets, *KEYS).sortBy(*KEYS)
        writer.option("path", f"{path}/buckets={buckets}").saveAsTable(name)
        spark.sql(f"DROP TABLE {name}")
        return cls(spark, path)

    def follow(self, values: DataFrame) -> DataFrame:
        """``values`` has one row per vertex, ``src`` and more columns. Returns
        those with ``dst``, one row for each edge that leaves the vertex."""
        parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
        sent = values.join(self._hubs, "src", "left").withColumn("part", F.explode(parts)).drop("parts")
        return sent.join(self.table, list(KEYS)).drop("part")

    def out_degrees(self) -> DataFrame:
        """``(src, edges)`` of every vertex with out-edges."""
        return self.table.groupBy("src").agg(F.count("*").alias("edges"))
