"""Exact-size stratified sampling.

Every event gets a repeatable pseudo-random key from a hash of the seed and
its id. A stratum of ``n`` rows keeps the ``ceil(n * fraction)`` rows with
the smallest keys, which is a uniform draw without replacement. To avoid
sorting a whole stratum in one task (one movie may hold a tenth of all
rows), keys are cut into buckets of about ``rows_per_bucket`` rows per
stratum; bucket counts locate the bucket where the quota runs out, rows
before it are all taken, and only that one bucket is ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(
    df: DataFrame,
    stratum: str,
    row_id: str,
    fraction: float = 0.01,
    seed: int = 42,
    rows_per_bucket: int = 16_384,
) -> DataFrame:
    """Exactly ``ceil(n * fraction)`` distinct rows of each stratum of ``n``
    rows, each row of a stratum equally likely; ``seed`` makes it repeatable.
    ``row_id`` must be unique."""
    # Key uniform on [0, 1): the hash's low 53 bits as a fraction.
    key = (F.xxhash64(F.lit(seed), F.col(row_id)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))
    keyed = df.withColumn("_key", key)
    sizes = keyed.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n")).select(
        stratum,
        F.ceil(F.col("_n") * F.lit(fraction)).cast("bigint").alias("_quota"),
        F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_bucket))).cast("bigint").alias("_buckets"),
    )
    bucketed = keyed.join(sizes, stratum).withColumn(
        "_bucket", F.floor(F.col("_key") * F.col("_buckets")).cast("bigint")
    )
    counts = bucketed.groupBy(stratum, "_bucket").agg(F.count(F.lit(1)).alias("_c"), F.first("_quota").alias("_quota"))
    running = Window.partitionBy(stratum).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = counts.select(
        stratum, "_bucket", "_c", "_quota", F.coalesce(F.sum("_c").over(running), F.lit(0)).alias("_before")
    ).where(F.col("_before") < F.col("_quota"))
    # Buckets wholly inside the quota, and the one bucket where it runs out.
    chosen = bucketed.join(edges.select(stratum, "_bucket", "_before", F.col("_quota").alias("_q")), [stratum, "_bucket"])
    inner = Window.partitionBy(stratum, "_bucket").orderBy("_key", row_id)
    ranked = chosen.withColumn("_take", F.col("_q") - F.col("_before")).withColumn(
        "_rank", F.row_number().over(inner)
    )
    return ranked.where(F.col("_rank") <= F.col("_take")).drop(
        "_key", "_quota", "_buckets", "_bucket", "_before", "_q", "_take", "_rank"
    )
