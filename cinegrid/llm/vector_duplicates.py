"""Near-duplicate vectors by passes over randomly hashed orders.

Each pass gives every vector several random hashes, each the direction it points
to most among random ones, and sorts all vectors by them one after the other.
Similar vectors share their first hashes more often than others and so come to
stand close together; each is compared with the next ones in the order. What one
pass keeps apart another brings together, and the links of all passes join into
groups.

A window names only some links of a crowded group. So the links of each vector
are counted afterwards, within its group: members near the group's centre are all
linked with one another, and only the others are compared, block by block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from cinegrid.llm.components import connected_components
from cinegrid.llm.words import list_array, saved

SIMILARITY = 0.9
PASSES = 12
#: Following vectors that each one is compared with in a pass.
WINDOW = 64
#: Hashes of one order, and random directions to choose from for each: 7 bits a hash.
HASHES = 8
DIRECTIONS = 64
SEED = 7
#: Members of a group that are held at once when links are counted, and vectors compared with them at once.
BLOCK = 4096
SEEKERS = 1024
#: Tasks that share the members of one large group when they meet its centre.
PARTS = 64


def unit_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(usable, units)``: the indexes of the usable vectors among equally long
    ones and their unit vectors in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    largest = np.abs(values).max(axis=1)
    usable = np.flatnonzero(np.isfinite(largest) & (largest > 0))
    units = values[usable] / largest[usable, None]
    return usable, units / np.linalg.norm(units, axis=1, keepdims=True)


def random_order(units: np.ndarray, number: int) -> np.ndarray:
    """The place of each vector in one pass: its hashes as digits of a number."""
    draw = np.random.default_rng([SEED, number])
    keys = np.zeros(len(units), np.int64)
    for _ in range(HASHES):
        along = units @ draw.standard_normal((units.shape[1], DIRECTIONS))
        best = np.abs(along).argmax(axis=1)
        keys = keys * (2 * DIRECTIONS) + 2 * best + (along[np.arange(len(units)), best] > 0)
    return keys


def _hash(passes: int):
    def hashed(batches):
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            sizes = pc.fill_null(pc.list_value_length(batch.column(1)), 0)
            for size in pc.unique(sizes).to_pylist():
                if size:
                    alike = batch.filter(pc.equal(sizes, size))
                    usable, units = unit_rows(alike.column(1))
                    keys = np.stack([random_order(units, n) for n in range(passes)], axis=1)
                    kept = alike.take(pa.array(usable))
                    yield pa.RecordBatch.from_arrays([*kept.columns, list_array(keys.ravel(), np.full(len(usable), passes), pa.int64())], ["id", "vector", "keys"])

    return hashed


def window_links(units: np.ndarray, floor: float, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector with the ``window`` next ones, as indexes.

    A link that two shorter ones between the same ends replace is left out.
    """
    left, right = [], []
    for start in range(0, len(units), 4 * window):
        part = units[start : start + 5 * window]
        apart = np.arange(len(part)) - np.arange(len(part))[:, None]
        linked = (part @ part.T >= floor) & (apart > 0) & (apart <= window)
        if linked.any():
            steps = linked.astype(np.float32)
            a, b = np.nonzero(linked & ~(steps @ steps > 0))
            first = a < 4 * window
            left.append(a[first] + start)
            right.append(b[first] + start)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, int), np.empty(0, int))


def _compare(floor: float, window: int):
    """Links within sorted rows of ``(pass, size, id, vector)``. A window ends
    with its task's share of the order; other passes have other borders."""

    def links(rows: pa.Table):
        runs = np.flatnonzero(np.diff(rows["pass"].to_numpy()) | np.diff(rows["size"].to_numpy())) + 1
        for start, stop in zip([0, *runs], [*runs, len(rows)], strict=True):
            run = rows.slice(start, stop - start).combine_chunks()
            a, b = window_links(unit_rows(run["vector"].combine_chunks())[1], floor, window)
            yield pa.RecordBatch.from_arrays([run["id"].combine_chunks().take(pa.array(k)) for k in (a, b)], ["u", "v"])

    def compare(batches):
        last = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if last is None else pa.concat_tables([last, rows])
            if len(rows):
                yield from links(rows)
                last = rows.slice(max(0, len(rows) - window))

    return compare


def similar_pairs(vectors: DataFrame, passes: int = PASSES, window: int = WINDOW, floor: float = SIMILARITY) -> DataFrame:
    """Verified links ``(u, v)`` that hold the groups of ``(id, vector)`` together."""
    kind = vectors.schema["vector"].dataType.simpleString()
    hashed = vectors.mapInArrow(_hash(passes), f"id long, vector {kind}, keys array<long>")
    spread = hashed.select("id", "vector", F.size("vector").alias("size"), F.posexplode("keys").alias("pass", "key"))
    order = spread.orderBy("pass", "size", "key", "id").select("pass", "size", "id", "vector")
    return order.mapInArrow(_compare(floor, window), "u long, v long")


@F.pandas_udf(BooleanType())
def _within(vectors: pd.Series, centres: pd.Series, floors: pd.Series) -> pd.Series:
    """Whether each vector's cosine with its centre reaches the floor; a missing centre is never near."""
    near = np.zeros(len(vectors), bool)
    for k in np.flatnonzero(centres.notna()):
        vector, centre = np.asarray(vectors.iat[k], np.float64), centres.iat[k]
        near[k] = vector @ centre >= floors.iat[k] * np.linalg.norm(vector) * np.linalg.norm(centre)
    return pd.Series(near)


def _count(floor: float):
    """Partial link counts from rows of ``(component, block, seeks, central, id,
    vector)`` in this order: the members of a block, then all that seek links there."""

    def count(batches):
        group, ids, units, central, found = None, None, None, None, None
        for batch in batches:
            component, block, seeks = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            cuts = np.flatnonzero((np.diff(component) != 0) | (np.diff(block) != 0) | (np.diff(seeks.astype(int)) != 0)) + 1
            out = []
            for start, stop in zip([0, *cuts], [*cuts, len(component)], strict=True):
                for first in range(start, stop, SEEKERS):
                    rows = batch.slice(first, min(SEEKERS, stop - first))
                    some, vectors = rows.column(4).to_numpy(), unit_rows(rows.column(5))[1]
                    if seeks[start]:
                        linked = (vectors @ units.T >= floor) & (some[:, None] != ids)
                        out.append((some, linked.sum(axis=1)))
                        found += linked.sum(axis=0)
                        continue
                    if group != (component[start], block[start]):
                        if group:
                            out.append((ids[central], found[central]))
                        group, ids, units, central = (component[start], block[start]), some[:0], vectors[:0], np.zeros(0, bool)
                    ids, units = np.concatenate([ids, some]), np.concatenate([units, vectors])
                    central = np.concatenate([central, rows.column(3).to_numpy(zero_copy_only=False)])
                    found = np.zeros(len(ids), np.int64)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out, strict=True)], ["id", "links"])
        if group:
            yield pa.RecordBatch.from_arrays([pa.array(ids[central], pa.int64()), pa.array(found[central], pa.int64())], ["id", "links"])

    return count


def count_links(spark: SparkSession, members: DataFrame, floor: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """``(id, links)``: how many other members of its group each vector of
    ``(id, vector, component)`` is linked with.

    In a group of more than a block, vectors within half a link's angle of the
    centre are all linked with one another, so they are only counted. The others,
    and all members of smaller groups, are compared with every member.
    """
    members = members.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    mean = Summarizer.mean(array_to_vector(F.col("vector").cast("array<double>")))
    large = members.groupBy("component").agg(F.count("*").alias("size"), mean.alias("centre")).where(F.col("size") > block)
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part")
    large = large.select("component", every_part, F.ceil(F.col("size") / block).alias("blocks"), vector_to_array("centre").alias("centre"))
    half = F.lit(math.cos(math.acos(floor) / 2) + 1e-9)
    placed = members.join(large, ["component", "part"], "left").withColumn("central", _within("vector", "centre", half))
    placed = saved(spark, placed.withColumn("blocks", F.coalesce("blocks", F.lit(1))).drop("centre"), "vector-groups")

    columns = ["component", "block", "seeks", "central", "id", "vector"]
    inside = placed.withColumn("block", F.pmod(F.hash("id").cast("long"), "blocks")).withColumn("seeks", F.lit(False))
    seekers = placed.where("not central").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = inside.select(columns).union(seekers.withColumn("seeks", F.lit(True)).select(columns))
    compared = rows.repartition("component", "block").sortWithinPartitions("component", "block", "seeks").mapInArrow(_count(floor), "id long, links long")

    cores = placed.where("central").groupBy("component").agg((F.count("*") - 1).alias("links")).select("component", "links", every_part)
    central = placed.where("central").join(cores, ["component", "part"]).select("id", "links")
    return compared.union(central).groupBy("id").agg(F.sum("links").alias("links"))


def vector_duplicates(
    spark: SparkSession, vectors: DataFrame, id_column: str, vector_column: str, passes: int = PASSES, window: int = WINDOW, block: int = BLOCK
) -> DataFrame:
    """Groups of vectors joined by links of cosine 0.9 or more.

    Returns for every row its id, ``n_links`` (the other vectors it is linked
    with), ``component_id`` (the smallest id its links lead to, its own
    included) and ``kept`` (whether that is its own). No link is below 0.9; a
    link is missed only if no pass brings its group's members close together.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing, nor do vectors of different lengths. Rows that repeat an id
    count as one vector, the greatest of theirs, and share its result. A row
    without an id is kept and has no group.
    """
    known = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    single = known.where("id is not null").groupBy("id").agg(F.max("vector").alias("vector"))
    groups = saved(spark, connected_components(spark, similar_pairs(single, passes, window)), "vector-components")
    groups = groups.select(F.col("node").alias("id"), "component")
    links = count_links(spark, single.join(groups, "id"), block=block)
    judged = known.select("id").join(groups, "id", "left").join(links, "id", "left")
    component = F.coalesce("component", "id")
    return judged.select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
