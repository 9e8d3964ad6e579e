"""Near-duplicate vectors found by NN-descent.

Every vector keeps a short list of near ones.  Each round compares vectors that
lie on the same side of new random planes, and then the neighbours of a vector
with each other, since they are likely to be near too.  Links found so join
vectors into components.  A list can be full of a vector's own component, so
the nearest vector of another one is looked for as well.  Rounds go on until no
components join any more and a search among all vectors confirms the recall.
In the end a component's members are all compared, which completes the lists of
vectors with more links than a list holds.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components
from tillwise.session import fresh_path

NEIGHBOURS, TABLES, BLOCK = 10, 8, 512
#: Vectors whose links are searched among all others to measure recall, and the recall that the search must reach.
AUDITED, RECALL = 4000, 0.97
_NEAR = "key long, other long, cosine double"


def similar_vectors(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``.  ``n_links`` counts the other
    rows with a cosine of at least ``min_cosine``, ``component_id`` is the
    smallest vec_id reachable over such links, and ``kept`` marks the row that
    has it.  Vectors that are null, zero or of another length than most, or
    hold a null or non-finite number, have no links.  Repeated rows are linked
    with each other.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    length = vectors.agg(F.mode(F.size("embedding"))).first()[0] or 0
    usable = (F.col("embedding").isNotNull() & (F.size("embedding") == length)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
              & F.exists("embedding", lambda x: x != 0))
    rows = _stored(vectors.withColumn("key", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("embedding"))))
    # equal vectors are one from here on
    points = _stored(rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")))
    members, near, groups = points.withColumn("component", F.col("key")), None, None
    for turn in itertools.count():
        beside = _stored(_beside(members, length, min_cosine, turn))
        near = _stored(_closest(beside if near is None else near.union(beside)))
        found = _stored(_compared_neighbours(near, members, min_cosine))
        near = near.union(found)
        links = beside.union(found).where(F.col("cosine") >= min_cosine).select("key", "other")
        members = _joined(members, links)
        recall, missed = _audit(members, min_cosine, turn)
        if missed:
            members = _joined(members, members.sparkSession.createDataFrame(missed, "key long, other long"))
        before, groups = groups, members.select("component").distinct().count()
        if groups == before and recall >= RECALL:
            break
    lowest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = (_link_counts(members, min_cosine).groupBy("key").agg(F.sum("links").alias("links"))
              .join(members.select("key", "component"), "key").join(lowest, "component").drop("component"))
    placed = points.select("key", "first_id", "copies").join(placed, "key", "left")
    return (rows.select("vec_id", "key").join(placed, "key", "left")
            .select("vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "first_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull())))


def _joined(members: DataFrame, links: DataFrame) -> DataFrame:
    """The same vectors with the components that further links make of theirs."""
    known = members.select("key", F.col("component").alias("other"))
    components = connected_components(known.union(links).toDF("a", "b")).toDF("key", "joined")
    return _stored(members.join(components, "key", "left")
                   .withColumn("component", F.coalesce("joined", "component")).drop("joined"))


def _beside(members: DataFrame, length: int, min_cosine: float, turn: int) -> DataFrame:
    """Nearest vectors among those on the same side of several random planes, for several sets of planes.

    Each ``turn`` has other planes.
    """
    planes = max(math.ceil(math.log2(max(members.count(), 1) / BLOCK * 2)), 1)
    normals = np.random.default_rng([6, turn]).normal(size=(length, TABLES * planes))

    def sides(batches):
        for batch in batches:
            above = (_matrix(batch.column("embedding")) @ normals > 0).reshape(batch.num_rows, TABLES, planes)
            codes = above @ (1 << np.arange(planes)) * TABLES + np.arange(TABLES)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * TABLES
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("component"), batch.column("embedding"),
                 pa.ListArray.from_arrays(offsets, codes.ravel())], ["key", "component", "embedding", "codes"])

    coded = _stored(members.select("key", "component", "embedding").mapInArrow(
        sides, "key long, component long, embedding array<double>, codes array<long>"))
    coded = coded.select("key", "component", "embedding", F.explode("codes").alias("code"))
    # places with many vectors are dealt to several tasks; later rounds find what lies across
    crowded = coded.groupBy("code").count().where(F.col("count") > 2 * BLOCK)
    part = F.pmod(F.xxhash64("key", "code", F.lit(turn)), F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)))
    dealt = coded.join(crowded, "code", "left").withColumn("part", part)
    return dealt.groupBy("code", "part").applyInArrow(lambda rows: _nearest(rows, NEIGHBOURS, min_cosine), _NEAR)


def _closest(near: DataFrame) -> DataFrame:
    """The best entries of each vector's list."""
    lists = near.groupBy("key").agg(F.collect_set(F.struct(F.round(-F.col("cosine"), 9).alias("order"), "other")).alias("all"))
    return lists.select("key", F.explode(F.slice(F.sort_array("all"), 1, NEIGHBOURS)).alias("one")).select(
        "key", "one.other", (-F.col("one.order")).alias("cosine"))


def _compared_neighbours(near: DataFrame, points: DataFrame, min_cosine: float) -> DataFrame:
    """Compare the neighbours of every vector with each other, in both directions of the lists."""
    members = near.select(F.col("key").alias("hub"), F.col("other").alias("key")).union(
        near.select(F.col("other"), F.col("key"))).union(near.select("key", "key")).distinct()
    # a vector that is in very many lists has its neighbours dealt to several places
    sizes = members.groupBy("hub").count()
    part = F.pmod(F.xxhash64("key", "hub"), F.ceil(F.col("count") / (4 * NEIGHBOURS)))
    hubs = members.join(sizes, "hub").withColumn("hub", F.xxhash64("hub", part)).select("hub", "key")
    groups = points.count() // BLOCK + 1
    dealt = hubs.join(points.select("key", "component", "embedding"), "key").withColumn("group", F.pmod("hub", F.lit(groups)))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("hub").combine_chunks()
        edges = np.flatnonzero(np.diff(rows["hub"].to_numpy())) + 1
        bounds = [0, *edges.tolist(), rows.num_rows]
        keys, component = rows["key"].to_numpy(), rows["component"].to_numpy()
        matrix = _matrix(rows["embedding"].combine_chunks())
        return pa.concat_tables(_nearest_of(keys[a:b], component[a:b], matrix[a:b], 3, min_cosine)
                                for a, b in zip(bounds, bounds[1:]))

    return dealt.groupBy("group").applyInArrow(compare, _NEAR).distinct()


def _link_counts(members: DataFrame, min_cosine: float) -> DataFrame:
    """Links of each vector within its component, counted block by block; ``key, links`` may repeat keys."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / (4 * BLOCK)).alias("parts"))
    part = F.pmod(F.xxhash64("key"), F.col("parts"))
    pairs = (members.join(sizes, "component").withColumn("part", part)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("component", "key", "copies", "embedding", "part",
                     F.least("part", "with").alias("a"), F.greatest("part", "with").alias("b"),
                     F.when(F.col("parts") == 1, F.pmod("component", F.lit(members.count() // BLOCK + 1)))
                     .otherwise(F.col("component")).alias("group")))

    def count(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("component").combine_chunks()
        bounds = [0, *(np.flatnonzero(np.diff(rows["component"].to_numpy())) + 1).tolist(), rows.num_rows]
        matrix, copies, part = _matrix(rows["embedding"].combine_chunks()), rows["copies"].to_numpy(), rows["part"].to_numpy()
        links = np.zeros(rows.num_rows, np.int64)
        for a, b in zip(bounds, bounds[1:]):
            linked = matrix[a:b] @ matrix[a:b].T >= min_cosine
            np.fill_diagonal(linked, False)
            if rows["a"][a].as_py() != rows["b"][a].as_py():
                linked &= part[a:b, None] != part[None, a:b]
            links[a:b] = linked @ copies[a:b]
        return pa.table({"key": rows["key"], "links": links})

    return pairs.groupBy("group", "a", "b").applyInArrow(count, "key long, links long")


def _audit(members: DataFrame, min_cosine: float, turn: int) -> tuple[float, list[tuple[int, int]]]:
    """Search the links of some vectors among all: the part that lies within components, and links that don't.

    Vectors come from different components, and each that has links counts the
    same, so large groups don't hide what is missed among small ones.
    """
    one = members.groupBy("component").agg(F.min_by("key", F.xxhash64("key", F.lit(turn))).alias("key"))
    one = one.orderBy(F.xxhash64("key", F.lit(turn))).limit(AUDITED).select("key")
    sample = members.join(F.broadcast(one), "key").select("key", "component", "embedding").toArrow()
    if not sample.num_rows:
        return 1.0, []
    keys, component = sample["key"].to_numpy(), sample["component"].to_numpy()
    queries = _matrix(sample["embedding"].combine_chunks())

    def search(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                others = part.column("key").to_numpy()
                linked = (queries @ _matrix(part.column("embedding")).T >= min_cosine) & (keys[:, None] != others)
                across = linked & (component[:, None] != part.column("component").to_numpy())
                held = np.flatnonzero(linked.any(axis=1))
                missed = across[held].sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[held]), pa.array(linked[held].sum(axis=1)), pa.array(missed),
                     pa.array(others[across[held].argmax(axis=1)], mask=missed == 0)], ["key", "links", "missed", "other"])

    found = (members.select("key", "component", "embedding").mapInArrow(search, "key long, links long, missed long, other long")
             .groupBy("key").agg(F.sum("links").alias("links"), F.sum("missed").alias("missed"), F.max("other").alias("other"))
             .collect())
    recall = sum(1 - row.missed / row.links for row in found) / len(found) if found else 1.0
    return recall, [(row.key, row.other) for row in found if row.missed]


def _nearest(rows: pa.Table, count: int, min_cosine: float) -> pa.Table:
    rows = rows.combine_chunks()
    return _nearest_of(rows["key"].to_numpy(), rows["component"].to_numpy(), _matrix(rows["embedding"].combine_chunks()),
                       count, min_cosine)


def _nearest_of(keys: np.ndarray, component: np.ndarray, matrix: np.ndarray, count: int, min_cosine: float) -> pa.Table:
    """The ``count`` nearest others of each vector, and its nearest link to another component."""
    count = min(count, len(keys) - 1)
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -2)
    nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count] if count else np.zeros((len(keys), 0), np.int64)
    across = np.where(component[:, None] == component, -2, cosines)
    other = across.argmax(axis=1)
    linked = np.flatnonzero(across[np.arange(len(keys)), other] >= min_cosine)
    return pa.table({"key": np.concatenate([np.repeat(keys, count), keys[linked]]),
                     "other": np.concatenate([keys[nearest].ravel(), keys[other[linked]]]),
                     "cosine": np.concatenate([np.take_along_axis(cosines, nearest, axis=1).ravel(),
                                               across[linked, other[linked]]])})


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    if not len(column):
        return np.zeros((0, 0))
    matrix = column.flatten().to_numpy().reshape(len(column), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _stored(table: DataFrame) -> DataFrame:
    """Write a table to the shared folder once, and read it from there."""
    path = fresh_path(table.sparkSession, "similar_vectors")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
