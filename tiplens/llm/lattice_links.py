"""Find near-duplicate vectors by lattice hashing.

Every vector is projected to eight dimensions, several times over, and each
projection is rounded to the nearest point of the E8 lattice.  Close vectors
mostly share a lattice cell; those just across a border are found by also
looking into the nearest neighbouring cells.  All vectors that meet in a cell
are compared by cosine.

A pair is counted only where it meets first, so that cells can be worked on one
by one.  A crowded cell is compared in blocks, spread over many tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplens.llm.components import smallest_reachable
from tiplens.llm.frames import shuffle_partitions, stored, table
from tiplens.llm.text_hashes import BASE, mix

#: Projections, and neighbouring cells looked into for each.
TABLES, NEIGHBOURS = 4, 3
#: Unit vectors are stretched by this before rounding; larger values make smaller cells.
STRETCH = 4.0
#: Vectors of a cell compared at a time.
BLOCK_ROWS = 2000


def shortest_steps() -> np.ndarray:
    """The 240 steps from a point of the lattice to its nearest neighbours."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [np.array(s) / 2 for s in itertools.product((1, -1), repeat=8) if s.count(-1) % 2 == 0]
    return np.array(whole + halves)


def nearest_point(points: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice: whole or half coordinates with an even sum."""
    def even(x: np.ndarray) -> np.ndarray:
        rounded = np.rint(x)
        odd = np.flatnonzero(rounded.sum(axis=1) % 2)
        worst = np.abs(x - rounded)[odd].argmax(axis=1)
        rounded[odd, worst] += np.where(x[odd, worst] >= rounded[odd, worst], 1, -1)
        return rounded

    whole, half = even(points), even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cell_codes(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """For each unit vector and table: the code of its own cell, then those of the nearest neighbouring cells."""
    size, steps = vectors.shape[1], shortest_steps()
    random = np.random.default_rng([seed, size])
    scale = (np.uint64(BASE) ** np.arange(1, 9, dtype=np.uint64)).astype(np.uint64)
    codes = np.zeros((len(vectors), TABLES, 1 + NEIGHBOURS), np.int64)
    for number in range(TABLES):
        axes = np.linalg.qr(random.normal(size=(max(size, 8), 8)))[0][:size]
        points = vectors @ axes * (STRETCH * np.sqrt(size / 64))
        own = nearest_point(points)
        away = (points - own) @ steps.T - (steps**2).sum(axis=1) / 2  # the larger, the nearer that neighbour
        near = np.argsort(-away, axis=1, kind="stable")[:, :NEIGHBOURS]
        cells = np.concatenate([own[:, None], own[:, None] + steps[near]], axis=1)
        codes[:, number] = mix((np.rint(2 * cells).astype(np.int64).view(np.uint64) * scale).sum(axis=2, dtype=np.uint64) + np.uint64(number + TABLES * size)).view(np.int64)
    return codes


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` (``name``, ``label``, ``copies``, ``embedding``) with unit vectors as bytes and ``codes``."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, own in batch.groupby(batch["embedding"].str.len()):
                rows = np.stack(own["embedding"].to_list()).astype(np.float64)
                rows /= np.abs(rows).max(axis=1, keepdims=True)
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                codes = cell_codes(rows).reshape(len(rows), -1)
                yield own[["name", "label", "copies"]].assign(unit=[x.tobytes() for x in rows], codes=list(codes))

    return vectors.mapInPandas(encode, "name long, label long, copies long, unit binary, codes array<long>")


def _meets(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the own cell of ``one`` is among the cells of ``other``; codes of one table, a row per pair."""
    return (one[:, :1] == other).any(axis=1)


def _compare(number: int, units: np.ndarray, codes: np.ndarray, names: np.ndarray, copies: np.ndarray, member: np.ndarray, entry: np.ndarray,
             least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that are counted in this cell, and the smallest name each one reaches in it."""
    members, entries = np.flatnonzero(member), np.flatnonzero(entry)
    a, b = np.nonzero(units[members] @ units[entries].T >= least)
    a, b = members[a], entries[b]
    a, b = a[names[a] != names[b]], b[names[a] != names[b]]
    root, links = names.copy(), np.zeros(len(names), np.int64)
    while len(a):
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        if (lower == root).all():
            break
        root = lower
    first = (names[a] < names[b]) | ~_meets(codes[b, number], codes[a, number])
    for earlier in range(number):
        first &= ~(_meets(codes[a, earlier], codes[b, earlier]) | _meets(codes[b, earlier], codes[a, earlier]))
    np.add.at(links, a[first], copies[b[first]])
    np.add.at(links, b[first], copies[a[first]])
    return links, root


def _each_block(number: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(number) - 1))


def link_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; only vectors of
    one label are compared.  ``kept`` holds for one vector of each component.

    Links are found with high probability, not with certainty; none is below
    ``least_cosine``.  Null or all-zero vectors, those with null, infinite or
    undefined numbers, and rows with a null label or ``vec_id`` are linked with
    nothing.  Vectors of different lengths are never linked.  Rows that share a
    ``vec_id`` are in one component.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    number = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(F.isnotnull("vec_id") & F.isnotnull("label") & number & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding", usable.alias("usable"))
    good = rows.where("usable")
    equal = stored(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("name"), F.count("*").alias("copies")), "distinct-vectors")
    encoded = stored(encode_vectors(equal), "lattice-codes")

    # Where vectors may meet: a cell that is somebody's own and that somebody else looks into.
    looks = encoded.select("name", "label", F.posexplode("codes").alias("slot", "code")).select(
        "name", "label", "code", F.expr(f"slot div {1 + NEIGHBOURS}").cast("int").alias("number"), (F.col("slot") % (1 + NEIGHBOURS) == 0).alias("own"))
    cell = ["label", "number", "code"]
    blocks = looks.groupBy(*cell).agg(F.ceil(F.count_if("own") / BLOCK_ROWS).cast("int").alias("members"), F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("entries"),
                                      F.count("*").alias("rows")).where("members > 0 and rows > 1").drop("rows")
    crowded = looks.join(blocks, cell)
    spread = F.pmod(F.xxhash64("name", F.lit(6)), F.lit(2**31 - 1))
    as_member = crowded.where("own").select("name", *cell, (spread % F.col("members")).cast("int").alias("block"), _each_block("entries").alias("against"), F.lit(True).alias("member"))
    as_entry = crowded.select("name", *cell, _each_block("members").alias("block"), (spread % F.col("entries")).cast("int").alias("against"), F.lit(False).alias("member"))
    place = F.xxhash64(*cell, "block", "against")
    meetings = (as_member.unionByName(as_entry).select("name", "number", "member", place.alias("place"))
                .join(encoded.drop("label"), "name").withColumn("bucket", F.pmod("place", F.lit(4 * shuffle_partitions(spark))).cast("int")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "name"], ignore_index=True)
        cuts, found = np.flatnonzero(rows["place"].diff().ne(0)), []
        names, copies, member = rows["name"].to_numpy(), rows["copies"].to_numpy(), rows["member"].to_numpy(bool)
        for low, high in zip(cuts, np.append(cuts[1:], len(rows))):
            own, inside = names[low:high], member[low:high]
            if not inside.any() or inside.all():
                continue
            chosen, at = np.unique(own, return_index=True)
            units = np.stack([np.frombuffer(x) for x in rows["unit"].iloc[low + at]])
            codes = np.stack(rows["codes"].iloc[low + at].to_list()).reshape(len(at), TABLES, -1)
            links, root = _compare(int(rows["number"].iloc[low]), units, codes, chosen, copies[low + at], np.isin(chosen, own[inside]), np.isin(chosen, own[~inside]), least_cosine)
            told = np.flatnonzero((links > 0) | (root != chosen))
            found.append(pd.DataFrame({"name": chosen[told], "links": links[told], "root": root[told]}))
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"name": [], "links": [], "root": []})

    linked = stored(meetings.groupBy("bucket").applyInPandas(compare, "name long, links long, root long"), "vector-links")
    named = stored(good.join(equal, ["label", "embedding"]).select("vec_id", "name", "copies"), "vector-names").distinct()
    roots = smallest_reachable(linked.select("name", "root").unionByName(named.select("vec_id", "name").toDF("name", "root")))
    counts = (equal.select("name", "label", "embedding", "copies").join(linked.groupBy("name").agg(F.sum("links").alias("links")), "name", "left")
              .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    counted = (rows.join(counts.withColumn("usable", F.lit(True)), ["label", "embedding", "usable"], "left").select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"))
               .join(roots.toDF("vec_id", "root"), "vec_id", "left"))
    component = F.coalesce("root", "vec_id")
    return counted.select("vec_id", "n_links", component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding of the corpus."""
    return link_vectors(table(spark, folder, "embeddings"))
