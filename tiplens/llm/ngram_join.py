"""Link documents whose word shingles overlap, and name each group of linked ones.

Every document becomes its set of five-word shingles.  Two sets that overlap
enough must share some of their rarest shingles, so only a prefix of each set,
rarest first, is indexed.  Shingles that very many documents hold would still
bring masses of documents together; they are indexed in pairs, for which the
prefix is a little longer.  Documents that meet in the index are compared by
parity bits, which can only underrate a difference, and then shingle by
shingle.

A group of thousands of near copies is never compared pair by pair.  Each
meeting point first links its documents with a central one; afterwards only
documents that are still in different groups are compared.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplens.llm.components import smallest_reachable
from tiplens.llm.frames import by_bucket, release_memory, releasing, shuffle_partitions, stored, table
from tiplens.llm.text_hashes import BASE, IS_SPACE, LOWER, SpanHashes, mix, runs, text_chunks, word_runs

SHINGLE_WORDS = 5
#: Sets are linked from this similarity on, as a fraction.
LEAST_SHARED, LEAST_OF = 80, 100
#: Shingles are counted in so many cells; those in cells of twice the mean load are frequent.
CELL_BITS = 17
#: Parity bits kept of each set, in 64-bit words.
PARITY_WORDS = 16
#: Texts whose sets are indexed at a time and get centres among themselves; their keys are held in memory.
MET_TOGETHER = 2500
#: Hash cells by which texts that need not be looked at again are told, 64 to a row of a broadcast table.
WANTED_CELLS = 1 << 26
PARITY = [f"parity{i}" for i in range(PARITY_WORDS)]


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, bounds in text_chunks(texts.tolist()):
        begin, end = runs(~IS_SPACE[data])
        owner = np.searchsorted(bounds, begin, side="right") - 1
        words = SpanHashes(LOWER[data]).of(begin, end)
        shingles, first = word_runs(words, owner, SHINGLE_WORDS)
        word_at = np.searchsorted(owner, np.arange(len(bounds)))
        at = np.searchsorted(owner[first], np.arange(len(bounds)))
        for text in range(len(bounds) - 1):
            if at[text] < at[text + 1]:
                yield np.unique(shingles[at[text]:at[text + 1]])
                continue
            whole = np.uint64(0)
            for word in words[word_at[text]:word_at[text + 1]]:  # fewer words than a shingle has
                whole = mix(np.array([whole ^ word]))[0] + np.uint64(1)
            yield np.array([whole] if word_at[text] < word_at[text + 1] else [], np.uint64)


def set_hash(shingles: np.ndarray) -> int:
    return int((mix(shingles ^ np.uint64(BASE)).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64))


def outline(shingles: np.ndarray) -> np.ndarray:
    """Parity bits, at least four per shingle, as bytes: each shingle flips one.  Two sets differ in at least as many shingles as bits."""
    size = 1 << max(64 * PARITY_WORDS - 1, 4 * len(shingles) - 1).bit_length()
    return np.packbits((np.bincount((shingles >> np.uint64(7)).astype(np.int64) & (size - 1), minlength=size) & 1).astype(np.uint8))


def folded(parity: np.ndarray, size: int) -> np.ndarray:
    """The outline of the same set with only ``size`` bytes."""
    return np.bitwise_xor.reduce(parity.reshape(-1, size), axis=0)


def cells_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def index_keys(shingles: np.ndarray, loads: np.ndarray, frequent_load: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which a set is indexed, and for each how many rarer shingles the set holds.

    Two sets that are similar enough have a key in common.  At most a fifth of
    a set's shingles can be missing from the other, so a prefix is long enough
    once it keeps a key when any fifth is taken away.  A single shingle is a
    key if it is rare.  Frequent ones are dealt into parts, and two of one part
    make a key; the first of each part therefore adds nothing to the prefix.
    The number of parts follows the set's size.  A set near the limit of a size
    class is indexed for the next class too, as its partner may be in that one.
    """
    size = len(shingles)
    if size < 2:  # only an equal set is similar enough
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    load = loads[cells_of(shingles)]
    order = np.lexsort((shingles, load))
    ordered, frequent = shingles[order], load[order] >= frequent_load
    need = size - -(-LEAST_SHARED * size // LEAST_OF) + 1
    if not frequent[:need].any():
        return ordered[:need], np.arange(need)
    keys, places = [], []
    for size_class in {size.bit_length(), (LEAST_OF * size // LEAST_SHARED).bit_length()}:
        part = np.where(frequent, (mix(ordered) % np.uint64(max(1, 1 << max(0, size_class - 3)))).astype(np.int64), -1)
        adds = np.ones(size, np.int64)
        parts, first = np.unique(part, return_index=True)
        adds[first[parts >= 0]] = 0
        end = int(np.searchsorted(np.cumsum(adds), need)) + 1
        single = np.flatnonzero(~frequent[:end])
        keys.append(ordered[single])
        places.append(single)
        held = np.flatnonzero(frequent[:end])
        held = held[np.argsort(part[held], kind="stable")]
        for step in range(1, len(held)):  # pairs so many places apart within a part
            left, right = held[:-step], held[step:]
            same = part[left] == part[right]
            if not same.any():
                break
            left, right = left[same], right[same]
            keys.append(mix(ordered[left] * np.uint64(BASE) + ordered[right] + np.uint64(size_class)))
            places.append(right)
    keys, first = np.unique(np.concatenate(keys), return_index=True)
    return keys, np.concatenate(places)[first]


def describe_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``doc_id``, ``n_shingles``, ``set_id``, ``outline`` and parity words per row; sets per cell of shingles)."""
    @releasing
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loads, seen = np.zeros(1 << CELL_BITS, np.int64), set()
        for batch in batches:
            found = []
            for shingles in shingle_sets(batch["text"]):
                parity = outline(shingles)
                found.append((len(shingles), set_hash(shingles), parity.tobytes(), *folded(parity, 8 * PARITY_WORDS).view(np.int64)))
                if found[-1][1] not in seen:
                    seen.add(found[-1][1])
                    loads += np.bincount(cells_of(shingles), minlength=len(loads)) if len(shingles) > 5000 else 0
                    if len(shingles) <= 5000:
                        np.add.at(loads, cells_of(shingles), 1)
            out = pd.DataFrame(found, columns=["n_shingles", "set_id", "outline", *PARITY])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield out.assign(cell=pd.array([None] * len(out), dtype="Int32"))
        filled = np.flatnonzero(loads)
        yield pd.DataFrame({"doc_id": pd.array([None] * len(filled), dtype="Int64"), "n_shingles": loads[filled], "set_id": 0, "outline": None} | {p: 0 for p in PARITY} | {"cell": filled})

    schema = "doc_id long, n_shingles long, set_id long, outline binary, " + ", ".join(f"{p} long" for p in PARITY) + ", cell int"
    both = stored(docs.select("doc_id", "text").mapInPandas(describe, schema), "shingle-sets")
    loads = both.where("cell is not null").groupBy("cell").agg(F.sum("n_shingles").alias("load"))
    return both.where("cell is null").drop("cell"), loads


def meet_sets(docs: DataFrame, loads: np.ndarray) -> DataFrame:
    """``key``, ``set_id`` and ``centre`` for each key that more than one set has.

    The centre is a set with few rarer shingles.  Sets of one batch of texts that
    share a key get a centre among themselves, and only that one goes on to look
    for a centre in the rest of the corpus.  So a key of very many sets sends
    little to any one task.
    """
    filled, buckets = loads[loads > 0], 4 * shuffle_partitions(docs.sparkSession)
    frequent_load = 2 * filled.mean() + 8 if len(filled) else 8.0

    @releasing
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from zstandard import ZstdCompressor

        packer = ZstdCompressor(level=1)
        for batch in (b.iloc[first:first + MET_TOGETHER] for b in batches for first in range(0, len(b), MET_TOGETHER)):
            own = {set_hash(x): index_keys(x, loads, frequent_load) for x in shingle_sets(batch["text"])}
            names, sizes = np.array(list(own), np.int64), [len(k) for k, _ in own.values()]
            if not sum(sizes):
                continue
            key, place = (np.concatenate([x[i] for x in own.values()]) for i in (0, 1))
            owner = np.repeat(np.arange(len(names)), sizes)
            order = np.lexsort((names[owner], place, key))
            key, place, owner = key[order], place[order], owner[order]
            first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
            times = np.diff(np.append(first, len(key)))
            centre = np.repeat(owner[first], times)
            rest = np.ones(len(key), bool)
            rest[first] = False
            rest = np.flatnonzero(rest)
            asked = dict(by_bucket((key[first] % np.uint64(buckets)).astype(np.int64)))
            told = dict(by_bucket((mix(names[owner[rest]]) % np.uint64(buckets)).astype(np.int64)))
            packets, none = [], np.zeros(0, np.int64)
            for bucket in asked.keys() | told.keys():
                ask, tell = asked.get(bucket, none), rest[told.get(bucket, none)]
                at = first[ask]
                packets.append((bucket, packer.compress(pickle.dumps((
                    key[at], place[at].astype(np.int32), names[owner[at]], times[ask] > 1, key[tell], names[owner[tell]], names[centre[tell]])))))
            yield pd.DataFrame(packets, columns=["bucket", "packet"])

    def meet(packets: pd.DataFrame) -> pd.DataFrame:
        from zstandard import ZstdDecompressor

        release_memory()
        parts = [pickle.loads(ZstdDecompressor().decompress(p)) for p in packets["packet"]]
        key, place, name, met, *told = (np.concatenate([p[i] for p in parts]) for i in range(7))
        order = np.lexsort((name, place, key))
        key, name, met = key[order], name[order], met[order]
        first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        times = np.diff(np.append(first, len(key)))
        met |= np.repeat(times > 1, times)
        centre = np.repeat(name[first], times)
        return pd.DataFrame({n: np.concatenate([x[met].view(np.int64), y.view(np.int64)]) for n, x, y in zip(("key", "set_id", "centre"), (key, name, centre), told)})

    return docs.select("text").mapInPandas(index, "bucket int, packet binary").groupBy("bucket").applyInPandas(meet, "key long, set_id long, centre long")


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and parity bits leave room for a link between the structs ``a`` and ``b``."""
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    apart = sum((F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in PARITY[1:]),
                F.bit_count(F.col(f"{a}.{PARITY[0]}").bitwiseXOR(F.col(f"{b}.{PARITY[0]}"))))
    smaller, larger = (f(f"{a}.n_shingles", f"{b}.n_shingles") for f in (F.least, F.greatest))
    return (smaller * LEAST_OF >= larger * LEAST_SHARED) & (apart * (LEAST_OF + LEAST_SHARED) <= sizes * (LEAST_OF - LEAST_SHARED))


def _shingles(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """``set_id`` and all ``shingles`` of the sets in ``pairs``, computed again from their texts."""
    @releasing
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = list(shingle_sets(batch["text"]))
            yield pd.DataFrame({"set_id": [set_hash(x) for x in own], "shingles": [x.tobytes() for x in own]})

    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    # Most texts are not wanted.  A table of bits, bounded whatever the corpus, passes over them where they are read;
    # the few let through by chance match no pair later.
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(WANTED_CELLS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {WANTED_CELLS}) & 63 as int))")
    bits = sets.join(wanted, "set_id", "left_semi").groupBy(F.shiftright(cell, 6).alias("row")).agg(F.bit_or(bit).alias("bits"))
    near = docs.join(F.broadcast(bits), F.shiftright(cell, 6) == F.col("row")).where(F.col("bits").bitwiseAND(bit) != 0)
    return stored(near.select("text").mapInPandas(compute, "set_id long, shingles binary"), "shingles")


def _likely(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``, ``bond``) whose outlines leave room for a link, with ``gap``, the share in which they differ."""
    @releasing
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            gaps = []
            for one, other, size in zip(batch["one"], batch["other"], batch["size"]):
                one, other = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
                bits = min(len(one), len(other))
                apart = int(np.bitwise_count(folded(one, bits) ^ folded(other, bits)).sum())
                gaps.append(apart / size if apart * (LEAST_OF + LEAST_SHARED) <= size * (LEAST_OF - LEAST_SHARED) else None)
            yield batch[["a", "b", "bond"]].assign(gap=np.array(gaps, float)).dropna()

    outlines = sets.select("set_id", "outline", "n_shingles")
    close = (pairs.join(outlines.toDF("a", "one", "size_a"), "a").join(outlines.toDF("b", "other", "size_b"), "b")
             .select("a", "b", "bond", "one", "other", (F.col("size_a") + F.col("size_b")).alias("size"))
             .mapInPandas(compare, "a long, b long, bond long, gap double"))
    return stored(close, "likely-links")


def _certain(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``, ``bond``) whose shingle sets are similar enough."""
    @releasing
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for one, other in zip(batch["one"], batch["other"]):
                both = np.sort(np.concatenate([np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)]))
                shared = int((both[1:] == both[:-1]).sum())
                kept.append(LEAST_OF * shared >= LEAST_SHARED * (len(both) - shared))
            yield batch.loc[kept, ["a", "b", "bond"]]

    return (pairs.select("a", "b", "bond").join(shingles.toDF("a", "one"), "a").join(shingles.toDF("b", "other"), "b")
            .mapInPandas(compare, "a long, b long, bond long").distinct())


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links among ``pairs`` (``a``, ``b``, ``bond``) that connect all that their links connect.

    Pairs of one ``bond`` join the same two groups, so one link of it is enough.
    The pair with the closest outlines is tried first, the others of a bond only
    if that one is no link.
    """
    close = _likely(pairs, sets)
    shingles = _shingles(docs, sets, close)
    closest = stored(close.groupBy("bond").agg(F.min_by(F.struct("a", "b"), "gap").alias("pair")).select("pair.*", "bond"), "closest-pairs")
    links = stored(_certain(closest, shingles), "closest-links")
    others = stored(close.join(closest, ["a", "b"], "left_anti").join(links, "bond", "left_anti"), "other-pairs")
    if not others.isEmpty():
        links = links.unionByName(_certain(others, shingles))
    return links.select("a", "b")


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Null
    texts and texts without words have no shingles and are linked with nothing.
    Rows that share a ``doc_id`` are one document, linked if any of its texts
    is.  Rows with a null ``doc_id`` help nobody to a link and get a null
    component.  An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    described, cells = describe_sets(docs)
    loads = np.zeros(1 << CELL_BITS, np.int64)
    held = cells.toPandas()  # a row per cell
    loads[held["cell"].to_numpy(np.int64)] = held["load"]
    worded = described.where("n_shingles > 0 and doc_id is not null")
    sets = stored(worded.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                                                    F.first("outline").alias("outline"), *[F.first(p).alias(p) for p in PARITY]), "distinct-sets")

    met = stored(meet_sets(docs.where("doc_id is not null"), loads), "shingle-meetings")
    facts = sets.select("set_id", F.struct("n_shingles", *PARITY).alias("facts"))
    starred = (met.where("set_id <> centre").select(F.least("set_id", "centre").alias("a"), F.greatest("set_id", "centre").alias("b")).distinct()
               .join(facts.toDF("a", "facts_a"), "a").join(facts.toDF("b", "facts_b"), "b").where(_may_link("facts_a", "facts_b"))
               .select("a", "b", F.xxhash64("a", "b").alias("bond")))
    links = stored(_similar(starred, sets, docs), "shingle-links")

    # Sets that met but are still in different groups: at each key, those outside its largest group against all others.
    groups = smallest_reachable(links)
    placed = stored(met.select("key", "set_id").join(groups.toDF("set_id", "root"), "set_id", "left")
                    .select("key", "set_id", F.coalesce("root", "set_id").alias("root")), "sets-placed")
    largest = (placed.groupBy("key", "root").count().groupBy("key")
               .agg(F.max_by("root", "count").alias("largest"), F.count("*").alias("groups")).where("groups > 1").drop("groups"))
    apart = stored(placed.join(largest, "key").distinct().join(facts, "set_id"), "sets-apart")
    stray = apart.where("root <> largest").select("key", F.col("set_id").alias("a"), F.col("root").alias("root_a"), F.col("facts").alias("facts_a"))
    rest = apart.select("key", F.col("set_id").alias("b"), F.col("root").alias("root_b"), F.col("facts").alias("facts_b"), "largest")
    unmet = (stray.join(rest, "key").where((F.col("root_a") != F.col("root_b")) & ((F.col("root_b") == F.col("largest")) | (F.col("a") < F.col("b"))) & _may_link("facts_a", "facts_b"))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                     F.xxhash64(F.least("root_a", "root_b"), F.greatest("root_a", "root_b")).alias("bond")).distinct())
    links = links.unionByName(_similar(unmet, sets, docs))

    # From sets to documents; a document with several texts links their sets.
    named = sets.select("set_id", F.col("doc_id").alias("name"))
    linked = links.join(named.toDF("a", "one"), "a").join(named.toDF("b", "other"), "b").select("one", "other")
    copies = worded.join(named, "set_id").where("doc_id <> name").select(F.col("doc_id").alias("one"), F.col("name").alias("other"))
    roots = smallest_reachable(linked.unionByName(copies))
    return (described.select("doc_id", "n_shingles").join(roots.toDF("doc_id", "root"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of near copies for every document of the corpus."""
    return link_documents(table(spark, folder, "documents"))
