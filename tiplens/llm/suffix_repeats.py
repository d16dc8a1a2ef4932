"""Remove passages that already occur earlier in the corpus, byte by byte.

A byte goes if some string of 100 bytes around it also starts earlier, in a
document with a smaller id or further up in the same one.  Each such string is
brought together with its copies by an anchor: the 32 bytes in it whose hash is
smallest.  Neighbouring strings mostly share their anchor, so they travel as
one window of text.

Most anchors occur once, so they are counted first, and only windows at the
others travel.  Those that meet are indexed by a run-compressed Burrows-Wheeler
transform.  At the first suffix of each run, its match with the suffix sorted
before it is measured; walking through the text from these samples gives the
match lengths of all other suffixes, each one shorter than the last.  Suffixes
linked by matches of 100 bytes or more begin with the same string, and only the
earliest of them stays.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplens.llm.frames import by_bucket, order_key, shuffle_partitions, table
from tiplens.llm.text_hashes import SpanHashes, mix, text_chunks

MATCH = 100
ANCHOR = 32
#: Places in a string of MATCH bytes at which its anchor may begin.
ANCHOR_PLACES = MATCH - ANCHOR + 1
#: Bits of a packed value that hold a position in the bytes at hand.
PLACE_BITS = 28
#: Bytes of windows indexed at a time, unless one anchor has more.
INDEX_BYTES = 1 << 20
#: Bytes of text cut into windows at a time; repeats within them travel only once.
SLICE_BYTES = 1 << 20
#: Documents looked at to find anchors that very many documents share, and the share that counts as very many.
SAMPLE_ROWS, COMMON = 2000, 0.02
#: Match lengths are sampled at least every so many bytes.
SAMPLE_BYTES = 128
#: Ends each window in an index; no UTF-8 text holds it.
END = 255


def windows_of(data: np.ndarray, bounds: np.ndarray, hashes: SpanHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first start, number of starts, anchor) of the runs of MATCH-byte strings that share an anchor."""
    n = len(data) - MATCH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(len(data) - ANCHOR + 1)
    lowest = hashes.of(at, at + ANCHOR) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | at.astype(np.uint64)
    width = 1
    while 2 * width <= ANCHOR_PLACES:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = np.minimum(lowest[:n], lowest[ANCHOR_PLACES - width:][:n])
    anchor = (lowest & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    inside = np.zeros(n + 1, np.int8)  # a string may not run over the end of its text, where a line break was added
    np.add.at(inside, np.minimum(bounds[:-1], n), 1)
    np.add.at(inside, np.minimum(np.maximum(bounds[1:] - MATCH, bounds[:-1]), n), -1)
    start = np.flatnonzero(np.cumsum(inside[:n]))
    if not len(start):
        return (np.zeros(0, np.int64),) * 3
    first = np.flatnonzero(np.diff(start, prepend=-2) + np.abs(np.diff(anchor[start], prepend=-1)) != 1)
    return start[first], np.diff(np.append(first, len(start))), anchor[start[first]]


def slices(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of all slices, one after the other."""
    ends = np.cumsum(length)
    return data[np.repeat(start - ends + length, length) + np.arange(int(ends[-1]) if len(ends) else 0)]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array, by sorting on twice as many bytes each time."""
    n = len(text)
    bits, padded = int(n + 1).bit_length(), np.concatenate([text, np.zeros(4, np.uint8)]).astype(np.uint64)
    rank, depth = padded[:n] << np.uint64(24) | padded[1:n + 1] << np.uint64(16) | padded[2:n + 2] << np.uint64(8) | padded[3:n + 3], 4
    index = np.arange(n, dtype=np.uint64)
    key, key_bits = rank, 32
    while True:
        if key_bits + bits <= 64:  # sort values that carry their index: much faster than sorting an index
            ordered = np.sort(key << np.uint64(bits) | index)
            order = (ordered & np.uint64((1 << bits) - 1)).astype(np.int64)
            ordered >>= np.uint64(bits)
        else:
            order = np.argsort(key, kind="stable")
            ordered = key[order]
        new = np.ones(n, np.uint64)
        new[1:] = ordered[1:] != ordered[:-1]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new)
        if new.all():
            return order
        after = np.zeros(n, np.uint64)
        after[:n - depth] = rank[depth:]
        key, key_bits, depth = rank << np.uint64(bits) | after, 2 * bits, 2 * depth


def common_lengths(hashes: SpanHashes, one: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
    """How many bytes the suffixes at ``one`` and ``other`` have in common: 0 if below MATCH, and no more than MATCH + 255."""
    found = np.zeros(len(one), np.int64)
    rest = np.arange(len(one))
    for step in (MATCH, 128, 64, 32, 16, 8, 4, 2, 1):
        more = rest[np.maximum(one[rest], other[rest]) + found[rest] + step <= size]
        a, b = one[more] + found[more], other[more] + found[more]
        found[more] += step * (hashes.of(a, a + step) == hashes.of(b, b + step))
        if step == MATCH:
            rest = np.flatnonzero(found)
    return found


def repeated_starts(text: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether the MATCH bytes at each position also start at an earlier one; both must be ``wanted``."""
    order, rank = suffix_order(text), np.empty(len(text), np.int64)
    rank[order] = np.arange(len(text))
    before = text[order - 1].astype(np.int16)  # the Burrows-Wheeler transform
    before[rank[0]] = -1  # nothing stands before the whole text
    starts_run = np.diff(before, prepend=-2) != 0
    starts_run[rank[::SAMPLE_BYTES]] = True  # matches are measured up to a limit, so samples may not lie too far apart
    sampled = np.sort(order[starts_run])
    previous = np.where(rank[sampled] > 0, order[rank[sampled] - 1], len(text))
    match = common_lengths(SpanHashes(text), sampled, previous, len(text))
    # Walk through the text: between samples the match with the suffix sorted before shrinks by one a byte.
    length = np.repeat(match + sampled, np.diff(np.append(sampled, len(text)))) - np.arange(len(text))
    group = np.cumsum(length[order] < MATCH)
    chosen = wanted[order]
    group, place = group[chosen], order[chosen]
    repeated = np.zeros(len(text), bool)
    if len(place):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        repeated[place] = place != np.repeat(np.minimum.reduceat(place, first), np.diff(np.append(first, len(place))))
    return repeated


def shared_anchors(docs: DataFrame) -> np.ndarray:
    """Hashes of anchors found in at least a share COMMON of some SAMPLE_ROWS documents."""
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, data, bounds in text_chunks(batch["text"].tolist(), SLICE_BYTES):
                hashes = SpanHashes(data)
                start, _, anchor = windows_of(data, bounds, hashes)
                yield pd.DataFrame({"text": np.searchsorted(bounds, start, side="right"), "anchor": hashes.of(anchor, anchor + ANCHOR).view(np.int64)}).drop_duplicates()[["anchor"]]

    share = SAMPLE_ROWS / max(docs.count(), 1)
    drawn = docs.where(order_key(F.lit(8), "id").cast("double") <= share * 2.0**63).select("text")
    rows = drawn.mapInPandas(anchors, "anchor long").groupBy("anchor").count().where(F.col("count") >= max(8, COMMON * SAMPLE_ROWS)).toPandas()
    return np.sort(rows["anchor"].to_numpy(np.int64).view(np.uint64))


def _met_windows(docs: DataFrame, buckets: int) -> DataFrame:
    """``id``, ``version`` and the ``starts`` of those windows of each text whose anchor occurs more than once.

    Only four bytes of an anchor's hash travel, once for all its places in the texts at hand.
    """
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from zstandard import ZstdCompressor

        packer = ZstdCompressor(level=1)
        for batch in batches:
            ids, versions = batch["id"].to_numpy(np.int64), batch["version"].to_numpy(np.int64)
            for row, data, bounds in text_chunks(batch["text"].tolist(), SLICE_BYTES):
                hashes = SpanHashes(data)
                start, _, anchor = windows_of(data, bounds, hashes)
                text = np.searchsorted(bounds, start, side="right") - 1
                own_id, version, place = ids[row + text], versions[row + text], (start - bounds[text]).astype(np.int32)
                value, first, same, times = np.unique(hashes.of(anchor, anchor + ANCHOR), return_index=True, return_inverse=True, return_counts=True)
                known = np.flatnonzero(times[same] > 1)
                told = dict(by_bucket((mix(own_id[known]) % np.uint64(buckets)).astype(np.int64)))
                packets = []
                for bucket, asked in by_bucket((value % np.uint64(buckets)).astype(np.int64)):
                    asked = asked[np.argsort(first[asked])]
                    at, own = first[asked], known[told.pop(bucket, np.zeros(0, np.int64))]
                    packets.append((bucket, ((value[asked] // np.uint64(buckets)).astype(np.uint32), times[asked] > 1, own_id[at], version[at], place[at], own_id[own], version[own], place[own])))
                for bucket, own in told.items():
                    none = np.zeros(0, np.int64)
                    packets.append((bucket, (none.astype(np.uint32), none > 0, none, none, none, own_id[known[own]], version[known[own]], place[known[own]])))
                yield pd.DataFrame({"bucket": [b for b, _ in packets], "packet": [packer.compress(pickle.dumps(p)) for _, p in packets]})

    def answer(packets: pd.DataFrame) -> pd.DataFrame:
        from zstandard import ZstdDecompressor

        parts = [pickle.loads(ZstdDecompressor().decompress(p)) for p in packets["packet"]]
        value, told, own_id, version, place, *known = (np.concatenate([p[i] for p in parts]) for i in range(8))
        _, same, times = np.unique(value, return_inverse=True, return_counts=True)
        met = ~told & ((times[same] > 1) | (np.bincount(same[told], minlength=len(times))[same] > 0))
        return pd.DataFrame({n: np.concatenate([x[met], y]) for n, x, y in zip(("id", "version", "start"), (own_id, version, place), known)})

    return (docs.mapInPandas(ask, "bucket int, packet binary").groupBy("bucket").applyInPandas(answer, "id long, version long, start int")
            .groupBy("id", "version").agg(F.collect_list("start").alias("starts")))


def _windows(docs: DataFrame, buckets: int, shared: np.ndarray) -> DataFrame:
    """Packets of windows, those at ``starts``, by the bucket of their anchor.

    Of equal windows in the texts at hand only the earliest sends its bytes; the
    others are repeats already and send only their place.  Strings at an anchor that very many documents
    share are sent one by one, by their own hash, so that no bucket gets them all.
    """
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from zstandard import ZstdCompressor

        packer = ZstdCompressor(level=1)
        for batch in batches:
            ids, versions = batch["id"].to_numpy(np.int64), batch["version"].to_numpy(np.int64)
            for row, data, bounds in text_chunks(batch["text"].tolist(), SLICE_BYTES):
                hashes = SpanHashes(data)
                start, count, anchor = windows_of(data, bounds, hashes)
                met = np.isin(start, np.concatenate([begin + own for begin, own in zip(bounds[:-1], batch["starts"].iloc[row:row + len(bounds) - 1])]))
                start, count, anchor = start[met], count[met], anchor[met]
                group = hashes.of(anchor, anchor + ANCHOR)
                if len(shared) and (often := shared[np.minimum(np.searchsorted(shared, group), len(shared) - 1)] == group).any():
                    single = np.repeat(start[often] - np.cumsum(count[often]) + count[often], count[often]) + np.arange(count[often].sum())
                    start, count, anchor = (np.concatenate([a[~often], b]) for a, b in ((start, single), (count, np.ones_like(single)), (anchor, single)))
                    group = np.concatenate([group[~often], hashes.of(single, single + MATCH)])
                text = np.searchsorted(bounds, start, side="right") - 1
                own_id, version, place = ids[row + text], versions[row + text], start - bounds[text]
                same = hashes.of(start, start + count + MATCH - 1) ^ mix(anchor - start)
                order = np.lexsort((place, version, own_id, same))
                fresh = np.diff(same[order].view(np.int64), prepend=~same[order][:1].view(np.int64)) != 0
                first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
                # A row that is there twice is one document: neither copy of it is the earlier one.
                later = (own_id[order] != own_id[first]) | (version[order] != version[first]) | (place[order] != place[first])
                order, fresh = order[fresh | later], fresh[fresh | later]
                old, new = np.sort(order[~fresh]), order[fresh]
                old = old[np.argsort(start[old], kind="stable")]
                begun = np.flatnonzero((np.diff(start[old], prepend=-1) != np.roll(count[old], 1)) | (np.arange(len(old)) % 64 == 0) | (count[old] > 1))
                runs, length = old[begun], np.add.reduceat(count[old], begun) if len(old) else old
                told = dict(by_bucket((mix(own_id[runs]) % np.uint64(buckets)).astype(np.int64)))
                packets, none = [], np.zeros(0, np.int64)
                met = dict(by_bucket((group[new] % np.uint64(buckets)).astype(np.int64)))
                for bucket in met.keys() | told.keys():
                    own, run = new[met.get(bucket, none)], told.get(bucket, none)
                    rows = np.concatenate([own, runs[run]])
                    packets.append((bucket, packer.compress(pickle.dumps((
                        len(own), own_id[rows], version[rows], place[rows].astype(np.int32), np.concatenate([count[own], length[run]]).astype(np.uint8),
                        group[own], slices(data, start[own], count[own] + MATCH - 1))))))
                yield pd.DataFrame(packets, columns=["bucket", "packet"])

    return docs.mapInPandas(windows, "bucket int, packet binary")


def _marks(packets: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated strings among all windows of a bucket: ``id``, ``version`` and ``run`` (start * 256 + number)."""
    from zstandard import ZstdDecompressor

    parts = [pickle.loads(ZstdDecompressor().decompress(p)) for p in packets["packet"]]
    news = np.concatenate([np.arange(len(p[1])) < p[0] for p in parts])
    own_id, version, place, count = (np.concatenate([p[i] for p in parts]) for i in (1, 2, 3, 4))
    count = count.astype(np.int64)
    marks = [(own_id[~news], version[~news], place[~news].astype(np.int64), count[~news])]
    own_id, version, place, count = own_id[news], version[news], place[news].astype(np.int64), count[news]
    group, data = np.concatenate([p[5] for p in parts]), np.concatenate([p[6] for p in parts])
    length = count + MATCH - 1
    begin, hashes = np.cumsum(length) - length, np.zeros(len(length), np.uint64)
    del parts

    # Lone windows repeat nothing.  Of equal ones the earliest stays, and is compared with the others at its anchor.
    order = np.lexsort((place, version, own_id, group))
    for some in np.array_split(np.arange(len(begin)), max(1, len(data) >> 21)):
        if len(some):
            low, high = begin[some[0]], begin[some[-1]] + length[some[-1]]
            hashes[some] = SpanHashes(data[low:high]).of(begin[some] - low, begin[some] - low + length[some])
    _, first, same = np.unique(hashes[order] ^ mix(group[order]), return_index=True, return_inverse=True)
    earliest = order[first[same]]
    later = (own_id[order] != own_id[earliest]) | (version[order] != version[earliest]) | (place[order] != place[earliest])
    marks.append(tuple(x[order[later]] for x in (own_id, version, place, count)))
    order = order[np.sort(first)]
    sizes = np.diff(np.append(np.flatnonzero(np.diff(group[order], prepend=group[order][:1] ^ np.uint64(1))), len(order))) if len(order) else np.zeros(0, np.int64)
    alone = np.repeat(sizes == 1, sizes)
    order, sizes = order[~alone], sizes[sizes > 1]

    ends, at = np.cumsum(sizes), 0
    filled = np.cumsum(length[order] + 1)
    while at < len(order):
        limit = np.searchsorted(filled, (filled[at - 1] if at else 0) + INDEX_BYTES, side="right")
        whole = np.searchsorted(ends, limit, side="right")
        end = int(ends[whole - 1]) if whole and ends[whole - 1] > at else int(ends[np.searchsorted(ends, at, side="right")])
        rows = order[at:end]
        rows, at = rows[np.lexsort((place[rows], version[rows], own_id[rows]))], end
        stops = np.cumsum(length[rows] + 1)
        text, wanted = np.full(int(stops[-1]), END, np.uint8), np.zeros(int(stops[-1]), bool)
        starts = stops - length[rows] - 1
        text[slices(np.arange(len(text)), starts, length[rows])] = slices(data, begin[rows], length[rows])
        wanted[slices(np.arange(len(text)), starts, count[rows])] = True
        repeated = repeated_starts(text, wanted)
        edges = np.flatnonzero(np.diff(repeated.view(np.int8), prepend=0, append=0))
        low, high = edges[::2], edges[1::2]
        window = np.searchsorted(starts, low, side="right") - 1
        marks.append((own_id[rows][window], version[rows][window], place[rows][window] + low - starts[window], high - low))
    own_id, version, place, count = (np.concatenate([m[i] for m in marks]) for i in range(4))
    return pd.DataFrame({"id": own_id, "version": version, "run": place * 256 + count})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` cut to what does not occur earlier, ``n_bytes`` (before), ``n_removed``, ``n_spans`` and ``kept_sha256``.

    ``docs`` needs ``doc_id`` and ``text``; other columns stay, but for those
    with the names of new ones, which are replaced.  The checksum is that of
    the remaining bytes.  Where a cut splits a character, what is left of it
    is dropped from ``text``.

    A null text counts as empty and stays null.  A null ``doc_id`` comes before
    all others.  Repeated rows are one document and lose the same bytes; of
    different texts with one ``doc_id``, an order by hash decides which is
    earlier.  An empty table gives no rows.
    """
    spark, new = docs.sparkSession, ("n_bytes", "n_removed", "n_spans", "kept_sha256")
    docs = docs.drop(*[c for c in docs.columns if c.lower() in new])
    # Both joins below take these very columns, so Spark shuffles the texts once.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"), "text",
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id"), F.xxhash64("text").alias("version"))
    keyed = whole.drop("rest")
    buckets = 4 * shuffle_partitions(spark)
    met = whole.join(_met_windows(keyed, buckets), ["id", "version"])
    packets = _windows(met, buckets, shared_anchors(keyed))
    marks = (packets.groupBy("bucket").applyInPandas(_marks, "id long, version long, run long")
             .groupBy("id", "version").agg(F.collect_list("run").alias("runs")))

    @F.pandas_udf("text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, runs):
            data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            if own is not None and len(own):
                own = np.asarray(own, np.int64)
                np.add.at(change, own >> 8, 1)
                np.add.at(change, (own >> 8) + (own & 255) + MATCH - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = data[~gone].tobytes()
            spans = int((np.diff(gone.view(np.int8), prepend=0) == 1).sum())
            out.append((None if text is None else text if not spans else kept.decode("utf-8", "ignore"), len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["text", *new])

    return (whole.join(marks, ["id", "version"], "left").withColumn("cut", cut("text", "runs"))
            .select(*[F.col("cut.text").alias("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns], *[f"cut.{c}" for c in new]))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What of each document is left once all passages seen earlier in the corpus are removed."""
    return remove_repeats(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
