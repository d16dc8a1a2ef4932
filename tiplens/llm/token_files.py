"""Token files: a corpus as token ids in patched frame-of-reference blocks.

A token file is a Parquet table with a row per page.  A page holds whole
documents in ascending ``doc_id`` order.  Its ids are cut into blocks of 256:
a block stores its smallest id, a bit width that fits most of the differences
to it, the differences packed at that width, and a list of the few that are
wider (exceptions).  The page also stores where each block's bits start, so one
block can be read without the others.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiplens.llm.frames import shuffle_partitions, table
from tiplens.llm.tokens import shared_encoder
from tiplens.sources.workspace import scratch_path

BLOCK = 256
#: A page ends with the document that brings it to so many ids.
PAGE_IDS = 1 << 17
#: The share of a block's differences that its width must fit.
FITTING = 0.95

PAGE_SCHEMA = ("segment int, first_id long, n_ids long, doc_ids array<long>, doc_lengths array<long>, minimums binary, widths binary, "
               "block_starts binary, packed binary, exception_counts binary, exception_places binary, exception_values binary")


def pack_ids(ids: np.ndarray) -> dict[str, bytes]:
    """Ids as patched frame-of-reference blocks; the last block is filled up with its own last id."""
    blocks = np.pad(ids, (0, -len(ids) % BLOCK), mode="edge" if len(ids) else "constant").reshape(-1, BLOCK)
    low = blocks.min(axis=1, initial=2**32 - 1)
    over = blocks - low[:, None]
    bits = np.frexp(over.astype(np.float64))[1].astype(np.uint8)
    widths = np.sort(bits, axis=1)[:, int(FITTING * (BLOCK - 1))]
    row, place = np.nonzero(bits > widths[:, None])
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(widths[widths > 0]):
        mine = np.nonzero(widths == width)[0]
        planes = (over[mine][:, :, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
        packed[starts[mine][:, None] + np.arange(int(width) * BLOCK // 8)] = np.packbits(
            planes.astype(np.uint8).reshape(len(mine), -1), axis=1)
    return {"minimums": low.astype("<u4").tobytes(), "widths": widths.tobytes(), "block_starts": starts.astype("<u4").tobytes(),
            "packed": packed.tobytes(), "exception_counts": np.bincount(row, minlength=len(blocks)).astype("<u2").tobytes(),
            "exception_places": place.astype(np.uint8).tobytes(), "exception_values": over[row, place].astype("<u4").tobytes()}


def unpack_ids(page: Mapping[str, bytes], first: int = 0, end: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``end``; the last block's filling is still there."""
    blocks = slice(first, end)
    low, widths = np.frombuffer(page["minimums"], "<u4")[blocks], np.frombuffer(page["widths"], np.uint8)[blocks]
    starts, packed = np.frombuffer(page["block_starts"], "<u4")[blocks].astype(np.int64), np.frombuffer(page["packed"], np.uint8)
    over = np.zeros((len(low), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        mine = np.nonzero(widths == width)[0]
        planes = np.unpackbits(packed[starts[mine][:, None] + np.arange(int(width) * BLOCK // 8)], axis=1).reshape(len(mine), BLOCK, -1)
        for bit in range(width):
            over[mine] |= planes[:, :, bit].astype(np.uint32) << np.uint32(bit)
    counts = np.frombuffer(page["exception_counts"], "<u2").astype(np.int64)
    skipped, mine = int(counts[:first].sum()), counts[blocks]
    listed = slice(skipped, skipped + int(mine.sum()))
    over[np.repeat(np.arange(len(low)), mine), np.frombuffer(page["exception_places"], np.uint8)[listed]] = np.frombuffer(page["exception_values"], "<u4")[listed]
    return (over + low[:, None]).ravel()


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append ``end_id``, and write the ids to ``path`` by ascending ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  A null
    or empty text is its end id alone.  Null ids come first, and rows with the
    same ``doc_id`` are ordered by their text.  An empty table gives an empty
    file.  ``tokenizer`` is a file that every worker can read.
    """
    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = shared_encoder(tokenizer), np.uint32(end_id).tobytes()
        segment, first, names, held = TaskContext.get().partitionId(), 0, [], []

        def page() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), "<u4")
            return pd.DataFrame([{"segment": segment, "first_id": first, "n_ids": len(ids), "doc_ids": names,
                                  "doc_lengths": [len(x) // 4 for x in held]} | pack_ids(ids)])

        size = 0
        for batch in batches:
            ids = batch["doc_id"].astype("Int64")
            for name, encoded in zip(ids, encoder.encode(batch["text"])):
                names.append(None if name is pd.NA else int(name))
                held.append(encoded + end)
                size += len(held[-1]) // 4
                if size >= PAGE_IDS:
                    yield page()
                    first, size, names, held = first + size, 0, [], []
        if held:
            yield page()

    (docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(pages, PAGE_SCHEMA).write.parquet(path))


def read_token_file(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """A row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` and, if asked for, ``ids``."""
    pages = spark.read.schema(PAGE_SCHEMA).parquet(path)
    segments = pages.groupBy("segment").agg(F.sum("n_ids").alias("n_ids"))  # a row per written partition
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("segment_start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page in batch.to_dict("records"):
                lengths = np.asarray(page["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack_ids(page)[:page["n_ids"]].astype("<u4")
                own = [ids[end - length:end] for end, length in zip(ends, lengths)]
                out = pd.DataFrame({"doc_id": pd.array(page["doc_ids"], dtype="Int64"), "start": page["segment_start"] + page["first_id"] + ends - lengths,
                                    "n_tokens": lengths, "ids_crc32": [zlib.crc32(x.tobytes()) for x in own]})
                yield out.assign(ids=own) if with_ids else out

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return pages.join(F.broadcast(starts), "segment").mapInPandas(documents, schema)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as a token file and read each document's place and checksum back from it."""
    path = scratch_path(spark, "token-file")
    write_token_file(table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)
    return read_token_file(spark, path, with_ids=False)
