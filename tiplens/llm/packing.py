"""Pack documents into fixed windows of tokens with little padding.

Documents are cut at every full window; what is left of each is a shorter
piece.  The pieces' lengths, in steps of a few tokens, make a small histogram.
All ways to fill a window with up to three lengths are listed, and non-negative
least squares finds how often to use each so that the histogram is met.  The
counts are rounded, and pieces that remain are packed greedily.  Only the
histogram and the plan pass through Spark's driver; neither grows with the
number of documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiplens.llm.frames import numbered, order_key, stored, table
from tiplens.llm.tokens import shared_encoder

#: A window is planned in so many steps of length.
STEPS = 128


def window_fillings(steps: int) -> np.ndarray:
    """How often each length 1 to ``steps`` occurs in every filling by at most three lengths; a column each."""
    shapes = [(steps,)] + [(a, steps - a) for a in range(1, steps // 2 + 1)]
    shapes += [(a, b, steps - a - b) for a in range(1, steps // 3 + 1) for b in range(a, (steps - a) // 2 + 1)]
    matrix = np.zeros((steps, len(shapes)))
    for column, shape in enumerate(shapes):
        for length in shape:
            matrix[length - 1, column] += 1
    return matrix


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``matrix @ x`` closest to ``target``, by the active-set method."""
    x, active = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(3 * matrix.shape[1]):
        gain = np.where(active, -np.inf, matrix.T @ (target - matrix @ x))
        if gain.max() <= tolerance:
            break
        active[int(gain.argmax())] = True
        while True:
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
            falling = active & (best <= tolerance)
            if not falling.any():
                break
            step = np.min(x[falling] / np.maximum(x[falling] - best[falling], 1e-300))
            x = x + step * (best - x)
            active &= x > tolerance
            x[~active] = 0
        x = best
    return x


def plan_windows(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """(windows, pieces of each length in one window) so that every counted piece has a place."""
    steps, left, plan = len(counts), counts.astype(np.int64).copy(), []

    def use(shape: dict[int, int], times: int) -> None:
        times = min([times, *(int(left[length - 1]) // n for length, n in shape.items())])
        if times > 0:
            plan.append((times, shape))
            for length, n in shape.items():
                left[length - 1] -= times * n

    fillings = window_fillings(steps)
    repeats = np.rint(nonnegative_least_squares(fillings, counts.astype(float))).astype(np.int64)
    for column in np.argsort(-repeats, kind="stable"):
        if repeats[column]:
            use({int(i) + 1: int(fillings[i, column]) for i in np.nonzero(fillings[:, column])[0]}, int(repeats[column]))
    while left.any():
        shape, room = {}, steps
        for length in range(steps, 0, -1):
            if n := min(int(left[length - 1]), room // length):
                shape[length], room = n, room - n * length
        use(shape, int(left.max()))
    return plan


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut at full windows: ``doc_id``, ``start``, ``length``,
    ``ids_crc32`` and ``doc_tokens`` per piece."""
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = shared_encoder(tokenizer), np.uint32(end_id).tobytes()
        for batch in batches:
            found = []
            for row, ids in enumerate(encoder.encode(batch["text"])):
                ids += end
                found += [(row, at // 4, len(ids[at:at + 4 * window]) // 4, zlib.crc32(ids[at:at + 4 * window]), len(ids) // 4)
                          for at in range(0, len(ids), 4 * window)]
            out = pd.DataFrame(found, columns=["row", "start", "length", "ids_crc32", "doc_tokens"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").take(out.pop("row")).array)
            yield out

    return docs.select("doc_id", "text").mapInPandas(pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096) -> DataFrame:
    """Give every piece of every document a place in a window of ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Returns
    a row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in
    that sequence, without gaps from 0.  The rest of a sequence is padding.

    A null or empty text is its end id alone.  Repeated rows are packed one by
    one.  An empty table gives no rows.
    """
    step = -(-window // STEPS)
    pieces = stored(cut_documents(docs, tokenizer, end_id, window)
                    .withColumn("steps", F.ceil(F.col("length") / step).cast("int")), "pieces")
    counts = np.zeros(-(-window // step), np.int64)
    for row in pieces.groupBy("steps").count().collect():  # a row per length step
        counts[row["steps"] - 1] = row["count"]

    # For each length: the ranks at which each part of the plan begins, pieces per window, the first window and the place there.
    uses: dict[int, list[tuple[int, int, int, int]]] = {}
    taken, window_id = np.zeros(len(counts) + 1, np.int64), 0
    for times, shape in plan_windows(counts):
        for length, n in shape.items():
            uses.setdefault(length, []).append((int(taken[length]), n, window_id, length))
            taken[length] += n * times
        window_id += times
    places = {length: np.array(rows, np.int64) for length, rows in uses.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch.assign(sequence_id=np.int64(0), slot=np.int64(0))
            for length, own in batch.groupby("steps"):
                plan, rank = places[length], own["rank"].to_numpy()
                first, n, begin, _ = plan[np.searchsorted(plan[:, 0], rank, side="right") - 1].T
                out.loc[own.index, "sequence_id"] = begin + (rank - first) // n
                out.loc[own.index, "slot"] = length * (window + 1) + (rank - first) % n
            yield out.drop(columns=["steps", "key", "rank"])

    ranked = numbered(pieces.withColumn("key", order_key("doc_id", "start", "ids_crc32")), "steps", ["key", "doc_id", "start"], "rank")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, slot long"
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return (ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "steps", "key", "rank").mapInPandas(place, schema)
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("slot"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus packed into sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
