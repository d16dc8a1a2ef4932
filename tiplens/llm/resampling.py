"""Choose documents that read like a target set, by importance resampling.

Two models count hashed words and word pairs: one over the target texts, one
over the whole corpus.  A document's weight is how much likelier the target
model makes its words.  Adding Gumbel noise to the log weights and taking the
largest draws documents in proportion to their weights, without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplens.llm.frames import order_key, prefix_cuts, stored, table
from tiplens.llm.text_hashes import IS_SPACE, SpanHashes, runs, text_chunks, word_runs

#: Cells that words and word pairs are hashed to.
CELLS = 1 << 14
#: Counts added to every cell of the target model, spread as in the corpus.
SMOOTHING = 1.0


def text_cells(texts: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """For some texts at a time: (first text, cell of each word and pair, its text counted from the first, texts)."""
    for first, data, bounds in text_chunks(texts.tolist()):
        begin, end = runs(~IS_SPACE[data])
        owner = np.searchsorted(bounds, begin, side="right") - 1
        words = SpanHashes(data).of(begin, end)
        pairs, at = word_runs(words, owner, 2)
        yield first, np.concatenate([words, pairs]) % np.uint64(CELLS), np.concatenate([owner, owner[at]]), len(bounds) - 1


def cell_counts(docs: DataFrame, target: str) -> tuple[np.ndarray, np.ndarray]:
    """How often each cell occurs in the target texts and in all texts; a bounded table whatever the corpus."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, every = np.zeros(CELLS, np.int64), np.zeros(CELLS, np.int64)
        for batch in batches:
            chosen = batch[target].to_numpy(bool)
            for first, cells, owner, _ in text_cells(batch["text"]):
                cells = cells.astype(np.int64)
                every += np.bincount(cells, minlength=CELLS)
                wanted += np.bincount(cells[chosen[first + owner]], minlength=CELLS)
        yield pd.DataFrame({"cell": np.arange(CELLS), "wanted": wanted, "every": every})

    rows = (docs.select("text", target).mapInPandas(count, "cell int, wanted long, every long")
            .groupBy("cell").agg(F.sum("wanted").alias("wanted"), F.sum("every").alias("every")).toPandas().set_index("cell").reindex(range(CELLS), fill_value=0))
    return rows["wanted"].to_numpy(), rows["every"].to_numpy()


def resample_documents(docs: DataFrame, target_ids: DataFrame, keep: float, sharpness: float = 100.0, seed: int = 0,
                       most_targets: int = 200_000) -> DataFrame:
    """Draw a share ``keep`` of all documents, those like the target texts first.

    ``docs`` needs ``doc_id`` and ``text``; ``target_ids`` lists the ``doc_id``
    of target texts, of which at most ``most_targets`` are learnt from, drawn by a
    hash of their id.  The counts for the corpus cover every text.  A document's log weight is its mean log ratio per word and
    pair times ``sharpness``, so a long text weighs no more than a short one.
    Returns ``doc_id``, ``log_weight`` and ``noisy_weight`` of the drawn ones.

    Null and empty texts have a log weight of 0, as texts that tell nothing.
    Repeated rows share their noise and are drawn together.  Without target
    texts all weights are equal.  An empty table gives no rows.
    """
    marks = target_ids.select(F.col("doc_id").alias("_target")).distinct().orderBy(order_key(F.lit(seed), "_target")).limit(most_targets)
    marked = docs.select("doc_id", "text").join(F.broadcast(marks), F.col("doc_id") == F.col("_target"), "left").select("doc_id", "text", F.isnotnull("_target").alias("wanted"))
    wanted, every = cell_counts(marked, "wanted")
    usual = (every + 1e-9) / max(every.sum(), 1)
    ratio = np.log((wanted + SMOOTHING * CELLS * usual) / (wanted.sum() + SMOOTHING * CELLS) / usual).astype(np.float32)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights = [np.bincount(owner, ratio[cells.astype(np.int64)], texts) / np.maximum(np.bincount(owner, minlength=texts), 1)
                       for _, cells, owner, texts in text_cells(batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "log_weight": sharpness * np.concatenate(weights or [np.zeros(0)])})

    uniform = (order_key(F.lit(seed), "doc_id").cast("double") + 0.5) / 2.0**63
    noisy = F.col("log_weight") - F.log(-F.log(F.least(uniform, F.lit(1 - 1e-16))))
    # Any falling function of the weight orders the rows; this one spreads them over the key's range.
    key = F.floor((0.5 - F.atan(F.col("noisy_weight") / 8) / np.pi) * 2.0**62)
    weighed = stored(docs.select("doc_id", "text").mapInPandas(weigh, "doc_id long, log_weight double")
                     .withColumn("noisy_weight", noisy).withColumn("key", key).withColumn("all", F.lit(0)).withColumn("one", F.lit(1)), "log-weights")
    wanted_rows = weighed.groupBy("all").agg(F.round(F.count("*") * F.lit(keep)).cast("long").alias("rows"))
    cuts = prefix_cuts(weighed, wanted_rows, "all", "key", "one", "rows").select("all", "cut")
    return weighed.join(F.broadcast(cuts), "all").where("key <= cut").select("doc_id", "log_weight", "noisy_weight")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 85 % of the corpus drawn by likeness to texts labelled good."""
    good = table(spark, folder, "labels").where("quality = 1")
    return resample_documents(table(spark, folder, "documents"), good, keep=0.85)
