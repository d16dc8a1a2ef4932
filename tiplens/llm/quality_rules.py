"""Find low-quality documents: simple rules, then an isolation forest on their statistics.

Rules reject texts that are too short or that mostly repeat themselves.  The
forest looks at the same kind of statistics (symbols, capitals, word lengths,
repeated lines).  Random splits isolate unusual documents after few steps; how
few is too few is set on labelled rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplens.llm.frames import order_key, stored, table
from tiplens.llm.text_hashes import IS_SPACE, SpanHashes, byte_flags, mix, runs, text_chunks, word_runs

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: The forest: trees, and documents drawn for each.
TREES, TREE_ROWS = 200, 256
#: Words of usual text added to each document before its rates are taken.
USUAL_WORDS = 30
#: Steps of the score (0 to 1) between which the limit is chosen.
SCORE_STEPS = 2000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_distinct_words")
STATISTICS_SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _distinct(hashes: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """Number of different hashes in each text."""
    _, first = np.unique(hashes ^ mix(owners), return_index=True)
    return np.bincount(owners[first], minlength=texts)


def text_statistics(texts: pd.Series) -> pd.DataFrame:
    """The columns of ``COUNTS`` for whole texts; a null text has none of anything."""
    capital, mark = byte_flags(bytes(range(65, 91))), byte_flags(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    symbol, starts_char = byte_flags(SYMBOLS), (np.arange(256) & 0xC0) != 0x80
    parts = []
    for _, data, bounds in text_chunks(texts.tolist()):
        n, hashes, space = len(bounds) - 1, SpanHashes(data), IS_SPACE[data]
        begin, end = runs(~space)
        owner = np.searchsorted(bounds, begin, side="right") - 1
        words = hashes.of(begin, end)

        spans, first = word_runs(words, owner, REPEAT_WINDOW)
        _, group, times = np.unique(spans ^ mix(owner[first]), return_inverse=True, return_counts=True)
        twice = first[times[group] > 1]
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + REPEAT_WINDOW, -1)

        line_end = np.flatnonzero(data == 10)
        line_begin = np.concatenate([[0], line_end[:-1] + 1])
        worded = np.searchsorted(begin, line_end) > np.searchsorted(begin, line_begin)
        line_begin, line_end = line_begin[worded], line_end[worded]
        line_owner = np.searchsorted(bounds, line_begin, side="right") - 1
        lines = np.bincount(line_owner, minlength=n)
        parts.append(pd.DataFrame({
            "n_words": np.bincount(owner, minlength=n), "word_chars": _per_text(starts_char[data] & ~space, bounds),
            "n_symbols": _per_text(symbol[data], bounds), "n_dup_lines": lines - _distinct(hashes.of(line_begin, line_end), line_owner, n),
            "n_repeat_words": np.bincount(owner[np.cumsum(covered)[:-1] > 0], minlength=n), "n_lines": lines,
            "n_capitals": _per_text(capital[data], bounds), "n_marks": _per_text(mark[data], bounds),
            "n_distinct_words": _distinct(words, owner, n)}))
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=COUNTS)


def forest_features(rows: pd.DataFrame, usual: pd.Series) -> np.ndarray:
    """Rates of the statistics, the same for short and long texts; repetition is left to the rules.

    ``usual`` holds the corpus's counts per word.  So many usual words are
    added to each text that a short one does not stand out by chance.
    """
    rows = rows[list(COUNTS)].astype(float) + USUAL_WORDS * usual
    words, chars = np.maximum(rows["n_words"], 1), np.maximum(rows["word_chars"], 1)
    return np.column_stack([
        chars / words, rows["n_symbols"] / words, np.log1p(words / np.maximum(rows["n_lines"], 1)), rows["n_capitals"] / chars, rows["n_marks"] / chars,
        np.log1p(rows["n_distinct_words"]) / np.log1p(words)]).astype(np.float64)


class IsolationForest:
    """Trees of random splits; documents that they isolate early score high (0 to 1)."""

    def __init__(self, rows: np.ndarray, seed: int):
        random, self.trees = np.random.default_rng(seed), []
        size = min(TREE_ROWS, len(rows))
        self.usual = max(self.rest(np.array([size]))[0], 1e-9)
        for _ in range(TREES if len(rows) else 0):
            self.trees.append(self._grow(rows[random.choice(len(rows), size, replace=False)], random))

    @staticmethod
    def rest(sizes: np.ndarray) -> np.ndarray:
        """The mean depth of a random tree over so many rows."""
        sizes = sizes.astype(float)
        return np.where(sizes > 1, 2 * (np.log(np.maximum(sizes - 1, 1)) + 0.5772156649) - 2 * (sizes - 1) / np.maximum(sizes, 1), 0.0)

    def _grow(self, rows: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, ...]:
        """Arrays by node: feature (-1 for a leaf), threshold, left child (the right one follows), depth with the mean rest."""
        feature, threshold, child, depth, open_nodes = [-1], [0.0], [0], [0.0], [(0, rows, 0)]
        limit = math.ceil(math.log2(max(len(rows), 2)))
        while open_nodes:
            node, own, level = open_nodes.pop()
            low, high = own.min(axis=0), own.max(axis=0)
            usable = np.flatnonzero(high > low)
            if level >= limit or not len(usable):
                depth[node] = level + float(self.rest(np.array([len(own)]))[0])
                continue
            feature[node] = int(random.choice(usable))
            threshold[node] = float(random.uniform(low[feature[node]], high[feature[node]]))
            child[node] = len(feature)
            left = own[:, feature[node]] <= threshold[node]
            for side in (left, ~left):
                open_nodes.append((len(feature), own[side], level + 1))
                for values, value in ((feature, -1), (threshold, 0.0), (child, 0), (depth, 0.0)):
                    values.append(value)
        return np.array(feature), np.array(threshold), np.array(child), np.array(depth)

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for feature, threshold, child, depth in self.trees:
            node = np.zeros(len(rows), np.int64)
            while (inner := np.flatnonzero(feature[node] >= 0)).size:
                at = node[inner]
                node[inner] = child[at] + (rows[inner, feature[at]] > threshold[at])
            total += depth[node]
        return 2.0 ** (-total / max(len(self.trees), 1) / self.usual)


def rate_documents(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000, seed: int = 0) -> DataFrame:
    """Statistics and verdict for every document.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 bad).  The forest grows on at most about ``fit_rows``
    documents that pass the rules, drawn by a hash of their id.  The score above
    which a document is dropped is the one that judges the fewest labelled rows
    wrongly; without rows labelled bad, only the rules decide.

    Returns ``doc_id``, the counts, ``base_failed``, ``anomaly`` (null if it
    failed the rules) and ``kept``.  A null or empty text fails the rules.
    Repeated rows are rated one by one.  An empty table gives no rows.
    """
    def statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = text_statistics(batch["text"])
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield found

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counted = stored(docs.select("doc_id", "text").mapInPandas(statistics, STATISTICS_SCHEMA).withColumn("base_failed", failed), "text-statistics")
    passing = counted.where("not base_failed")
    totals = passing.agg(F.count("*").alias("rows"), *[F.sum(c).alias(c) for c in COUNTS]).toPandas().fillna(0).iloc[0]
    usual, share = totals[list(COUNTS)].astype(float) / max(totals["n_words"], 1), fit_rows / max(totals["rows"], 1)
    drawn = passing.where(order_key(F.lit(seed), "doc_id").cast("double") <= share * 2.0**63).limit(2 * fit_rows)
    forest = IsolationForest(forest_features(drawn.orderBy("doc_id", *COUNTS).toPandas(), usual), seed)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            anomaly = np.where(batch["base_failed"], np.nan, forest.score(forest_features(batch, usual)))
            yield batch.assign(anomaly=pd.array(anomaly, dtype="Float64"))

    rated = stored(counted.mapInPandas(scored, STATISTICS_SCHEMA + ", base_failed boolean, anomaly double"), "anomalies")
    steps = (rated.where("anomaly is not null").join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
             .groupBy(F.ceil(F.col("anomaly") * SCORE_STEPS).alias("step"))
             .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).toPandas().sort_values("step"))
    # Rows judged wrongly if all up to a step are kept: the bad ones up to it and the good ones beyond it.
    wrong = steps["bad"].cumsum() + steps["good"].sum() - steps["good"].cumsum()
    limit = float(steps["step"].iloc[int(wrong.argmin())]) / SCORE_STEPS if steps["bad"].sum() else 1.0
    return rated.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics, rule result and verdict for the whole corpus."""
    rated = rate_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
