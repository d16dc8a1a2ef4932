"""Score texts for toxicity with a classifier learnt from positive and unlabelled examples.

Only confirmed toxic texts are used as examples of a class; every other text is
unlabelled and may be toxic too.  The classifier minimises a risk that takes
the share of toxic texts out of the unlabelled ones (the class prior), and never
lets that difference fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplens.llm.frames import order_key, table
from tiplens.llm.text_hashes import LOWER, SpanHashes, runs, text_chunks

#: Words and their beginnings of these many bytes are hashed to this many cells.
BEGINNINGS, CELLS = (3, 4, 5, 6, 8), 1 << 22
#: Cells that the classifier looks at: those that tell toxic from unlabelled texts best.
CHOSEN_CELLS = 2048
#: Standard errors by which a cell's share of toxic texts must exceed that of all texts.
LEAST_TELLING = 2.0
STEPS, RATE, DECAY = 400, 0.05, 1e-3
IS_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def text_cells(texts: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """For some texts at a time: (first text, cells, their text counted from the first, texts)."""
    for first, data, bounds in text_chunks(texts.tolist()):
        data = LOWER[data]
        begin, end = runs(IS_LETTER[data])
        owner, spans = np.searchsorted(bounds, begin, side="right") - 1, SpanHashes(data)
        cells, owners = [spans.of(begin, end) ^ np.uint64(1)], [owner]
        for size in BEGINNINGS:
            longer = end - begin > size
            cells.append(spans.of(begin[longer], begin[longer] + size))
            owners.append(owner[longer])
        yield first, (np.concatenate(cells) % np.uint64(CELLS)).astype(np.int64), np.concatenate(owners), len(bounds) - 1


class ToxicityModel:
    """Weights of the chosen cells and a bias; a cell counts once per text."""

    def __init__(self, cells: np.ndarray, weights: np.ndarray, bias: float):
        order = np.argsort(cells)
        self.cells, self.weights, self.bias = cells[order], weights[order], bias

    def score(self, texts: pd.Series) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        for first, cells, owner, _ in text_cells(texts):
            at = np.minimum(np.searchsorted(self.cells, cells), max(len(self.cells) - 1, 0))
            hit = self.cells[at] == cells if len(self.cells) else np.zeros(len(cells), bool)
            pairs = np.unique(np.column_stack([owner[hit], at[hit]]), axis=0)
            np.add.at(total, first + pairs[:, 0], self.weights[pairs[:, 1]])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_model(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
    """Learn from the cells of each text by gradient steps on the non-negative risk."""
    if not toxic or not unlabelled:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))

    def shares(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        cells, counts = np.unique(np.concatenate(texts), return_counts=True)
        return cells, counts / len(texts)

    cells, often = shares(toxic)
    known, usual = shares(unlabelled)
    at = np.minimum(np.searchsorted(known, cells), len(known) - 1)
    else_often = np.where(known[at] == cells, usual[at], 0)
    spread = np.sqrt((often * (1 - often) + 1 / len(toxic)) / len(toxic) + (else_often * (1 - else_often) + 1 / len(unlabelled)) / len(unlabelled))
    telling = (often - else_often) / spread
    best = np.argsort(-telling, kind="stable")[:CHOSEN_CELLS]
    chosen = np.sort(cells[best[telling[best] >= LEAST_TELLING]])

    def matrix(texts: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(texts), len(chosen) + 1), np.float32)
        out[:, -1] = 1
        for row, own in enumerate(texts):
            out[row, :-1] = np.isin(chosen, own, assume_unique=True)
        return out

    positive, mixed = matrix(toxic), matrix(unlabelled)
    weights, slope, scale = np.zeros(len(chosen) + 1, np.float32), 0.0, 0.0
    for step in range(1, STEPS + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (positive, mixed))
        negative_risk = -np.log1p(-np.minimum(u, 1 - 1e-7)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-7)).mean()
        gradient = (u @ mixed) / len(u) - prior * (p @ positive) / len(p)
        if negative_risk >= 0:
            gradient += prior * ((p - 1) @ positive) / len(p)
        else:  # the unlabelled texts are fitted too closely: step back
            gradient = -gradient
        gradient[:-1] += DECAY * weights[:-1]
        slope, scale = 0.9 * slope + 0.1 * gradient, 0.999 * scale + 0.001 * gradient**2
        weights -= RATE * (slope / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(chosen, weights[:-1].astype(float), float(weights[-1]))


def train_model(docs: DataFrame, labels: DataFrame, fit_rows: int = 4000, seed: int = 0) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 1 or 0).

    At most ``fit_rows`` toxic texts and twice as many of all texts, taken as
    unlabelled, are used; both are drawn by a hash of their id.  The class prior is the share of toxic rows
    among all labelled ones.
    """
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = marks.agg(F.count("*").alias("rows"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    prior = min(max((counts["toxic"] + 0.5) / (counts["rows"] + 1), 1e-4), 0.5)

    def drawn(rows: DataFrame, most: int, count: int) -> DataFrame:
        share = 1.2 * most / max(count, 1)
        return rows.where(order_key(F.lit(seed), "doc_id").cast("double") <= share * 2.0**63).orderBy(order_key(F.lit(seed), "doc_id")).limit(most)

    toxic = drawn(marks.where("toxic = 1").select("doc_id"), fit_rows, counts["toxic"]).withColumn("toxic", F.lit(True))
    unlabelled = drawn(docs.select("doc_id"), 2 * fit_rows, docs.count()).distinct().withColumn("toxic", F.lit(False))

    def cells_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for _, cells, owner, texts in text_cells(batch["text"]):
                keys = np.unique(owner * CELLS + cells)  # by text, then by cell
                own = np.split((keys % CELLS).astype("<i4"), np.searchsorted(keys, np.arange(1, texts) * CELLS))
                found += [x.tobytes() for x in own]
            yield pd.DataFrame({"toxic": batch["toxic"], "cells": found})

    picked = toxic.unionByName(unlabelled)  # at most three times fit_rows ids
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic").mapInPandas(cells_of, "toxic boolean, cells binary").toPandas()
    rows = rows.sort_values("cells", ignore_index=True)
    own = [np.frombuffer(x, "<i4") for x in rows["cells"]]
    return fit_model([x for x, t in zip(own, rows["toxic"]) if t], [x for x, t in zip(own, rows["toxic"]) if not t], prior)


def score_texts(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``name``: how likely each whole text is toxic, from 0 to 1.

    A null or empty text gets the score of a text without telling words.  A
    column already called ``name`` is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return docs.withColumn(name, score("text"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole corpus.  A fifth of the ids is held out: their labels are never learnt from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_model(docs.where(~held_out), table(spark, folder, "labels").where(~held_out))
    return score_texts(docs, model, "score").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
