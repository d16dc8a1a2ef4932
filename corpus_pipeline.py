"""Prepare a text corpus for language-model training, in five stages.

Toxic documents go, one document of each group of near copies stays, passages
seen earlier are cut out, sources are mixed to their target weights, and what is
left is packed into sequences of tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplens.llm.frames import stored, table
from tiplens.llm.mixing import TARGET_WEIGHTS, mix_documents, source_levels
from tiplens.llm.ngram_join import link_documents
from tiplens.llm.packing import pack_documents
from tiplens.llm.suffix_repeats import remove_repeats
from tiplens.llm.toxicity import score_texts, train_model


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier harmless than toxic."""
    model = train_model(docs, table(spark, folder, "labels"))
    return score_texts(docs, model, "_toxicity").where("_toxicity < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all others.

    Rows without an id are kept.  Of rows that share an id one stays.
    """
    copies = link_documents(docs).where("component_id <> doc_id").select("doc_id").distinct()
    nameless = F.when(F.isnull("doc_id"), F.monotonically_increasing_id())
    return (docs.join(copies, "doc_id", "left_anti").withColumn("_nameless", nameless)
            .dropDuplicates(["doc_id", "_nameless"]).select(docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur earlier; those of which nothing is left go."""
    left = remove_repeats(docs).where("n_removed = 0 or length(text) > 0")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights ask for them."""
    return mix_documents(docs, source_levels(), TARGET_WEIGHTS).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``, each written before the next begins."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
