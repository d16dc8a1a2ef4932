"""Find exact copies by merging sorted runs of text digests.

Every part of the table first makes a run: its distinct digests in order, each
with its smallest id.  The runs are then merged in rounds, as in a binomial
tree that all parts climb at once: in each round a lane swaps pieces of its run
with the few lanes that differ from it in one digit, and merges what it gets.
After the last round each lane holds one range of digests, complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplens.llm.frames import shuffle_partitions, stored, table

#: Two texts are the same if digest and checksum, two unrelated hashes, agree.
SAME = ["digest", "checksum"]
RUN = "lane int, digest binary, checksum long, keep_id long, group_size long"
#: Stands for a missing id, which comes after all others.
NO_ID = 2**63 - 1


def even_spaces(text: Column) -> Column:
    """The text with each run of white space replaced by one blank."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def merge_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Make one row of all rows of a text, which follow each other; only the last text is held back."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        merged = rows.groupby(SAME, sort=False, as_index=False).agg({"lane": "first", "keep_id": "min", "group_size": "sum"})
        merged = merged[["lane", *SAME, "keep_id", "group_size"]]
        held = merged.tail(1)
        yield merged.head(-1)
    if held is not None:
        yield held


def merge_in_rounds(runs: DataFrame, lanes: int, fan_in: int) -> DataFrame:
    """One row per text with its smallest id and number of rows, from ``runs`` with a row per ``part`` and text.

    ``lanes`` is a power of ``fan_in``; each round settles one digit of the lane
    by the text's checksum.
    """
    runs = runs.withColumn("lane", (F.col("part") % lanes).cast("int"))
    unit = 1
    while unit < lanes:
        wanted = F.expr(f"pmod(checksum, {lanes}) div {unit} % {fan_in} - lane div {unit} % {fan_in}")
        runs = (runs.withColumn("lane", (F.col("lane") + wanted * unit).cast("int")).select("lane", *SAME, "keep_id", "group_size")
                .repartitionById(lanes, "lane").sortWithinPartitions(*SAME).mapInPandas(merge_runs, RUN))
        unit *= fan_in
    return runs.drop("lane")


def group_exact_copies(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row of ``docs`` (``doc_id``, ``text``).

    Texts that differ only in their runs of white space are copies.  The row
    with the smallest id stays; ``group_size`` counts all rows with the text.

    A null text counts as empty.  A null id comes after all others, so it stays
    only if no copy has an id.  Rows that share the smallest id are all marked
    as kept.  An empty table gives no rows.
    """
    text = even_spaces(F.coalesce("text", F.lit("")))
    rows = stored(docs.select("doc_id", text.alias("text")).select(
        F.spark_partition_id().alias("part"), "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("text").alias("checksum")), "digests")
    runs = stored(rows.groupBy("part", *SAME).agg(F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("keep_id"), F.count("*").alias("group_size")), "digest-runs")
    lanes = fan_in
    while lanes < shuffle_partitions(docs.sparkSession):
        lanes *= fan_in
    merged = merge_in_rounds(runs, lanes, fan_in)
    # The answers go back to each part first, so that the rows of a very common text never meet in one task.
    answers = runs.select("part", *SAME).join(merged, SAME)
    keep = F.nullif("keep_id", F.lit(NO_ID))
    return rows.join(answers, ["part", *SAME]).select(
        "doc_id", keep.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def documents_with_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return group_exact_copies(table(spark, folder, "documents"))
