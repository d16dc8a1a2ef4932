"""How far the word use of sources drifts apart, per language.

Every source is compared with every other of its language over all common
terms.  The work is a cube: a task owns one block of sources, a second block of
sources and one block of terms, gets the slices of the term table that cover
them, and sums up its part of the divergences.  The parts are then added up
along the terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiplens.llm.frames import stored, table

#: Sources and terms in a block; a task's table has at most about twice these many rows by these many columns.
SOURCE_BLOCK, TERM_BLOCK = 32, 8192
#: Shares are whole numbers of this many parts.
PARTS = 1_000_000_000
#: Counts held in a task before they are passed on, and bytes of text split at a time.
HELD_COUNTS, SLICE = 500_000, 1 << 20
#: Terms are runs of letters: A to Z in lower case, and all characters beyond ASCII.
LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def slices(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, a slice at a time."""
    data, start = text.encode("utf-8", "replace").translate(LETTERS), 0
    while start < len(data):
        end = data.find(b" ", start + SLICE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its ``uses`` and the ``texts`` with it; each group also has a row without a term."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses, texts = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pd.DataFrame]:
            for (lang, source), found in uses.items():
                terms = [t.decode("utf-8", "replace") for t in found]
                yield pd.DataFrame({"lang": lang, "source": source, "term": [None, *terms], "uses": [0, *found.values()],
                                    "texts": [0, *map(texts[lang, source].__getitem__, found)]})
            uses.clear()
            texts.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                seen, group = set(), uses[lang, source]
                for terms in slices(text):
                    group.update(terms)
                    seen.update(terms)
                texts[lang, source].update(seen)
            if sum(map(len, uses.values())) > HELD_COUNTS:
                yield from counted()
        yield from counted()

    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return (named.mapInPandas(count, "lang string, source string, term string, uses long, texts long")
            .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("texts").alias("texts")))


def share(uses: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in whole parts, one at least, exact for any count."""
    return F.lit(1) + F.coalesce(F.call_function("div", (uses + 1).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)"),
                                                 F.nullif(total + terms, F.lit(0)).cast("decimal(20,0)")), F.lit(0))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Part of the divergence of every two sources of one cell of the cube.

    A source's row without a term has the share of terms that it never uses.
    """
    whole, own = rows[rows["term"].isna()], rows[rows["term"].notna()]
    names, blocks, base = pd.Index(whole["source"]), whole["block"].to_numpy(), whole["share"].to_numpy(np.int64)
    place, terms = pd.factorize(own["term"])
    shares = np.repeat(base[:, None], len(terms), axis=1)
    shares[names.get_indexer(own["source"]), place] = own["share"]
    found = []
    crossing = rows["low"].iat[0] != rows["high"].iat[0]
    for at, name in enumerate(names):
        others = np.flatnonzero(blocks != blocks[at] if crossing else np.arange(len(names)) != at)
        gap = shares[at] - shares[others]
        value = (gap * gap // shares[others]).sum(axis=1)
        unseen = (base[at] - base[others]) ** 2 // base[others]
        found.append(pd.DataFrame({"lang": rows["lang"].iat[0], "source": name, "item": names[others], "value": value, "terms": len(terms),
                                   "unseen_value": unseen, "vocabulary": rows["vocabulary"].iat[0]}))
    return pd.concat(found)


def compare_sources(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``, the divergence over all common terms."""
    hashed = [F.expr("pmod(xxhash64(source), source_blocks)").alias("block"), "source_blocks"]
    sized = groups.withColumns({"source_blocks": F.ceil(F.col("sources") / SOURCE_BLOCK),
                                "term_blocks": F.greatest(F.ceil(F.col("vocabulary") / TERM_BLOCK), F.lit(1))})
    whole = sized.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("base").alias("share"), "vocabulary", *hashed,
                         F.explode(F.expr("sequence(0, term_blocks - 1)")).alias("slice"))
    own = (shares.select("lang", "source", "term", "share").join(sized, ["lang", "source"])
           .select("lang", "source", "term", "share", "vocabulary", *hashed, F.expr("pmod(xxhash64(term), term_blocks)").alias("slice")))
    cells = (whole.unionByName(own).withColumn("other", F.explode(F.expr("sequence(0, source_blocks - 1)")))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "source_blocks"))
    parts = cells.groupBy("lang", "low", "high", "slice").applyInPandas(
        compare_block, "lang string, source string, item string, value long, terms long, unseen_value long, vocabulary long")
    rest = (F.first("vocabulary") - F.sum("terms")) * F.first("unseen_value")
    return parts.groupBy("lang", "source", "item").agg((F.sum("value") + rest).alias("value"))


def audit_sources(docs: DataFrame, least_texts: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language (``docs``: ``lang``, ``source``, ``text``) by their use of common terms.

    A term is common in a language if ``least_texts`` of its texts or more hold
    it.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``: part ``pair`` has the divergence from every other source, part
    ``term`` the terms that the source uses more than its language does.  Values
    are exact whole numbers, the same however the table is split.

    Nulls count as empty strings.  Sources without common terms are compared
    too.  Repeated rows count each time.  An empty table gives no rows.
    """
    counts = stored(count_terms(docs), "term-counts")
    common = (counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"), F.sum("texts").alias("texts"))
              .where(F.col("texts") >= least_texts).drop("texts"))
    uses = stored(counts.drop("texts").join(common, ["lang", "term"]), "common-terms")
    langs = (common.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("lang_uses").alias("lang_total")))
    totals = uses.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    named = counts.where("term IS NULL").select("lang", "source")
    groups = (named.join(named.groupBy("lang").agg(F.count("*").alias("sources")), "lang").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
              .na.fill(0, ["vocabulary", "lang_total", "total"]))
    groups = stored(groups.withColumn("base", share(F.lit(0), F.col("total"), F.col("vocabulary"))), "source-totals")
    shares = stored(uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("uses"), F.col("total"), F.col("vocabulary")).alias("share"),
        share(F.col("lang_uses"), F.col("lang_total"), F.col("vocabulary")).alias("lang_share")), "term-shares")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = compare_sources(shares, groups).withColumn("rank", F.row_number().over(order))
    terms = (shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), distance(F.col("share"), F.col("lang_share")).alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(terms.withColumn("part", F.lit("term")).select(*columns))


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence between the sources of each language of the corpus."""
    return audit_sources(table(spark, folder, "documents"))
