"""Exact copies, Merkle manifests and source comparisons against plain Python.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiplens.llm import divergence, exact_copies, merkle

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_rows() -> list[tuple]:
    draw = np.random.default_rng(8)
    words = ["Sun", "tree", "ROAD", "été", "Élan", "house", "cloud", "river", "x1y", "漢字", "of"]
    texts = [" ".join(draw.choice(words, int(n), p=np.arange(1, 12) / 66)) for n in draw.integers(0, 30, 260)]
    texts += [None, "", " \n ", "one  two", "one\ttwo", " one two", "one two"] + ["hot text\n"] * 60 + ["1 2 3", "long " * 300_000]
    # One source holds a third of the rows, some have one row, and some have no letters at all.
    sources = ["big" if i % 3 == 0 else None if i % 31 == 0 else f"s{i % 7}" if i % 5 else f"only{i}" for i in range(len(texts))]
    rows = [(i * 3 - 5, t, (None, "en", "de")[i % 3 if i % 4 else 1], s, None if i % 9 == 0 else len(t or "")) for i, (t, s) in enumerate(zip(texts, sources))]
    return rows + [(5000, "7 8 9", "fr", "digits", 5), (5001, "- -", "fr", "dashes", 3), (5002, "Mot", "fr", "été", 3)]


@pytest.fixture(scope="module")
def docs(spark):
    clashing = {name: F.lit("clash") for name in ("part", "digest", "Root", "steps", "term", "tree")}
    return spark.createDataFrame(made_rows(), DOCS).withColumns(clashing).repartition(5)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_copies(rows) -> dict[int, tuple]:
    texts = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows}
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    return {d: (min(groups[t]), len(groups[t]), d == min(groups[t]), sha(t)) for d, t in texts.items()}


@pytest.mark.parametrize("fan_in", [2, 8])
def test_exact_copies_match_plain_grouping(docs, fan_in):
    got = {r.doc_id: tuple(r)[1:] for r in exact_copies.group_exact_copies(docs, fan_in).collect()}
    assert got == plain_copies(made_rows())


def test_texts_with_one_digest_but_two_checksums_stay_apart():
    import pandas as pd

    runs = pd.DataFrame({"lane": 0, "digest": [b"a", b"a", b"a", b"b"], "checksum": [1, 1, 2, 2], "keep_id": [5, 2**62 + 1, 7, 8], "group_size": [2, 3, 1, 1]})
    merged = pd.concat(exact_copies.merge_runs(iter([runs.head(1), runs.iloc[1:3], runs.tail(1)])))
    assert merged[["keep_id", "group_size"]].to_numpy().tolist() == [[5, 5], [7, 1], [8, 1]]


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root of some digests, and for each leaf the slot and run of digests of every level."""
    steps, level, above = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for leaf, at in enumerate(above):
            steps[leaf].append((at % 16, level[at // 16 * 16:at // 16 * 16 + 16]))
        above = [at // 16 for at in above]
        level = [sha("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
    return level[0], steps


def plain_manifest(rows) -> dict[int, tuple]:
    def leaf(doc_id, text, lang, source, n_chars):
        values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
        return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    trees = defaultdict(list)
    for row in sorted(rows):
        trees[row[3]].append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: plain_tree([leaf(*r) for r in trees[s]]) for s in names}
    root, upper = plain_tree([built[s][0] for s in names])
    return {row[0]: (leaf(*row), built[s][0], root, own + upper[at])
            for at, s in enumerate(names) for row, own in zip(trees[s], built[s][1])}


def test_manifest_matches_plain_trees(docs):
    with_leaves = docs.select("*", merkle.row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"))
    proofs = merkle.merkle_proofs(with_leaves, "source", ["doc_id"], "leaf").withColumns(
        {"folded": merkle.fold_steps(F.col("leaf"), F.col("steps")), "changed": merkle.fold_steps(F.lit(sha("x")), F.col("steps")),
         "siblings": merkle.sibling_digests(F.col("steps"))}).collect()
    want = plain_manifest(made_rows())
    assert len(proofs) == len(want) > 300
    for row in proofs:
        leaf, subroot, root, steps = want[row.doc_id]
        assert (row.leaf, row.subroot, row.root, [(s.slot, s.digests) for s in row.steps]) == (leaf, subroot, root, steps)
        assert row.siblings == [d for slot, run in steps for at, d in enumerate(run) if at != slot]
        assert row.folded == root != row.changed


def test_document_manifest_notices_lower_cased_texts(spark, sf_small):
    rows = merkle.document_manifest(spark, sf_small).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()}
    import zlib

    for row in rows:
        changed = zlib.crc32(str(row.doc_id).encode()) % 5 == 0 and re.search("[A-Z]", texts[row.doc_id] or "")
        assert row.verified == (not changed)
    assert len(rows) == len(texts) and 0 < sum(not r.verified for r in rows) < len(rows) / 2


def plain_audit(rows, top_terms: int) -> set[tuple]:
    uses, texts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang or "", source or ""].update(found)
        texts[lang or ""].update(set(found))
    result = set()
    for lang, seen in texts.items():
        kept = [t for t, n in seen.items() if n >= 3]
        groups = {s: u for (l, s), u in uses.items() if l == lang}

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        own, whole = {s: shares(u) for s, u in groups.items()}, shares(sum(groups.values(), Counter()))
        for s, p in own.items():
            parts = {"pair": [(sum((p[t] - q[t])**2 // q[t] for t in kept), o) for o, q in own.items() if o != s],
                     "term": [((p[t] - whole[t])**2 // whole[t], t) for t in kept if groups[s][t] > 0 and p[t] > whole[t]]}
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                result |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(items[:top_terms if part == "term" else None], 1)}
    return result


@pytest.mark.parametrize("source_block, term_block", [(32, 8192), (3, 2)])
def test_divergence_matches_plain_sums(docs, monkeypatch, source_block, term_block):
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", source_block)
    monkeypatch.setattr(divergence, "TERM_BLOCK", term_block)
    rows = [tuple(r) for r in divergence.audit_sources(docs, top_terms=4).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_audit(made_rows(), 4)


def test_shares_stay_exact_for_huge_counts(spark):
    uses, total, terms = 3 * 10**12 + 1, 7 * 10**13 + 3, 12345
    got = spark.range(1).select(divergence.share(F.lit(uses), F.lit(total), F.lit(terms))).first()[0]
    assert got == 1 + 10**9 * (uses + 1) // (total + terms)


def test_empty_tables_missing_ids_and_repeated_rows(spark, docs):
    leaf = merkle.row_digest("doc_id", "text").alias("leaf")
    empty, nameless = docs.limit(0), docs.where("doc_id < 40").withColumn("doc_id", F.lit(None).cast("long"))
    for rows in (empty, nameless, nameless.unionByName(nameless)):
        count = rows.count()
        copies = exact_copies.group_exact_copies(rows).collect()
        assert len(copies) == count and all(r.kept and r.keep_id is None for r in copies)
        proofs = merkle.merkle_proofs(rows.select("doc_id", "source", leaf), "source", ["doc_id"], "leaf")
        assert proofs.where(merkle.fold_steps(F.col("leaf"), F.col("steps")) == F.col("root")).count() == count
    assert divergence.audit_sources(empty).count() == 0
    twice = exact_copies.group_exact_copies(docs.unionByName(docs)).collect()
    want = plain_copies(made_rows())
    assert len(twice) == 2 * len(want) and all((r.keep_id, r.group_size, r.kept) == (want[r.doc_id][0], 2 * want[r.doc_id][1], want[r.doc_id][2]) for r in twice)
