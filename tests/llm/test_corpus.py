"""The corpus operators against brute force, round trips and held-out rows.

All texts here are made up for the tests, odd ones included: nulls, empty and
very long texts, repeated rows and columns whose names clash.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tiplens.llm import (lattice_links, mixing, ngram_join, packing, quality_rules, resampling, sharding, suffix_repeats,
                         token_files, toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_texts() -> list[str | None]:
    draw = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("ba", "lo", "mi", "ru", "té", "sun") for b in ("ka", "ne", "po", "st", "x")]

    def text(n: int) -> str:
        return " ".join(draw.choice(words, n))

    base, passage = text(120).split(), text(40)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 60, 10)]
    plain = [text(int(n)) for n in draw.integers(1, 90, 20)]
    shared = [f"{text(15)} {passage} {text(15)}" for _ in range(5)]
    return [None, "", " \n\t ", "one", "one two three", "ONE two three", "a" * 500, text(9000), " ".join(base), *near, *plain, *shared,
            plain[3], plain[3], "line\nline\nline\n" * 20, "### | $$$ <> " * 30,
            "a text that names <|endoftext|> and<|endoftext|>", "İstanbul 'll x1, don't é\x1c é"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", len(t or "")) for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, DOCS).withColumn("epoch", F.lit("clash")).withColumn("Slot", F.lit(1)).repartition(3)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def ids_of(path: str, text: str) -> list[int]:
    from tokenizers import Tokenizer

    tool = Tokenizer.from_file(path)
    return tool.encode(text, add_special_tokens=False).ids


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_file_round_trip(spark, docs, scratch_dir):
    path = tokenizer("byte_bpe_50k.json")
    token_files.write_token_file(docs, f"{scratch_dir}/tokens", path, end_id=0)
    start, texts = 0, texts_of(docs)
    for row in token_files.read_token_file(spark, f"{scratch_dir}/tokens").orderBy("doc_id").collect():
        ids = ids_of(path, texts[row.doc_id]) + [0]
        assert (row.start, row.n_tokens, row.ids_crc32, row.ids) == (start, len(ids), crc(ids), ids)
        start += len(ids)


def test_names_of_special_tokens_can_stay_text():
    from tokenizers import Tokenizer

    from tiplens.llm.tokens import TextEncoder

    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tool, text = Tokenizer.from_file(tokenizer(name)), "red <|endoftext|> blue"
        special = tool.token_to_id("<|endoftext|>")
        plain, safe = (np.frombuffer(next(TextEncoder(tokenizer(name), safe).encode([text])), "<u4").tolist() for safe in (False, True))
        assert plain == tool.encode(text, add_special_tokens=False).ids and special in plain and special not in safe


def test_words_in_use_stay_known_when_the_table_is_full(monkeypatch):
    from tiplens.llm import tokens

    monkeypatch.setattr(tokens, "WORD_CHARS", 300)
    monkeypatch.setattr(tokens, "TEXT_CHARS", 50)
    path, texts = tokenizer("byte_bpe_50k.json"), [f"the sun and word{i} no {i}{i} more" for i in range(200)]
    encoder = tokens.TextEncoder(path)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [ids_of(path, t) for t in texts]
    assert "sun" in encoder.known and "word3" not in encoder.known


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_once_whatever_marks_follow(monkeypatch, name):
    from tiplens.llm.tokens import TextEncoder

    encoder, seen = TextEncoder(tokenizer(name)), []
    texts = ["a " + " ".join(f"{word}{mark}" for word in ("reading", "writing", "Élan") for mark in ("", *".,;:!?)'*", "...", "?!")),
             "a\nb", "a \nb", "a\n b", "a\n\nb c", "\nb c", "a\r\nb\r\n c", "'s it's don't, 'tis. _a_ 5. x5, x's' y'", "a\n1 \n2", "日本。\n日本、 x", "\n"]
    whole = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda some: seen.extend(some) or ids(some))
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts[:1])] == whole[:1]
    assert "".join(seen).count("reading") == 1
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == whole


def test_small_graphs_are_kept_in_few_files(spark):
    from tiplens.llm.components import smallest_reachable

    settings = {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        roots = smallest_reachable(spark.range(1, 200).selectExpr("id AS a", "id - id % 7 AS b"))
        assert len(roots.inputFiles()) <= 16
        assert {tuple(row) for row in roots.collect()} == {(n, n - n % 7) for n in range(1, 200) if n % 7 and n > 7} | {(n, 0) for n in range(1, 7)}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_packed_ids_survive_any_values():
    draw = np.random.default_rng(1)
    for ids in ([], [7], draw.integers(0, 2**32, 1000), np.r_[draw.integers(0, 50, 600), 2**32 - 1]):
        ids = np.array(ids, np.uint32)
        assert (token_files.unpack_ids(token_files.pack_ids(ids))[:len(ids)] == ids).all()


def test_packing_places_every_id_once(docs):
    path, window = tokenizer("word_bpe_49k.json"), 64
    rows = packing.pack_documents(docs, path, end_id=2, window=window).collect()
    for doc_id, text in texts_of(docs).items():
        ids, at = ids_of(path, text) + [2], 0
        for row in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert row.start == at and row.ids_crc32 == crc(ids[at:at + row.length]) and row.doc_tokens == len(ids)
            at += row.length
        assert at == len(ids)
    used = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == used[row.sequence_id]
        used[row.sequence_id] += row.length
    assert max(used.values()) <= window


def linked(nodes, pairs) -> dict[int, int]:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_copies_match_brute_force(docs):
    lower, sets = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), {}
    for doc_id, text in texts_of(docs).items():
        words = WORD.findall(text.translate(lower))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = linked(sets, pairs)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_documents(docs).collect()}
    assert len(pairs) > 10 and got == {d: (len(sets[d]), root[d]) for d in sets}


def test_similar_sets_share_a_key_even_if_all_is_frequent():
    draw = np.random.default_rng(2)
    for size in (2, 3, 5, 8, 15, 16, 31, 60, 130, 500):
        one = np.unique(draw.integers(0, 2**64, size, np.uint64))
        for load in (0, 100):
            gone = size // 5
            other = np.sort(one[gone:])
            loads = np.where(np.arange(1 << ngram_join.CELL_BITS) % 3 > 0, load, 1)
            keys = [set(ngram_join.index_keys(x, loads, 50)[0].tolist()) for x in (one, other)]
            assert len(other) < 2 or keys[0] & keys[1]


def test_repeats_match_brute_force(docs):
    seen, want = set(), {}
    for doc_id, text in sorted(texts_of(docs).items()):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if (piece := data[at:at + 100]) in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(piece)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        want[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffix_repeats.remove_repeats(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 2000


def test_repeated_rows_lose_the_same_bytes(docs):
    once = {r.doc_id: r.kept_sha256 for r in suffix_repeats.remove_repeats(docs).collect()}
    twice = suffix_repeats.remove_repeats(docs.union(docs)).collect()
    assert len(twice) == 2 * len(once) and all(once[r.doc_id] == r.kept_sha256 for r in twice)


def test_vector_links_against_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = []
    for _ in range(40):
        centre = draw.normal(size=64)
        rows += [centre + draw.normal(size=64) * draw.uniform(0, 0.4) for _ in range(5)]
    unit = np.array(rows, np.float32).astype(float)
    made = [(i, [float(x) for x in r], 1) for i, r in enumerate(unit)]
    odd = [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, [None] * 64, 1), (904, made[0][1], None)]
    got = {r.vec_id: r for r in lattice_links.link_vectors(spark.createDataFrame(made + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & ~np.eye(len(unit), dtype=bool)
    found = sum(got[i].n_links for i in range(len(unit)))
    assert all(got[i].n_links <= near[i].sum() for i in range(len(unit))) and found >= 0.9 * near.sum() > 0
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 905))


def test_shards_differ_by_one_row_at_most(docs):
    rows = sharding.shard_rows(docs.select("doc_id", "Slot"), ["doc_id"], shards=5).collect()
    sizes = Counter(r.shard for r in rows)
    assert sorted(r.doc_id for r in rows) == sorted(texts_of(docs)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())


def test_text_statistics_match_plain_python(docs, spark):
    labels = spark.createDataFrame([(7, 1), (8, 0)], "doc_id long, quality int")
    texts = texts_of(docs)
    for row in quality_rules.rate_documents(docs, labels).collect():
        text = texts[row.doc_id]
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts, repeated = Counter(windows), set()
        for i, w in enumerate(windows):
            repeated |= set(range(i, i + 5)) if counts[w] > 1 else set()
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0]) and not (row.base_failed and row.kept)


def test_resampling_prefers_texts_like_the_target(spark):
    draw = np.random.default_rng(5)
    rows = [(i, " ".join(draw.choice(["red", "blue", "green"] if i % 2 else ["one", "two", "three"], 40))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.doc_id for r in resampling.resample_documents(docs, docs.where("doc_id % 2 = 1 and doc_id < 100"), keep=0.5).collect()]
    assert len(kept) == len(set(kept)) == 200 and sum(i % 2 for i in kept) > 180


def test_mix_fills_budgets_and_takes_shortages_from_siblings(spark):
    rows = [(i, "w " * 10, ("en", "de")[i % 2], "x") for i in range(1000)] + [(5000 + i, "w " * 10, "fr", "x") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    weights = {"lang": {"en": 0.5, "de": 0.25, "fr": 0.25}}
    got = Counter(r.lang for r in mixing.mix_documents(docs, {"lang": F.col("lang"), "source": F.col("source")}, weights, max_epochs=4).collect())
    assert got["fr"] == 40 and abs(got["en"] - 647) <= 2 and abs(got["de"] - 323) <= 2


def plain_budgets(tree: dict, weights: dict, levels: list[str], budget: float, epochs: int) -> dict[tuple, float]:
    """A budget handed down a tree of tokens: whoever runs out leaves the rest to the others, in proportion to their weights."""
    def held(node) -> int:
        return node if isinstance(node, int) else sum(map(held, node.values()))

    def weight(depth: int, name: str, node) -> float:
        return weights[levels[depth]].get(name, 1.0) if levels[depth] in weights else held(node)

    def room(depth: int, name: str, node) -> float:
        if levels[depth] in weights and weight(depth, name, node) == 0:
            return 0.0
        return epochs * node if isinstance(node, int) else sum(room(depth + 1, n, c) for n, c in node.items())

    def share(depth: int, node: dict, left: float, path: tuple) -> dict[tuple, float]:
        given, open_names = {}, set(node)
        while open_names:
            total = sum(weight(depth, n, node[n]) for n in open_names)
            parts = {n: left * weight(depth, n, node[n]) / total if total else 0.0 for n in open_names}
            full = {n for n in open_names if room(depth, n, node[n]) <= parts[n]}
            given |= {n: room(depth, n, node[n]) if full else parts[n] for n in (full or open_names)}
            left -= sum(given[n] for n in full)
            open_names = open_names - full if full else set()
        if depth == len(levels) - 1:
            return {(*path, n): given[n] for n in node}
        return {k: v for n, child in node.items() for k, v in share(depth + 1, child, given[n], (*path, n)).items()}

    return share(0, tree, budget, ())


@pytest.mark.parametrize("seed", range(3))
def test_budgets_match_plain_python_on_random_trees(spark, seed):
    draw = np.random.default_rng(seed)
    tree = {d: {lang: {s: int(draw.integers(1, 3000)) for s in draw.choice(list("stuvw"), draw.integers(1, 5), replace=False)}
                for lang in draw.choice(["en", "de", "fr", "es"], draw.integers(1, 4), replace=False)} for d in ("web", "book", "code")}
    weights = {"domain": {"web": 3.0, "book": 1.0}, "source": {"s": 0.0, "t": 2.0}} | ({"lang": {"en": 0.7, "de": 0.0}} if seed else {})
    levels = ["domain", "lang", "source"]
    leaves = [(d, lang, s, n) for d, langs in tree.items() for lang, sources in langs.items() for s, n in sources.items()]
    total = sum(leaf[3] for leaf in leaves)
    want = plain_budgets(tree, weights, levels, total * 1.5, 3)
    rows = mixing.leaf_budgets(spark.createDataFrame(leaves, "domain string, lang string, source string, held long"), levels, weights, 1.5, 3).collect()
    assert len(rows) == len(want) and all(abs(r.budget - want[r.domain, r.lang, r.source]) <= 1 for r in rows)


def test_shortage_of_a_barred_source_goes_to_the_other_language(spark):
    rows = [(i, "w", "en", "shut" if i < 100 else "open") for i in range(200)] + [(1000 + i, "w", "de", "open") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    got = Counter(r.lang for r in mixing.mix_documents(docs, levels, {"lang": {"en": 1.0, "de": 1.0}, "source": {"shut": 0.0}}).collect())
    assert got == {"en": 400, "de": 800}


def test_resampling_matches_plain_weights(spark):
    draw = np.random.default_rng(7)
    words = [f"w{i}" for i in range(12)]
    texts = {i: " ".join(draw.choice(words[:8] if i % 3 else words[4:], 20)) for i in range(90)}
    docs, good = spark.createDataFrame(list(texts.items()), "doc_id long, text string"), [i for i in texts if i % 3 == 0 and i < 60]
    targets = spark.createDataFrame([(i,) for i in good], "doc_id long")
    got = {r.doc_id: r for r in resampling.resample_documents(docs, targets, keep=1.0).collect()}

    def grams(text: str) -> list:
        own = text.split()
        return own + list(zip(own, own[1:]))

    every, wanted = Counter(g for t in texts.values() for g in grams(t)), Counter(g for i in good for g in grams(texts[i]))
    smooth, n, m = resampling.SMOOTHING * resampling.CELLS, sum(every.values()), sum(wanted.values())
    for i, text in texts.items():
        ratios = [np.log((wanted[g] + smooth * every[g] / n) / (m + smooth) / (every[g] / n)) for g in grams(text)]
        assert got[i].log_weight == pytest.approx(100 * np.mean(ratios), abs=0.5)
    order = sorted(got, key=lambda i: -got[i].noisy_weight)
    few = {r.doc_id for r in resampling.resample_documents(docs, targets, keep=0.4).collect()}
    assert few == set(order[:36])


def test_toxicity_on_held_out_rows(spark):
    draw = np.random.default_rng(6)
    def text(i):  # stand-ins for insults
        return " ".join(draw.choice(["sun", "tree", "road", "house", "cloud", "river"], 30)) + (" grumblewort snarkfang" if i % 5 == 0 else "")
    docs = spark.createDataFrame([(i, text(i)) for i in range(1000)], "doc_id long, text string")
    labels = docs.where("doc_id < 700").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.train_model(docs.where("doc_id < 700"), labels)
    rows = toxicity.score_texts(docs.where("doc_id >= 700"), model).collect()
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 5 == 0) for r in rows) >= 290
    assert 0 <= toxicity.score_texts(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first().toxicity < 0.5


def test_empty_tables_and_null_ids(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    nameless = docs.limit(3).withColumn("doc_id", F.lit(None).cast("long"))
    for rows, count in ((docs.limit(0), 0), (nameless, 3)):
        assert ngram_join.link_documents(rows).count() == count
        assert suffix_repeats.remove_repeats(rows).count() == count
        assert packing.pack_documents(rows, tokenizer("word_bpe_49k.json"), end_id=2).count() >= count
        assert quality_rules.rate_documents(rows, labels).count() == count
        assert sharding.shard_rows(rows.select("doc_id"), ["doc_id"], 4).count() == count
        assert toxicity.score_texts(rows, toxicity.train_model(rows, labels)).count() == count
        assert resampling.resample_documents(rows, labels, keep=1.0).count() == count
        mixing.mix_documents(rows, mixing.source_levels(), mixing.TARGET_WEIGHTS).count()
    assert lattice_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_pipeline_keeps_the_columns_until_the_last_stage(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf_small)
        assert after.columns == docs.columns and 0 < after.count()
    assert corpus_pipeline.run(spark, sf_small).select("doc_id").distinct().count() > 100
