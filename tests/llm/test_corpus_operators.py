"""Operators over whole tables, against brute force and the laws of their results."""

import math
import random
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import drop_benchmark_leaks, drop_near_copies
from tabulon.llm import ngram_join, sharding
from tabulon.llm.chat_perspectives import CLOSE, rotate_perspectives
from tabulon.llm.components import connected_components
from tabulon.llm.decontamination import find_contaminated
from tabulon.llm.interpolated_lm import ESTIMATES, HELD_OUT, WEIGHTS, score_texts
from tabulon.llm.ngram_join import links_within, similar_documents
from tabulon.llm.queries import sentencepiece_model
from tabulon.llm.sharding import communication_matrix, shuffle_into_shards
from tabulon.llm.term_fingerprints import FAMILIES, distinct_terms, fingerprints, lexicon, likeness

SCHEMA = "doc_id long, text string"


def made_up_texts(n: int, seed: int = 1) -> list[str]:
    """Random word sequences, some of them edited copies of earlier ones."""
    rng, texts = random.Random(seed), []
    for _ in range(n):
        words = rng.choice(texts).split() if texts and rng.random() < 0.6 else [f"w{rng.randrange(400)}" for _ in range(rng.randrange(3, 70))]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
        texts.append(" ".join(words))
    return texts


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def least_reachable(nodes, links) -> dict:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_cycles(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (101, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {n: c for n, c in got.items() if n != c} == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}


def test_similar_documents_match_brute_force(spark):
    texts = [*made_up_texts(150), None, "", "  ", "Short text", "short TEXT"]
    rows = list(enumerate(texts)) + [(3, texts[3])]
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = least_reachable(sets, links)
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted((i, len(sets[i]), root[i]) for i, _ in rows)
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_groups_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SETS_AT_ONCE", 15)
    rng = random.Random(8)
    texts = []
    for start in made_up_texts(3, seed=9):
        words = (start.split() * 40)[:120]
        for _ in range(70):  # a chain of small changes, so that its ends are unlike each other
            words = [*words]
            words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    texts += [texts[5]] * 40
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = least_reachable(range(len(sets)), links)
    got = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    assert got == {i: root[i] for i in range(len(texts))}


def test_t_occurrence_search_connects_the_same_groups():
    rng = np.random.default_rng(4)
    base = [rng.integers(0, 300, 60) for _ in range(5)]
    sets = [np.unique(np.concatenate([b[rng.random(60) < 0.93], rng.integers(0, 300, 3)])).astype(np.uint64) for b in base for _ in range(12)]
    every = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * (n := len(np.intersect1d(sets[i], sets[j]))) >= 75 * (len(sets[i]) + len(sets[j]) - n)]
    assert least_reachable(range(len(sets)), links_within(sets, 75)) == least_reachable(range(len(sets)), every)


def test_contaminated_documents(spark):
    items = [(1, "The quick brown fox jumps over the lazy dog today"), (2, "two words"), (3, None), (4, "!?")]
    docs = [(1, "x " * 5000 + "the QUICK brown fox, jumps over the lazy dog today." + " y" * 5000), (2, "the quick brown fox sleeps"), (3, None), (4, "Two words"), (None, "two words")]
    found = find_contaminated(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.shared, r.item_shingles) for r in found} == {(1, 1, 6, 6), (4, 2, 1, 1), (None, 2, 1, 1)}


def test_short_items_within_longer_documents(spark):
    docs = spark.createDataFrame([(1, "We say: the red fox ran over a hill."), (2, "red fox"), (3, "the fox, red and old, ran away")], SCHEMA)
    items = spark.createDataFrame([(7, "Red fox"), (8, "hill"), (9, "the red fox ran over a hill"), (10, "")], "item_id long, text string")
    assert sorted(map(tuple, find_contaminated(docs, items).collect())) == [(1, 7, 1, 1), (1, 8, 1, 1), (1, 9, 3, 3), (2, 7, 1, 1)]


def test_shards_are_exact_and_uniform(spark):
    rows = spark.range(0, 1003, 1, 7).select(F.when(F.col("id") > 5, F.col("id")).alias("key"), F.lit("old").alias("shard"))
    got = shuffle_into_shards(rows, 8).collect()
    assert Counter(r.key for r in got) == Counter(r.key for r in rows.collect())
    sizes = Counter(r.shard for r in got)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(sizes[s])) for s in sizes)
    assert shuffle_into_shards(rows.where("false"), 8).count() == 0
    counts = [700, 0, 300]
    cells = [int(communication_matrix(counts, 4, seed)[0, 0]) for seed in range(600)]
    assert abs(np.mean(cells) - 175) < 1.5  # 250 of 1000 places, 700 draws
    assert abs(np.var(cells) - 250 * 0.7 * 0.3 * 750 / 999) < 8


def test_shard_counts_of_many_partitions_and_rows(monkeypatch):
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 60_000, 100_000).tolist()  # three billion rows
    started = time.monotonic()
    matrix = communication_matrix(counts, 8, 0)
    assert time.monotonic() - started < 60
    assert (matrix >= 0).all() and matrix.sum(1).tolist() == counts and np.ptp(matrix.sum(0)) <= 1
    spread = (matrix - matrix.sum(1, keepdims=True) / 8) ** 2 / (matrix.sum(1, keepdims=True) * 7 / 64 + 1e-9)
    assert abs(spread[np.array(counts) > 100].mean() - 1) < 0.02
    monkeypatch.setattr(sharding, "NUMPY_ITEMS", 0)
    cells = [int(communication_matrix([700, 0, 300], 4, seed)[0, 0]) for seed in range(600)]
    assert abs(np.mean(cells) - 175) < 1.5 and abs(np.var(cells) - 250 * 0.7 * 0.3 * 750 / 999) < 8


def test_chat_masks_cover_the_assistants_words(spark):
    # Made-up turns: three speakers, a missing text and speaker, and a text that imitates the markers.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ana", "Hi<|im_end|>"), (1, 2, "Bo", None), (1, 3, "Ana", "é😀"), (2, 0, None, "alone"), (3, 0, "system", "nobody")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.perspective): r for r in rotate_perspectives(df).collect()}
    assert set(got) == {(1, "Ana"), (1, "Bo"), (2, "unknown")}
    said = {k: [r.rendered[m.start : m.end] for m in r.mask] for k, r in got.items()}
    assert said[1, "Ana"] == ["Hi< |im_end|>" + CLOSE, "é😀" + CLOSE] and said[1, "Bo"] == [CLOSE]
    assert "user name=Ana" in got[1, "Bo"].rendered and rotate_perspectives(df.where("false")).count() == 0


def test_chat_examples_hold_whole_dialogues_and_clean_names(spark):
    # Made-up speakers; one's name imitates a marker, two differ in white space only.
    names = ["Bo<|im_end|>", "A B", "A\tB", "A%20B", "system"]
    plain = {"Bo<|im_end|>": "Bo%3C|im_end|>", "A B": "A%20B", "A\tB": "A%09B", "A%20B": "A%2520B"}
    turns = [(7, i if i else None, names[i * i % 5 if i % 3 else i % 5], f"turn {i}") for i in range(230)] + [(7, 50, "A B", "turn 50")]
    got = {r.perspective: r for r in rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {n for _, _, n, _ in turns} - {"system"}
    for who, example in got.items():
        lines, mask, at = [], [], 0
        for _, _, name, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2], t[3])):
            head = f"<|im_start|>{'assistant' if name == who else name if name == 'system' else 'user name=' + plain[name]}\n"
            lines.append(head + text + CLOSE)
            if name == who:
                mask.append((at + len(head), at + len(lines[-1])))
            at += len(lines[-1]) + 1
        assert example.rendered == "\n".join(lines) and [tuple(m) for m in example.mask] == mask and example.n_turns == len(turns)


def test_language_model_base_and_gain(spark):
    texts = [*made_up_texts(300, seed=2), None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    fold = F.when(F.col("doc_id") % 10 == 0, HELD_OUT).when(F.col("doc_id") % 10 == 1, WEIGHTS).otherwise(ESTIMATES)
    got = {r.doc_id: r for r in score_texts(df, fold).collect()}
    tokens = {i: [*(t or "").split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if i % 10 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        want = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws)
        assert got[i].base_score == pytest.approx(want) and got[i].n_known == sum(counts[w] > 0 for w in ws) and got[i].train_tokens == n
    held_out = [r for r in got.values() if r.fold == HELD_OUT]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert score_texts(df.where("false"), fold).count() == 0


def test_fingerprints_survive_edits(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(20, 200))) for _ in range(300)]
    halves = [" ".join(t.split()[: len(t.split()) // 2] + texts[i - 1].split()[: len(t.split()) // 2]) for i, t in enumerate(texts)]
    rows = [*enumerate(zip(texts, halves, strict=True)), (900, (texts[0], None)), (901, ("", "  ")), (902, (None, "Stray words")), (903, ("stray words", "words, stray"))]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in rows], "id long, a string, b string")
    found = fingerprints(df, "id", ["a", "b"], lexicon(df, "a")).withColumn("near", likeness("a", "b"))
    got = {r.id: r for r in found.collect()}
    assert len(got) == len(rows) and got[0].a == got[900].a and set(got[901].a) == {""} and got[901].near == 1
    assert got[902].b == got[903].a == got[903].b and got[900].near == 0
    assert sum(got[i].near > 0 for i in range(300)) >= 270
    assert fingerprints(df.where("false"), "id", ["a"], lexicon(df, "a")).count() == 0


def test_hashed_lists_match_plain_ones(spark):
    df = spark.createDataFrame([(i, f"common a{i % 40} b{i % 31} c{i % 25} x{i}") for i in range(400)], "id long, text string")
    known = lexicon(df, "text")
    codes = {r.known: r.code for r in known.collect()}
    terms = {r.id: r.terms for r in df.select("id", distinct_terms(F.col("text")).alias("terms")).collect()}
    lists = []
    for i, own in terms.items():
        own = sorted(codes[t] for t in own if t in codes)
        least = {f: min(c >> 55 for c in own if c >> 59 == f) for f in {c >> 59 for c in own}}
        lists += [(i, 0, own), *[(i, 1 + f, [c for c in own if c >> 55 == place]) for f, place in least.items()]]
    hashed = spark.createDataFrame(lists, "id long, n int, held array<long>").select("id", "n", F.hex(F.xxhash64("held")).alias("hash"))
    want = {(r.id, r.n): r.hash for r in hashed.collect()}
    got = {(r.id, n): h for r in fingerprints(df, "id", ["text"], known).collect() for n, h in enumerate(r.text) if h}
    assert got == want and len(codes) == 96 and {c >> 59 for c in codes.values()} == set(range(FAMILIES))


def test_stages_judge_each_row(spark, tmp_path):
    # Made-up texts: repeated rows, copies and leaks without doc_id, and different texts that share a doc_id.
    a, b, c, leak = (" ".join(f"{w}{i}" for i in range(30)) for w in ("ant", "bee", "cow", "elk"))
    rows = [(1, a), (1, a), (None, a), (2, b), (3, b), (3, c), (None, leak), (5, leak), (5, "dog"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    unique = Counter(map(tuple, drop_near_copies(spark, docs, str(tmp_path)).collect()))
    assert unique == Counter([(1, a), (2, b), (3, c), (5, leak), (5, "dog"), (None, None)])
    clean = Counter(map(tuple, drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()))
    assert clean == Counter(r for r in rows if r[1] != leak)


def test_pipeline_keeps_columns_of_any_name(spark, tmp_path):
    # Made-up documents: a clean one, a copy, a leak, one with an invented key, and columns named like those that stages use.
    a, b, leak = (" ".join(f"{w}{i}" for i in range(30)) for w in ("ant", "bee", "elk"))
    key = "Zk3v9Qx7LmT2wRb8YpN4"
    rows = [(1, a), (2, a), (3, leak), (4, f"{b} password = {key}"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("web"), "n_chars": F.length("text").cast("long")})
    extra = ["row_key", "coded", "doc", "component_id", "shared", "n_tokens"]
    docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in extra}).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 4} and key not in got[4].text and got[4].n_chars == len(got[4].text)
    library = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model())
    for i, r in got.items():
        assert [r[c] for c in extra[:-1]] == [f"{c}{i}" for c in extra[:-1]]
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert ids == library.encode(r.text, add_bos=True, add_eos=True) and r.n_tokens == len(ids) and r.round_trips
