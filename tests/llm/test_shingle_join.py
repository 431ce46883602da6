"""Classes of similar documents against comparing all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orbitkit.llm import shingle_join
from orbitkit.llm.components import connected_components


def made_up_texts() -> list:
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for size in (1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 20, 33, 60, 61, 100, 250, 900):
        base = rng.choices(vocabulary, k=size)
        for changes in (0, 0, 1, 1, 2, 3, 5, 8, size // 40, size // 30, size // 25):
            words = list(base)
            for _ in range(changes):
                at = rng.randrange(len(words))
                words[at : at + rng.choice([0, 1, 1])] = [rng.choice(vocabulary)] * rng.choice([0, 1, 1, 2])
                words = words or ["left"]
            texts.append(rng.choice([" ", "\n", " \t"]).join(words).replace("w1", rng.choice(["w1", "W1"])))
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts += [passage + " " + " ".join(rng.choices(vocabulary, k=k)) for k in range(0, 40, 2)]
    return texts + [None, "", "  \n", "É x", "é x", "a\x1cb", "a b", "same " * 500]


def brute_classes(rows, width=4, least=85):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and 100 * len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j]) > 0 and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    random.Random(1).shuffle(texts)
    return list(enumerate(texts, 10))


def test_all_links_are_found(spark, rows):
    docs = spark.createDataFrame([(*r, 0, "clash") for r in rows], "doc_id long, text string, component long, keys string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_classes(docs).collect()}
    assert found == brute_classes(rows)


def test_other_width_and_percentage(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_classes(docs, 5, 80).collect()}
    assert found == brute_classes(rows, 5, 80) != brute_classes(rows)


def test_clusters_compared_in_parts(spark, rows, monkeypatch):
    monkeypatch.setattr(shingle_join, "TASK_SHINGLES", 150)
    docs = spark.createDataFrame(rows[:120], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_classes(docs).collect()}
    assert found == brute_classes(rows[:120])


def test_blocks_keep_every_link(rows):
    """Without the comparison: linked sets share a block that neither leaves out."""
    sets = [shingle_join.shingles((t or "").encode()) for _, t in rows]
    blocks = [list(zip(*(x.tolist() for x in shingle_join.block_keys(s)))) if len(s) else [] for s in sets]
    holders = Counter(key for own in blocks for key, _ in own)
    kept = []
    for own in blocks:
        kept.append(set())
        for spare in {spare for _, spare in own}:
            ranked = sorted((-holders[key], key) for key, other in own if other == spare)
            kept[-1] |= {key for _, key in ranked[spare // shingle_join.BANDS :]}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(set(a.tolist()) & set(b.tolist()))
            if common and len(a) + len(b) != 2 * common and 100 * common >= 85 * (len(a) + len(b) - common):
                assert kept[i] & kept[j]


@pytest.mark.parametrize("own_words", [100, 400])
def test_a_quoted_passage_makes_no_clusters(spark, own_words):
    """1,500 texts that share 100 words but aren't similar are hardly ever compared."""
    rng = random.Random(6)
    passage = " ".join(f"p{i}" for i in range(100))
    texts = [(i, passage + " " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(own_words))) for i in range(1500)]
    found = shingle_join.profiles(spark.createDataFrame(texts, "doc_id long, text string"), 4, 85)
    edges = shingle_join.block_edges(found.select("doc_id", F.inline("blocks")))
    sizes = Counter(r.component for r in connected_components(edges).collect())
    assert sum(n * n for n in sizes.values()) < 1500, sizes.most_common(5)


def test_near_copies_give_one_edge_each(spark):
    """Edges of a group of near copies grow with its texts, not with texts times blocks."""
    rng = random.Random(8)
    words = [f"p{i}" for i in range(400)]
    texts = [(i, " ".join(f"w{rng.randrange(10**6)}" if rng.random() < 0.02 else w for w in words)) for i in range(600)]
    found = shingle_join.profiles(spark.createDataFrame(texts, "doc_id long, text string"), 4, 85)
    edges = shingle_join.block_edges(found.select("doc_id", F.inline("blocks")))
    assert len({r.component for r in connected_components(edges).collect()}) == 1
    assert edges.count() < 1.2 * len(texts)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(3, "a b c d e"), (3, "a b c d e"), (None, "a b c d e"), (1, "a b c d e")], "doc_id long, text string")
    found = sorted(shingle_join.similar_classes(docs).collect(), key=repr)
    assert [(r.doc_id, r.component_id) for r in found] == [(1, 1), (3, 1), (3, 1), (None, None)]
    assert shingle_join.similar_classes(docs.limit(0)).count() == 0


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_blocks_are_shuffled_once(spark, rows):
    """Blocks take more room than texts; documents that stand for a set must not be joined with them."""
    found = shingle_join.profiles(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        kept = shingle_join.shared_blocks(found.select("sum_a", F.inline("blocks")), "sum_a")
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange deals out all blocks, the other those that several sets share.
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
