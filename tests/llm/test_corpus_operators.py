"""Duplicates, repeats, shards, URLs, nearest vectors and the pipeline against plain versions."""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np
import pytest
from odd_documents import docs, none, texts
from pyspark.sql import functions as F

from caseflow.llm import near_duplicates, repeats, reshard, top_k, url_filter
from caseflow.llm.components import connected_components


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199), (199, 200)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b", "t").collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {200: 199}


def test_near_duplicate_groups_equal_all_pairs(spark, docs, none, texts):
    chance = random.Random(4)
    made = list(texts)
    for _ in range(40):
        base = chance.choices([f"w{j}" for j in range(2_000)], k=300)
        made += [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in chance.sample(range(300), 4)]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(rows).collect()}
    prints = np.array([near_duplicates.similarity_hash(t) for t in made], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    roots = np.arange(len(made))
    while (lower := np.where(near, roots[None], len(made)).min(axis=1)).tolist() != roots.tolist():
        roots = lower
    assert found == dict(enumerate(roots.tolist())) and len(set(roots)) < len(made) - 30
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 3, 4, 6, 7}
    assert near_duplicates.near_duplicate_groups(none).count() == 0


@pytest.mark.parametrize("index_words", [repeats.INDEX_WORDS, 300, 0])
def test_repeats_equal_a_plain_search(spark, docs, none, texts, index_words):
    chance = random.Random(6)
    parts = [" ".join(chance.choices([f"v{j}" for j in range(50)], k=k)) for k in (15, 20, 30, 55)]
    made = [*texts, *[" ".join(chance.choices([*parts, "a", "b c"], k=12)) for _ in range(60)], "a b " * 60, "z " * 21]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in repeats.drop_repeats(rows, index_words=index_words).collect()}
    seen: set[tuple] = set()
    for i, text in enumerate(made):
        words = (text or "").split()
        if text and "　" in text:
            words = [w.decode() for w in text.encode().split()]
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                keep[at : at + 20] = [False] * 20
            seen.add(window)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), keep.count(False))
        assert found[i]["kept_text"] == " ".join(w for w, k in zip(words, keep) if k)
    assert repeats.drop_repeats(none).count() == 0


def test_shards_are_even_and_few_bytes_move(spark, tmp_path):
    assert reshard.cheapest_transfers({0: 10, 1: 2, 2: 0}, {0: 4, 1: 4, 2: 4}) == {(0, 0): 4, (0, 1): 2, (0, 2): 4, (1, 1): 2}
    rows = spark.range(3_000).select(F.col("id").alias("doc_id"), (F.col("id") % 90 + 8).alias("size"), F.least(F.col("id") % 7, F.lit(2)).cast("int").alias("old_shard"))
    placed = reshard.reshard(rows, 4).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 3_000 and len(sizes) == 4 and sizes.max() - sizes.min() < 500
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard")["slot"])
    old = placed.groupby("old_shard")["size"].sum()
    least = sum(max(0, size - sizes.sum() / 4) for size in old)
    assert placed[placed.shard != placed.old_shard]["size"].sum() <= least + 500
    affected = reshard.rewrite_shards(spark.createDataFrame(placed), f"{tmp_path}/new")
    assert affected == [0, 1, 2, 3] and spark.read.parquet(f"{tmp_path}/new").count() == 3_000
    assert reshard.reshard(rows.limit(0), 4).count() == 0


def test_rewritten_shards_hold_every_row_once(spark, tmp_path):
    ids = [None] * 20 + [7] * 30 + list(range(100, 250))
    rows = spark.createDataFrame([(i, f"text {n}", 20, 0) for n, i in enumerate(ids)], "doc_id long, text string, size long, old_shard int")
    placed = reshard.reshard(rows, 4)
    assert reshard.rewrite_shards(placed, f"{tmp_path}/new", task_bytes=200) == [0, 1, 2, 3]
    written = spark.read.parquet(f"{tmp_path}/new")
    assert set(written.columns) == {"doc_id", "text", "shard"}
    columns = ["text", "doc_id", "shard"]
    assert sorted(written.select(columns).collect()) == sorted(placed.select(columns).collect())
    assert written.count() == written.select("text").distinct().count() == len(ids)


def test_url_rules_and_learnt_verdicts(spark):
    urls = [None, "no scheme", "http://A.Example.COM/en/1?x#y", "http://www.example.com/en/", "http://x.com?/en/", "http://x.com/a", "http://b.net/es/9"]
    more = [f"http://h{i}.net/fr/{i}" for i in range(40)] + [f"http://h{i}.com/fr/{i}" for i in range(40)] + ["http://q.org/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls + more)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert [found[i]["rule"] for i in range(7)] == [None, None, "example.com/en/", "www.example.com/en/", None, "com/", "net/es/"]
    assert (found[2]["host"], found[2]["path"], found[2]["verdict"]) == ("a.example.com", "/en/1", "block")
    assert (found[4]["host"], found[4]["path"], found[0]["host"]) == ("x.com", "", "")
    assert len(found) == len(urls + more) and {r["verdict"] for r in found.values()} == {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0 and found[0]["verdict"] == found[1]["verdict"] == "block"


def test_url_verdicts_follow_the_sections_that_rules_block(spark):
    # Invented addresses; a few blocked ones among very many allowed ones.
    rules = (("allow", "com", "/"), ("block", "com", "/bad/"))
    urls = [f"http://host{i % 50}.com/{'bad' if i % 40 == 0 else 'good'}/{i}" for i in range(2_400)]
    urls += [f"http://host{i}.org/{section}/{i}" for i in range(30) for section in ("bad", "good")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for most in (url_filter.MOST_LABELLED, 100):
        url_filter.MOST_LABELLED, before = most, url_filter.MOST_LABELLED
        found = url_filter.judge_urls(pages, rules=rules).where("rule is null").collect()
        url_filter.MOST_LABELLED = before
        assert len(found) == 60 and all((r["verdict"] == "block") == r["path"].startswith("/bad/") for r in found)
    # Rules that only block have nothing else to teach.
    only = url_filter.judge_urls(pages, rules=rules[1:]).where("rule is null")
    assert {r["verdict"] for r in only.collect()} == {"block"}


def test_both_verdicts_where_no_rule_fits(spark, odd):
    found = url_filter.url_verdicts(spark, odd).where("rule is null and host <> ''").collect()
    # German pages are never blocked by a rule, Spanish and French ones mostly are.
    assert {r["verdict"] for r in found if r["path"].startswith("/de/")} == {"allow"}
    assert {r["verdict"] for r in found} == {"allow", "block"}


def test_top_k_is_exact(spark):
    chance = np.random.default_rng(1)
    table = np.round(chance.normal(size=(1_500, 8)) * 5)
    table[10:60] = table[9]
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    odd = [(2_000, None), (2_001, [float("nan")] * 8), (2_002, [None] * 8), (2_003, [1.0]), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
    got = sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found.collect())
    want = []
    for q in range(0, 1_500, 50):
        scores = table @ table[q]
        order = [i for i in np.lexsort((np.arange(1_500), -scores)) if i != q][:5]
        want += [(q, n + 1, i, scores[i]) for n, i in enumerate(order)]
    assert got == want
    assert top_k.top_k(vectors.limit(0), vectors, 5).count() == 0


def test_top_k_of_each_dimension(spark):
    rows = [(i, [float(i), 1.0]) for i in range(4)] + [(i, [float(i), 1.0, 1.0]) for i in range(10, 13)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = top_k.top_k(vectors, vectors, 1).collect()
    assert {r["query_id"]: r["vec_id"] for r in found} == {0: 1, 1: 3, 2: 3, 3: 2, 10: 12, 11: 12, 12: 11}


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_pipeline_keeps_clean_documents(spark, odd, rows):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    docs = docs.limit(0) if rows == "none" else docs
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, odd), f"test/{name}")
        assert docs.columns[:5] == columns
    assert 0.7 * count <= docs.count() <= count


def test_each_stage_takes_out_what_it_is_for(spark, odd):
    """One planted document per stage goes or is masked; a clean one stays as it is."""
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    item = max((r[0] for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("text").collect() if r[0]), key=len)
    clean = " ".join(f"plainword{i * 7919 % 997}" for i in range(120))
    # A made-up credential.
    key = "AKIA" + "Q7" * 8
    made = {-1: clean, -2: f"{clean} {item}", -3: f"{clean[::-1]} {key}", -4: clean}
    planted = spark.createDataFrame([(i, t, "en", "made", len(t)) for i, t in made.items()], docs.schema)
    stages = dict(corpus_pipeline.STAGES)
    left = lambda name, rows: {r["doc_id"]: r["text"] for r in stages[name](spark, rows, odd).where("doc_id < 0").collect()}
    assert left("near_duplicates", planted.where("doc_id in (-1, -4, -3)")).keys() == {-4, -3}
    assert left("test_passages", planted).keys() == {-1, -3, -4}
    assert left("secrets", planted) == made | {-3: made[-3].replace(key, "[secret]")}
    toxic = spark.read.parquet(f"{odd}/labels.parquet").where("toxic = 1").join(docs, "doc_id", "left_semi").select("doc_id")
    kept = stages["toxicity"](spark, docs.unionByName(planted), odd).select("doc_id").persist()
    assert kept.where("doc_id < 0").count() == len(made)
    # Few examples teach little: most labelled toxic documents go, not all.
    assert kept.join(toxic, "doc_id", "left_semi").count() < 0.5 * toxic.count()
