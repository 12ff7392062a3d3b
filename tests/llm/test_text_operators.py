"""Encoding, secrets, test passages, licences and toxicity against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from odd_documents import docs, none, texts
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseflow.llm import bpe, decontaminate, licenses, secrets, toxicity
from caseflow.llm.license_texts import MIT, PHRASES, TEMPLATES


@pytest.fixture(scope="module")
def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)


def test_encoder_equals_the_tokenizers_library(vocabulary_path):
    own, library = bpe.Vocabulary(open(vocabulary_path, encoding="utf-8").read()), Tokenizer.from_file(vocabulary_path)
    letters = [*"aAbe  \n\t'st12.,!é日𠀀ñß_€Ж\x1c\x85՘²½", "the", " in", "ing", "'ll", "<|endoftext|>"]
    chance = random.Random(5)
    cases = ["", "a" * 5_000, "".join(chance.choices("abcdeth", k=20_000))]
    cases += ["".join(chance.choices(letters, k=chance.randrange(40))) for _ in range(3_000)]
    for text in cases:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_encoding_keeps_rows_and_round_trips(spark, docs, none, texts):
    vocabulary = bpe.load_vocabulary(spark)
    out = bpe.encode_documents(docs, vocabulary).withColumn("back", bpe.decoded(F.col("token_ids"), vocabulary)).collect()
    assert {r["doc_id"]: r["back"] for r in out} == {i: t or "" for i, t in enumerate(texts)}
    assert all(r["items"] == "own" for r in out)
    both = bpe.encode_documents(docs, vocabulary, back="items").collect()
    assert {r["doc_id"]: (r["token_ids"], r["items"]) for r in both} == {r["doc_id"]: (r["token_ids"], r["back"]) for r in out}
    assert bpe.encode_documents(none, vocabulary).count() == 0


def test_secrets_found_masked_and_allowed(spark, docs, none):
    # Made-up credentials.
    key = "AKIA" + "Q7" * 8
    text = f"é Password: 'abcdef123456' {key} deadbeefdeadbeef token: secret: abcdefabcdef123"
    kinds = [(k, text[a:b]) for k, a, b in secrets.find_spans(text) if k in secrets.PATTERN_KINDS]
    assert kinds == [("assign", "Password: 'abcdef123456"), ("access", key), ("hex", "deadbeefdeadbeef")]
    random_text = "zQ8vK2mX9pL4rT7wB1nC6yH3"
    assert [k for k, _, _ in secrets.find_spans(f"id {random_text} end")] == ["random_alnum"]
    for harmless in ("123e4567-e89b-12d3-a456-426614174000", "some/long/path/of/plain/words", "z" * 40, ""):
        assert secrets.find_spans(harmless) == []
    row = spark.createDataFrame([(text,), (None,)], "text string")
    assert secrets.mask_secrets(row).first()["text"].startswith("é [secret]' [secret] [secret] token")
    numbers = spark.createDataFrame([("pi is 3.14159265358979323846, id 12345678901234567890",)], "text string")
    assert secrets.mask_secrets(numbers).first() == numbers.first()
    before, after = docs.select("doc_id", "text").collect(), secrets.mask_secrets(docs).select("doc_id", "text").collect()
    assert sorted(before) == sorted(after)
    assert secrets.mask_secrets(none).count() == 0


def test_random_letters_are_secrets_and_words_are_not():
    # Made-up keys.
    chance = random.Random(8)
    for letters in (ascii_letters, ascii_lowercase, ascii_uppercase):
        keys = ["".join(chance.choices(letters, k=32)) for _ in range(200)]
        assert sum(("random_letters", 0, 32) in secrets.find_spans(key) for key in keys) > 150
        assert all(secrets.find_spans(key) for key in keys)
    for words in ("getHttpResponseHeaderFromServer", "Donaudampfschifffahrtsgesellschaft", "internationalization_and_localization", ascii_letters):
        assert secrets.find_spans(words) == []


def test_secrets_beside_allowed_strings():
    # Made-up keys; the last harmless string is the one that cloud manuals print.
    key, uuid = "zQ8vK2mX9pL4rT7wB1nC6yH3", "123e4567-e89b-12d3-a456-426614174000"
    for text in (f"/example/v1/{key}", f"{key}/EXAMPLE", f"0123456789-{key}", f"abcdefghij_{key}", f"{uuid}/{key}", f"/users/{uuid}/keys/{key}"):
        at = text.index(key)
        assert any(a <= at and b >= at + len(key) for _, a, b in secrets.find_spans(text)), text
    for harmless in (f"/example/{uuid}/some/words", f"{ascii_letters}0123456789+/", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"):
        assert secrets.find_spans(harmless) == []


def test_entropy_is_that_of_every_window():
    chance = random.Random(3)
    run = "".join(chance.choices("abcdefgh0123", k=80)) + "".join(chance.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=80))
    covered = set()
    for i in range(len(run) - secrets.WINDOW + 1):
        window = run[i : i + secrets.WINDOW]
        shares = np.array([window.count(c) / secrets.WINDOW for c in set(window)])
        if -(shares * np.log2(shares)).sum() >= 3.7 + 1e-9:
            covered |= set(range(i, i + secrets.WINDOW))
    spans = secrets._entropy_spans(run, 0, "k", 3.7 + 1e-9)
    assert {x for _, a, b in spans for x in range(a, b)} == covered


def test_passages_of_test_items(spark, docs, none, monkeypatch):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, item), (2, "Short ITEM"), (3, None), (None, "lone words"), (1, item)], "item_id long, text string")
    text = f"Intro é. {item.upper().replace(' ', ', ')}! A short-item; LONE words"
    rows = docs.select("doc_id", "text", "items").unionByName(
        spark.createDataFrame([(100, text, "own")], "doc_id long, text string, items string")
    )
    for size, at_once in ((decontaminate.AUTOMATON_BYTES, 1), (40, decontaminate.TEXT_AT_ONCE), (3, 1_000)):
        monkeypatch.setattr(decontaminate, "TEXT_AT_ONCE", at_once)
        found = {r["doc_id"]: r for r in decontaminate.find_passages(rows, items, automaton_bytes=size).collect()}
        hit = found[100]
        assert [text[s["start"] : s["end"]] for s in hit["hit_spans"]][0].startswith("ONE, TWO")
        assert hit["hit_words"] == [*range(2, 14), 15, 16, 17, 18] and hit["hit_items"] == [1, 2]
        assert all(not r["hit_words"] for i, r in found.items() if i != 100) and found[0]["n_words"] == 0
    kept = decontaminate.drop_contaminated(rows, items)
    assert kept.columns == rows.columns and kept.count() == rows.count() - 1
    assert decontaminate.drop_contaminated(none, items).count() == 0
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_contamination_report_equals_a_plain_search(spark, odd):
    words = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple, set] = {}
    for item, text in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect():
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(str(item))
    sizes = sorted({len(w) for w in windows})
    want = {}
    for doc_id, text in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if (found := windows.get(tuple(own[i : i + size]))) is not None:
                    hit |= set(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items - {"None"})).encode()).hexdigest()
        want[doc_id] = (len(own), len(hit), len(items - {"None"}), digest, bool(hit))
    assert {r[0]: tuple(r[1:]) for r in decontaminate.contamination_report(spark, odd).collect()} == want
    assert any(r[4] for r in want.values())


def test_licences(spark, docs, none):
    automaton = licenses.LicenceAutomaton()
    text = "see the mit license: " + MIT.replace("Software", "Program", 2) + " gnu gnu general public license CC-BY"
    found = automaton.find(text)
    assert [p["label"] for p in found["phrases"]] == ["mit", "gpl", "cc-by"]
    assert [s["label"] for s in found["spans"]] == ["mit"] and 0.9 < found["spans"][0]["covered"] < 1
    # Phrase places against a plain search, in random mixes of their words.
    words = sorted({w for _, p in PHRASES for w in p.split()})
    chance = random.Random(2)
    for _ in range(300):
        mix = chance.choices(words, k=60)
        plain = [(i, label) for i in range(60) for label, p in PHRASES if mix[i : i + len(p.split())] == p.split()]
        assert sorted((p["start"], p["label"]) for p in automaton.find(" ".join(mix))["phrases"]) == sorted(plain)
    assert docs.select(licenses.licences_found(F.col("text")).alias("f")).where("size(f.spans) > 0").count() == 0
    assert none.select(licenses.licences_found(F.col("text"))).count() == 0


def test_each_licence_text_has_its_own_label(spark):
    automaton = licenses.LicenceAutomaton()
    assert {"mpl", "cc0", "unlicense", "zlib", "boost"} <= {label for label, _ in TEMPLATES}
    for label, text in TEMPLATES:
        assert [s["label"] for s in automaton.find(f"before {text} after")["spans"]] == [label]
    own = spark.createDataFrame([("house", "you may read this text at home on any day")], "label string, text string")
    found = own.select(licenses.licences_found(F.col("text"), own.collect()).alias("f")).first()["f"]
    assert [s["label"] for s in found["spans"]] == ["house"]


def test_toxicity_learns_from_positives_and_keeps_clean_rows(spark, docs, none):
    # Invented documents; "grumblefoot" stands for an insult.
    chance = random.Random(1)
    rows = [(i, " ".join(chance.choices([f"w{j}" for j in range(400)], k=60)) + " grumblefoot" * (i % 8 == 0)) for i in range(1_600)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = made.select("doc_id", (F.col("doc_id") % 8 == 0).cast("int").alias("toxic")).where("doc_id % 3 = 0")
    model = toxicity.fit_toxicity(made, labels)
    scored = made.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    right = [(r["s"] >= toxicity.THRESHOLD) == (r["doc_id"] % 8 == 0) for r in scored]
    assert np.mean(right) > 0.97
    assert toxicity.drop_toxic(docs, model).count() == docs.count()
    assert toxicity.drop_toxic(none, model).count() == 0
    unknown = toxicity.fit_toxicity(none, labels.limit(0))
    assert toxicity.drop_toxic(docs, unknown).count() == docs.count()
