"""Periodic runs, hash trees and language profiles against plain Python.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripweather.llm import language_profiles, merkle_manifest, periodic_runs
from tripweather.sources.tables import read_table


# --- periodic runs

def plain_runs(words, least):
    """Every maximal stretch with its smallest period, one period at a time."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i - start + period >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((a, b - a, p) for (a, b), p in found.items())


def made_words(rng):
    n = rng.choice([0, 3, 12, 40, 150, 400])
    words = [rng.choice("abcdefghijklmnopqrstuvwxyz"[:rng.choice([1, 2, 3, 26])]) for _ in range(n)]
    kind = rng.randrange(4)
    if kind == 0 and n:
        start, period = rng.randrange(n), rng.randint(1, n)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    elif kind == 1:  # full of squares, without a cube
        words = ["ab"[bin(i).count("1") % 2] for i in range(n)]
    return words


@pytest.mark.parametrize("largest", [2, 8, periodic_runs.LARGEST])
def test_runs_equal_those_found_period_by_period(largest):
    rng = random.Random(largest)
    for _ in range(60):
        texts = [made_words(rng) for _ in range(rng.randint(1, 5))]
        first = np.cumsum([0, *map(len, texts)])
        codes = np.array([ord(w) for t in texts for w in t], dtype=np.int64)
        got = [tuple(r) for r in periodic_runs.find_runs(codes, first, 12, largest).tolist()]
        assert got == sorted((s + f, s + f + n, p) for f, t in zip(first.tolist(), texts) for s, n, p in plain_runs(t, 12))


def test_collapsed_texts_keep_one_period(spark):
    texts = ["so " + "buy now today " * 7 + "end", "a " * 50_000, "no repeats here", "", None, " \n ", "no repeats here"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.with_runs(docs).collect()}
    assert [tuple(r) for r in got[0].runs] == [(1, 21, 3)] and got[0].collapsed == "so buy now today end"
    assert [tuple(r) for r in got[1].runs] == [(0, 50_000, 1)] and got[1].collapsed == "a"
    assert [got[i].collapsed for i in (2, 3, 4, 5, 6)] == ["no repeats here", "", "", "", "no repeats here"]
    assert periodic_runs.document_runs(docs.limit(0)).count() == 0
    summary = {r.doc_id: r for r in periodic_runs.document_runs(docs).collect()}
    assert tuple(summary[0])[:6] == (0, 1, 1, 21, 3, 7000)
    assert summary[0].runs_sha256 == sha256(b"1,21,3\n").hexdigest()
    assert tuple(summary[4])[:6] == (4, 0, None, None, None, None) and summary[4].runs_sha256 == sha256(b"").hexdigest()


# --- hash trees

def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_path(nodes, at):
    """Root of some nodes and the siblings of one of them, level by level."""
    siblings = []
    while len(nodes) > 1:
        low = at // 8 * 8
        siblings += nodes[low:at] + nodes[at + 1:low + 8]
        nodes, at = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [[1], [8], [1, 9, 513], [1300, 64]])
def test_every_row_has_its_proof(spark, sizes):
    names = [None, "b", "é", "ö"]
    rows = [(i * 7 % 100_000, names[k], f"text {k} {i}") for k, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    leaf = merkle_manifest.leaf_hash(F.col("doc_id"), F.col("text"))
    changed = merkle_manifest.leaf_hash(F.col("doc_id"), F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text")))
    got = merkle_manifest.with_proofs(docs.select("doc_id", "lang", leaf.alias("leaf"), changed.alias("now")), tree="lang",
                                      order="doc_id", checked="now", keep_steps=True).collect()
    trees = [sorted((i, digest(f"{len(str(i))}:{i}", f"{len(t)}:{t}")) for i, name, t in rows if name == names[k]) for k in range(len(sizes))]
    roots = [plain_path([h for _, h in t], 0)[0] for t in trees]
    expected = {}
    for k, t in enumerate(trees):
        for at, (i, own) in enumerate(t):
            root, upper = plain_path(roots, k)
            expected[own] = (i, roots[k], root, digest(*plain_path([h for _, h in t], at)[1], *upper), i % 2 == 1)
    assert {r.leaf: (r.doc_id, r.subroot, r.root, r.proof_sha256, r.verified) for r in got} == expected
    assert len(got) == len(rows)
    assert digest(*[x for s in got[0].steps for x in s]) == got[0].proof_sha256


def test_repeated_and_empty_rows_have_proofs_too(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", None), (2, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    leaves = docs.select("doc_id", "lang", merkle_manifest.leaf_hash(F.col("doc_id"), F.col("text")).alias("leaf"))
    got = merkle_manifest.with_proofs(leaves, tree="lang", order="doc_id").collect()
    assert len(got) == 5 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert digest("-", "-") in {r.leaf for r in got}
    assert merkle_manifest.with_proofs(leaves.limit(0), tree="lang", order="doc_id").count() == 0


# --- languages

def test_ranks_agree_with_plain_counts():
    text = "Der Mond, die Mondin! " * 3 + "Ÿ ß 12 a"
    grams, counts = language_profiles.gram_counts(language_profiles.letters(text))
    plain = {}
    for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
        padded = f" {word} "
        for size in (1, 2, 3):
            for i in range(len(padded) - size + 1):
                if padded[i:i + size] != " ":
                    plain[padded[i:i + size]] = plain.get(padded[i:i + size], 0) + 1
    assert sorted(counts.tolist()) == sorted(plain.values()) and len(set(grams.tolist())) == len(plain)


def test_texts_in_pieces_have_the_same_counts(monkeypatch):
    found = language_profiles.letters("some words and more of them, " * 40)
    whole = language_profiles.gram_counts(found)
    monkeypatch.setattr(language_profiles, "PIECE", 7)
    assert [x.tolist() for x in language_profiles.gram_counts(found)] == [x.tolist() for x in whole]


def test_held_out_documents_get_their_language(spark, sf001):
    found = language_profiles.document_languages(spark, sf001).join(read_table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out and lang is not null").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(spark):
    rows = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("und der Hund", "de"), (None, "en"), ("12", "xx"), ("le chat", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    profiles = language_profiles.fit_profiles(docs)
    assert profiles.languages == ["de", "en"]
    tried = spark.createDataFrame([("The dog",), ("und die",), (None,), ("",), ("² 7 !",), ("The dog",), ("漢字",)], "text string")
    got = language_profiles.with_language(tried, profiles).collect()
    assert [r.lang_pred for r in got] == ["en", "de", "und", "und", "und", "en", "de"] and got[-1].score == 0
    assert language_profiles.with_language(tried.limit(0), profiles).count() == 0
    none = language_profiles.fit_profiles(docs.limit(0))
    assert {r.lang_pred for r in language_profiles.with_language(tried, none).collect()} == {"und"}
