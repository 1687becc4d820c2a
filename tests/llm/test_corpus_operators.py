"""Corpus operators against brute force, round trips and rows with gaps.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripweather.llm import (components, decontamination, near_duplicates, personal_data, piece_tokenizer,
                             preference_ranking, quality_ledger, quoted_threads, repeated_text, suffix_merge,
                             url_filter, warc)

#: A column that an operator also uses inside, one of another type, and one of the names it returns.
DOCS = "doc_id long, text string, id string, component string, n_words string"


def frame(spark, texts, start=0):
    return spark.createDataFrame([(start + i, t, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def rows_by_id(df, id="doc_id"):
    return {r[id]: r for r in df.collect()}


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 9))) for _ in range(n))


# --- benchmark passages

def test_test_items_are_found_with_place_and_length(spark):
    item = words(1, 30)
    inside = item.split()[5:20]
    docs = frame(spark, ["aa bb " + " ".join(inside).upper() + " cc", " ".join(item.split()[:9]), None, "", item + "\n" + item,
                         "only few", "x " * 30_000 + item])
    tests = spark.createDataFrame([(7, item), (8, "Only, FEW"), (9, None), (10, "..."), (8, "Only, FEW")], "item_id int, text string")
    found = rows_by_id(decontamination.with_test_matches(docs, tests))
    first = found[0]["test_matches"]
    assert (first.n_words, first.n_hit) == (18, 15)
    assert [(m.document_word, m.length, m.item_word, m.item_id) for m in first.matches] == [(2, 15, 5, "7")]
    assert [found[i]["test_matches"].n_hit for i in range(1, 7)] == [0, 0, 0, 60, 2, 30]
    kept = decontamination.without_test_items(docs, tests)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3}
    # small blocks of test items give the same matches
    again = rows_by_id(decontamination.with_test_matches(docs, tests, block_bytes=20))
    assert {i: r["test_matches"].n_hit for i, r in again.items()} == {i: r["test_matches"].n_hit for i, r in found.items()}
    assert decontamination.without_test_items(docs, tests.limit(0)).count() == 7
    assert decontamination.without_test_items(docs.limit(0), tests).count() == 0


# --- URL rules

def test_longest_listed_prefix_decides(spark):
    urls = ["https://WWW.Example.com/en/1?x", "http://a.example.com/en/", "http://example.com/de/", "ftp://x.net/es/a#b",
            "https://x.net", "no scheme", "", None, "http://example.com/en/", "http://example.com/en/", "://com/", "http:///en/"]
    pages = spark.createDataFrame([(i, u, "h", "v") for i, u in enumerate(urls)], "page_id int, url string, host string, verdict string")
    rules = spark.createDataFrame([*url_filter.SITE_RULES, (None, "block"), ("com/", "allow")], "prefix string, verdict string")
    got = rows_by_id(url_filter.with_verdicts(pages, rules), "page_id")

    def expected(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fit = [(len(r), r, v) for r, v in url_filter.SITE_RULES for h, _, p in [r.partition("/")]
               if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        return (host, path, *(max(fit)[1:] if fit else (None, "allow")))

    assert {i: (r.host, r.path, r.rule, r.verdict) for i, r in got.items()} == {i: expected(u) for i, u in enumerate(urls)}
    assert url_filter.with_verdicts(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.with_verdicts(pages, rules.limit(0)).collect()} == {"allow"}


def test_hosts_with_very_many_labels(spark):
    long = "a." * 16_000 + "net"
    urls = [f"http://{long}/fr/x", f"http://{long}/de/", "http://net/es/", "http://fr/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = spark.createDataFrame([*url_filter.SITE_RULES, ("a.a.net", "allow"), ("fr", "block")], "prefix string, verdict string")
    assert [r.rule for r in url_filter.with_verdicts(pages, rules).orderBy("page_id").collect()] == ["a.a.net", "a.a.net", "net/es/", "fr"]



def test_a_full_filter_changes_no_verdict(spark):
    pages = spark.createDataFrame([(i, f"http://h{i}.net/p") for i in range(400)], "page_id int, url string")
    rules = spark.createDataFrame([(f"h{i}.net/p", "block") for i in range(0, 400, 2)], "prefix string, verdict string")
    got = url_filter.with_verdicts(pages, rules, max_filter_bytes=64).collect()
    assert all((r.verdict == "block") == (r.page_id % 2 == 0) for r in got)


# --- rule ledger

def test_ledger_measures_match_plain_python(spark):
    texts = ["a b c a b c a b", "x\ty\n\nx\ty\n x\ty\n", None, "", " \n ", "# $$ é🙂 <b>", "a " * 3000, words(3, 80), "A! B! " * 40]
    got = rows_by_id(quality_ledger.with_ledger(frame(spark, texts)))
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        hit = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)} if len(w) < 1000 else set(range(len(w)))
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        m = got[i]["ledger"]
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)), i
        assert got[i]["n_words"] == "z"


def test_ablations_count_what_each_rule_drops_alone(spark):
    ledger = spark.createDataFrame([(b,) for b in (0, 0, 1, 2, 3, 4, 4)], "failed long")
    got = {(r.version, r.rule): r for r in quality_ledger.ablations(ledger, failed="failed").collect()}
    base = got["base", "few_words"]
    assert (base.documents, base.kept, base.failing, base.only_by_this_rule) == (7, 4, 2, 1)
    assert got["2", "symbols"].only_by_this_rule == 2 and got["2", "symbols"].any_failed == 7


# --- quality ranking

def test_ranking_separates_held_out_documents(spark):
    good = [words(i, 60 + i) + "." for i in range(120)]
    bad = [re.sub(" ", " %%% ", words(1000 + i, 50 + i)) for i in range(120)]
    docs = frame(spark, good + bad).withColumn("quality", F.when(F.col("doc_id") < 120, 1).otherwise(0))
    model = preference_ranking.fit_quality(docs.where("doc_id % 3 > 0"))
    judged = preference_ranking.with_quality(docs.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([(r.quality_score >= preference_ranking.ACCEPTED) == (r.quality == 1) for r in judged]) > 0.95
    odd = preference_ranking.with_quality(frame(spark, [None, "", "\n", "a" * 100_000]), model).collect()
    assert all(0 <= r.quality_score <= 1 for r in odd)
    for none in (docs.where("quality = 1"), docs.limit(0)):
        neutral = preference_ranking.fit_quality(none)
        assert preference_ranking.without_poor_documents(docs, neutral).count() == docs.count()
    assert preference_ranking.with_quality(docs.limit(0), model).count() == 0


def test_all_labelled_documents_set_the_accepting_score(spark):
    docs = frame(spark, [words(i, 20 + i % 90) + " %" * (i % 7) for i in range(300)]).withColumn(
        "quality", (F.col("doc_id") % 7 < 3).cast("int"))
    model = preference_ranking.fit_quality(docs, most=60)
    x = np.array([r.x for r in docs.select(preference_ranking.features(F.col("text")).alias("x")).collect()])
    bad = docs.where("quality = 0").count() / 300
    assert model.threshold == pytest.approx(np.quantile(x @ model.weights, [bad * 0.99, bad * 1.01]).mean(), abs=1e-9)


def test_quantiles_are_exact(spark):
    for size in (1, 7, 30_000):
        raw = np.random.default_rng(size).normal(size=size).round(3)
        scores = spark.createDataFrame([(float(v),) for v in raw], "raw double").persist()
        for share in (0.0, 0.31234, 0.9995, 1.0):
            assert preference_ranking.quantile(scores, share) == pytest.approx(np.quantile(raw, share), abs=1e-9)


# --- repeated text

def test_merge_gives_the_sorted_order_and_shared_lengths():
    pick = np.random.default_rng(5)
    runs = [np.sort(pick.integers(97, 99, (n, 8), dtype=np.uint8).view("S8").ravel()) for n in (40, 1, 0, 33, 7)]
    coded = [tuple(x.tobytes() for x in suffix_merge.front_code(r.view(np.uint8).reshape(len(r), 8))) for r in runs]
    merged = list(suffix_merge.merge_runs(coded, 8))
    order = [bytes(runs[r][i]) for _, r, i in merged]
    assert order == sorted(bytes(x) for r in runs for x in r)
    assert [s for s, *_ in merged[1:]] == [len(os.path.commonprefix([a, b])) for a, b in zip(order, order[1:])]


def check_repeats(spark, texts):
    """Compare with a search for every string of 200 bytes."""
    got = rows_by_id(repeated_text.without_repeats(frame(spark, texts)))
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for t in raw:
        for k in range(len(t) - 199):
            seen[t[k:k + 200]] = seen.get(t[k:k + 200], 0) + 1
    for i, t in enumerate(raw):
        gone = np.zeros(len(t), dtype=bool)
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = True
        r = got[i]["unrepeated"]
        assert bytes(r.kept) == bytes(b for b, g in zip(t, gone) if not g), i
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(t), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_repeats_go_byte_by_byte(spark):
    passage, other = words(11, 60)[:230], words(12, 80)[:200]
    texts = ["a" + passage + "b" + words(13, 30), words(14, 9) + passage + "é", passage[20:225], other, other, "z" * 500, None, "",
             passage[:199], words(15, 40) + passage[31:] + words(16, 50), other + words(17, 60)] + [words(18, 70)] * 5
    check_repeats(spark, texts)
    assert repeated_text.without_repeats(frame(spark, texts).limit(0)).count() == 0


def test_text_around_a_very_common_passage_stays(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "MOST_CONTEXTS", 2)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        short, long = words(21, 40)[:120], words(22, 80)[:260]
        check_repeats(spark, [words(30 + i, 40) + (short if i % 2 else long) + words(60 + i, 40) for i in range(12)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


# --- personal data

def test_personal_data_is_found_and_masked(spark):
    texts = ["Write to x@y.org. or a@b.com_c@d.net", "card 4111 1111 1111 1111 and 4111 1111 1111 1112", "+1 (578) 555-6437 4111111111111111",
             "🙂 10.0.0.256 10.0.0.25", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789", "123-45-6789", None, ""]
    docs = frame(spark, texts)
    got = {i: r.text for i, r in rows_by_id(personal_data.without_personal_data(docs)).items()}
    assert got == dict(enumerate([
        "Write to [EMAIL]. or [EMAIL][EMAIL]", "card [CARD] and 4111 1111 1111 1112", "[PHONE] [CARD]",
        "🙂 10.0.0.256 [IP]", "[IBAN]", "GB83 WEST 1234 5698 7654 32", "ssn [NATIONAL_ID]", "123-45-6789", None, ""]))
    assert personal_data.without_personal_data(docs).columns == docs.columns


def test_words_behind_personal_data_count_too(spark):
    # the number and the key are made up
    texts = ["123-45-6789 is my SSN", "0123456789abcdef0123 (api key)", "123-45-6789" + " -" * 30 + " ssn"]
    got = rows_by_id(personal_data.without_personal_data(frame(spark, texts)))
    assert [got[i].text for i in range(3)] == ["[NATIONAL_ID] is my SSN", "[SECRET] (api key)", texts[2]]


# --- pieces

@pytest.fixture(scope="module")
def encoder():
    return piece_tokenizer.PieceEncoder(piece_tokenizer.model_bytes())


def test_decoding_gives_the_text_again(spark, encoder):
    texts = [None, "", " ", "  a  b ", "▁ ▁x", "naïve 你好\0 ².5 a.\n\nb\t🙂", "�", "a" * 50_000, words(21, 500)]
    model = piece_tokenizer.model_bytes()
    docs = piece_tokenizer.with_pieces(frame(spark, texts), column="id")
    got = docs.select("doc_id", "id", piece_tokenizer.decoded(F.col("id"), model).alias("back")).collect()
    assert {r.doc_id: r.back for r in got} == dict(enumerate(texts))
    assert [r.id for r in sorted(got, key=lambda r: r.doc_id)][:2] == [None, []]


def test_segmentation_has_the_best_score(encoder):
    pieces = {p: encoder.automaton.get(p) for p in encoder.automaton.keys()}
    for text in ("▁therefore", "▁unbelievably", "▁a.b,c", "▁ererthandou"):
        best = [(0.0, [])]
        for end in range(1, len(text) + 1):
            best.append(max(((best[a][0] + pieces[text[a:end]][1], [*best[a][1], pieces[text[a:end]][2]])
                             for a in range(end) if text[a:end] in pieces), key=lambda x: x[0]))
        score = {v[2]: v[1] for v in pieces.values()}
        whole = np.frombuffer(encoder.encode(text[1:]), np.int32).tolist()
        assert sum(score[i] for i in whole) == pytest.approx(best[-1][0])


# --- archives

def test_archives_give_back_their_records(spark, tmp_path):
    long = "<p>" + words(31, 300)
    pages = [(1, "http://a/1", long), (2, "http://a/ 2\r\nX: y", long), (9, None, long), (3, "http://b", "short"), (4, "http://b", "short"),
             (5, "http://c", None), (6, "http://c", ""), (7, "http://ü", "é" * 600), (7, "http://ü", "é" * 600)]
    df = spark.createDataFrame([(*p, "k") for p in pages], "page_id long, url string, html string, key string")
    names = []
    for run in ("a", "b"):
        folder = str(tmp_path / run)
        manifest = warc.write_warc(df, folder, rows_per_shard=3, roll_bytes=500)
        got = warc.read_warc(manifest, folder).collect()
        names.append({r.name: (tmp_path / run / r.name).read_bytes() for r in manifest.collect()})
    assert names[0] == names[1] and len(names[0]) > 3  # the same input gives the same files
    expected = sorted((k, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                       "revisit" if h == long and k < 9 else "response", 9 if h == long and k < 9 else None) for k, _, h in pages)
    assert sorted((r.key, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == expected
    folder = str(tmp_path / "none")
    assert warc.read_warc(warc.write_warc(df.limit(0), folder), folder).count() == 0


# --- near duplicates

def test_near_duplicates_match_all_pairs(spark):
    pick = random.Random(41)
    texts = [None, "", " \n", "one", "ONE", "one two", words(42, 40)]
    for base in range(6):
        own = words(50 + base, 60).split()
        for _ in range(12):
            texts.append(" ".join(own))
            own = list(own)
            own[pick.randrange(len(own))] = "changed"
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    for block in (1000, 5):
        near_duplicates.BLOCK_ROWS, before = block, near_duplicates.BLOCK_ROWS
        got = rows_by_id(near_duplicates.near_duplicate_groups(frame(spark, texts), shingle_words=3, percent=85))
        near_duplicates.BLOCK_ROWS = before
        assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in got}
    kept = near_duplicates.without_near_duplicates(frame(spark, texts), shingle_words=3, percent=85)
    assert {r.doc_id for r in kept.collect()} == set(group) and kept.columns == frame(spark, []).columns
    assert near_duplicates.without_near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_no_text_is_lost_where_ids_repeat(spark):
    long, other, third = words(70, 50), words(71, 50), words(72, 50)
    rows = [(1, long), (1, long), (1, other), (2, other), (2, third), (3, third + " end"), (4, ""), (4, ""), (5, ""), (None, long), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    kept = near_duplicates.without_near_duplicates(docs).collect()
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept)) == sorted(
        [(1, long), (1, other), (2, third), (4, ""), (5, ""), (0, long), (0, "")])


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.id: r.component for r in components.connected_components(links).collect()} == {
        **{i: 0 for i in range(41)}, 100: 100, 101: 100}


# --- quoted messages

def test_threads_follow_the_quotes(spark):
    rows = [(1, 0, "user", "How do I\nsort this?"), (1, 1, "user", "Another matter"), (1, 2, "assistant", "> How do I\n> sort  THIS?\nWith sorted()."),
            (1, 3, "user", ">> How do I\n>> sort this?\n> With sorted().\nThanks"), (1, 4, "user", "> another matter\nSame here"),
            (1, 5, "user", "> never said\nHm"), (1, 5, "user", "> never said\nHm"), (2, 0, None, None), (None, None, "user", "lost")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.thread_turn, r.turn, r.parent_turn, r.text) for r in quoted_threads.threads(messages).collect()}
    assert got == {
        (1, 0, 0, None, "How do I\nsort this?"), (1, 0, 2, 0, "With sorted()."), (1, 0, 3, 2, "Thanks"),
        (1, 1, 1, None, "Another matter"), (1, 1, 4, 1, "Same here"), (1, 5, 5, None, "> never said\nHm"),
        (2, 0, 0, None, ""), (None, None, None, None, "lost")}
    assert quoted_threads.threads(messages).count() == 8 and quoted_threads.threads(messages.limit(0)).count() == 0


def test_only_proven_quotes_are_cut(spark):
    """Shell lines and control characters stay; quoting a conversation and cutting the quotes gives it back."""
    pick = random.Random(3)
    said = ["Why?\n>>> import os\n>>> os.getcwd()\nthanks\r", "\x01 odd \x02", "x > y"] + [
        "\n".join(words(pick.random(), pick.randint(1, 9)) for _ in range(pick.randint(1, 5))) for _ in range(30)]
    quote = lambda text: "\n".join("> " + x for x in text.split("\n"))
    sent, parents = [said[0]], [None]
    for k in range(1, len(said)):
        parents.append(pick.randrange(k))
        sent.append(quote(sent[parents[k]]) + "\n" + said[k])
    rows = [(1, k, "user", t) for k, t in enumerate(sent)]
    got = {r.turn: r for r in quoted_threads.threads(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert [got[k].text.strip() for k in range(len(said))] == [t.strip() for t in said]
    assert [got[k].parent_turn for k in range(len(said))] == parents and {r.thread_turn for r in got.values()} == {0}


def test_roots_of_long_and_short_threads(spark):
    parents = {("long", t): t - 1 for t in range(1, 38)} | {("star", t): 0 for t in range(1, 9)} | {("star", 20): 3, (None, 5): 2}
    links = spark.createDataFrame([(c, t, p) for (c, t), p in parents.items()], "conv_id string, turn int, parent_turn int")
    found = {(r.conv_id, r.turn): (r.parent_turn, r.root_turn) for r in quoted_threads.thread_roots(links).collect()}
    assert found == {(c, t): (p, 2 if c is None else 0) for (c, t), p in parents.items()}
    assert quoted_threads.thread_roots(links.limit(0)).count() == 0


def test_poor_documents_go_by_their_score(spark):
    docs = frame(spark, ["# $ % & | # $", words(3, 80), None, "", words(4, 200)])
    model = preference_ranking.QualityModel([-9.0] + [0.0] * 10 + [-1.0], -0.5)
    scores = rows_by_id(preference_ranking.with_quality(docs, model))
    kept = preference_ranking.without_poor_documents(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in scores.items() if r.quality_score >= preference_ranking.ACCEPTED} == {1, 4}


def test_matches_equal_a_search_for_every_window(spark):
    """Words from small alphabets, so that texts are full of repeats, and a long text of one word."""
    pick = random.Random(9)
    some = lambda n, k: " ".join(pick.choice("abcdefgh"[:k]) for _ in range(n))
    texts = [some(pick.randint(0, 90), pick.randint(1, 4)) for _ in range(60)] + ["a " * 50_000]
    items = [some(pick.randint(1, 40), pick.randint(1, 4)) for _ in range(25)] + ["a " * 20_000]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = rows_by_id(decontamination.with_test_matches(frame(spark, texts), tests))
    for i, text in enumerate(texts[:60]):
        own, hit, found = text.split(), set(), set()
        for k, item in enumerate(items[:25] + [items[25][:200]]):
            w = item.split()
            size = min(10, len(w))
            windows = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)}
            for j in range(len(own) - size + 1):
                if tuple(own[j:j + size]) in windows:
                    hit.update(range(j, j + size))
                    found.add(str(k))
        m = got[i]["test_matches"]
        assert (m.n_words, m.n_hit, {x.item_id for x in m.matches}) == (len(own), len(hit), found), i
    assert got[60]["test_matches"].n_hit == 50_000
