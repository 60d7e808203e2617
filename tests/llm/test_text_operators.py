"""Text operators against brute-force versions and exact round trips, on small tables with odd rows."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitprep.llm import byte_bpe, jaccard_join, monotone, pii, toxicity
from transitprep.llm.chat_format import preference_examples
from transitprep.llm.decontamination import best_match, find_benchmark_passages
from transitprep.llm.html_extraction import content_path, extract, extract_main_text, infer_wrapper
from transitprep.llm.jaccard_join import similar_documents
from transitprep.llm.license_scan import scan_licenses
from transitprep.llm.ngram_model import fit_language_model
from transitprep.llm.pivot_search import PivotIndex
from transitprep.llm.queries import rank_path
from transitprep.llm.words import hashed

DOCS = "doc_id long, text string"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed, n):
    """Made-up text of ``n`` words."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def edited(text, places):
    words = text.split()
    for place in places:
        words[place] = f"edit{place}"
    return " ".join(words)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 120)
    texts = [None, "", "  \n", "one two", "One  TWO", base, base, edited(base, [60]), edited(base, [3, 60]), edited(base, [10, 40, 80, 100]),
             prose(2, 5000), edited(prose(2, 5000), [7]), "a b c d e f g h", "a b c d e f g h i", "É b c d e", "é b c d e",
             *(edited(base, [20 + i, 70 + i]) for i in range(12)), *(prose(3, 60) + " " + prose(100 + i, 30) for i in range(8))]
    rows = list(enumerate(texts))
    got = by_id(similar_documents(spark.createDataFrame(rows, DOCS)))

    def shingle_set(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, j in combinations(group[:], 2):
        shared = len(sets[i] & sets[j])
        if shared and 100 * shared >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_near_duplicates_when_different_texts_share_an_id(spark):
    base, other = prose(1, 120), prose(2, 120)
    rows = [(1, base), (1, other), (2, edited(base, [60])), (3, edited(other, [60])), (4, prose(3, 120))]
    got = sorted((r.doc_id, r.component_id) for r in similar_documents(spark.createDataFrame(rows, DOCS)).collect())
    assert got == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_close_texts_meet_in_few_lists(spark, monkeypatch):
    tables, write = {}, jaccard_join.write_table

    def written(df, path):
        table = write(df, path)
        tables[path.rsplit("/", 1)[1].rsplit("-", 1)[0]] = table
        return table

    monkeypatch.setattr(jaccard_join, "write_table", written)
    base = prose(1, 1000)
    rows = [(1, base), (2, edited(base, [500])), (2, edited(base, [500])), (3, prose(2, 1000))]
    got = similar_documents(spark.createDataFrame(rows, DOCS).repartition(4))
    assert sorted((r.doc_id, r.component_id) for r in got.collect()) == [(1, 1), (2, 1), (2, 1), (3, 3)]
    assert 2 <= tables["lists"].count() <= 20  # both texts have about 200 rare shingles in common


def test_passages_are_found_under_edits(spark):
    items = [(1, prose(11, 40)), (2, prose(12, 16)), (3, "too short"), (4, None)]
    texts = [None, "", prose(5, 300), f"{prose(6, 33)} {items[0][1]} {prose(7, 50)}", items[1][1].upper() + "!",
             f"{prose(8, 21)} {edited(items[0][1], [5, 20, 33])} {prose(9, 9)}", edited(items[0][1], range(0, 40, 3))]
    found = find_benchmark_passages(spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): (r.start_word, r.end_word, round(r.similarity, 3)) for r in found.collect()}
    assert got == {(3, 1): (33, 73, 1.0), (4, 2): (0, 16, 1.0), (5, 1): (21, 61, 0.925)}


def test_no_copy_within_the_edits_is_missed(spark):
    rng, items, texts = np.random.default_rng(3), [], []
    for i, size in enumerate([5, 15, 40, 59, 120] * 20):
        items.append((i, prose(100 + i, size)))
        words = items[i][1].split()
        for _ in range(size // 5):
            place, kind = rng.integers(len(words)), rng.integers(3)
            words[place:place + (kind != 1)] = [] if kind == 0 else ["new"]
        texts.append((i, " ".join([prose(300 + i, 30), *words, prose(500 + i, 30)])))
    found = find_benchmark_passages(spark.createDataFrame(texts, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.start_word, r.end_word, round(r.similarity, 6)) for r in found.collect() if r.doc_id == r.item_id}
    for (i, item), (_, text) in zip(items, texts):
        edits, start, end = best_match(*(hashed(t.encode().split()) for t in (item, text)))
        assert got[i] == (start, end, round(1 - edits / len(item.split()), 6))


def test_short_passages_and_scripts_without_spaces(spark):
    items = [(1, "Name the capital"), (2, "水的化学式是什么？"), (3, "น้ำเดือดที่กี่องศา"), (4, "..."), (5, "東京")]
    texts = ["Now name the CAPITAL!", "name a capital", "问题：水的化学式是什么。答案", "水的化学式叫什么", "ถามว่าน้ำเดือดที่กี่องศาครับ", "京東"]
    found = find_benchmark_passages(spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): (r.start_word, r.end_word, round(r.similarity, 3)) for r in found.collect()}
    assert got == {(0, 1): (1, 4, 1.0), (2, 2): (2, 10, 1.0), (3, 2): (0, 8, 0.875), (4, 3): (6, 24, 1.0)}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (600, 6)).astype(float)
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = PivotIndex(table, "id", "vector", n_pivots=16).search(table.where("id % 50 = 0"), 5)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    want = {q: [(i, float(vectors[i] @ vectors[q])) for i in sorted((i for i in range(600) if i != q), key=lambda i: (-(vectors[i] @ vectors[q]), i))[:5]]
            for q in range(0, 600, 50)}
    assert got == want


def test_rising_sequences_are_found_again():
    rng = np.random.default_rng(1)
    for n, top in ((0, 9), (1, 1), (500, 600), (3000, 1 << 40), (200, (1 << 64) - 1)):
        values = np.unique(rng.integers(0, top, n, dtype=np.uint64))
        coded, asked = monotone.encode(values), np.sort(np.append(values, rng.integers(0, top, 50, dtype=np.uint64)))
        want = [int(np.searchsorted(values, a)) if a in values else -1 for a in asked]
        assert monotone.find(coded, asked).tolist() == want
        assert monotone._search(coded, asked).tolist() == want
        assert monotone.take(coded, np.arange(len(values))).tolist() == values.tolist()


def test_language_model_probabilities(spark):
    texts = ["a b c a b c a b d", "a b c", None, "A b", *["x y z"] * 4]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    model = fit_language_model(docs, min_count=2)
    tokens = [(t or "").lower().split() + ["</s>"] for t in texts]
    counts = {w: sum(t.count(w) for t in tokens) for t in tokens for w in t}
    total, distinct = sum(counts.values()), len(counts)
    assert (model.n_tokens, model.n_words) == (total, distinct)
    got = by_id(model.score(docs))
    for i, t in enumerate(tokens):
        assert got[i].base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t))
        assert (got[i].n_tokens, got[i].n_known) == (len(t), len(t))
    # Texts seen before are likelier in context than word by word; unknown words are counted, not known.
    assert got[4].score > got[4].base_score
    new = by_id(model.score(spark.createDataFrame([(0, "a b unseen"), (1, "a b c")], DOCS)))
    assert (new[0].n_tokens, new[0].n_known) == (4, 3) and new[0].score < new[1].score


def test_passages_seen_once_or_twice_are_known_in_context(spark):
    texts = ["one two three four", "one two three four", "five six seven", "four three two one", "seven five six"]
    model = fit_language_model(spark.createDataFrame(list(enumerate(texts[:3])), DOCS))
    got = by_id(model.score(spark.createDataFrame(list(enumerate(texts)), DOCS)))
    assert got[0].base_score == pytest.approx(got[3].base_score) and got[0].score > got[3].score + 1
    assert got[2].base_score == pytest.approx(got[4].base_score) and got[2].score > got[4].score + 1


@pytest.mark.parametrize("leaf", [1, 7, 64])
def test_encoding_in_halves_equals_encoding_at_once(leaf):
    with open(rank_path(), "rb") as lines:
        ranks = lines.read()
    whole, halves = byte_bpe.ByteBpe(ranks, 1 << 30), byte_bpe.ByteBpe(ranks, leaf)
    for text in ["", "I'll  we're\n\n  x 's 't", "a" * 300, "12 345abc!?'s  \t end ", "añÉ 漢字 😀 é" * 9, " " * 50 + "x", prose(1, 60)]:
        assert halves.encode(text) == whole.encode(text)
        assert halves.decode(halves.encode(text)) == text.encode()


def test_personal_data_spans(spark):
    # Addresses and numbers are made up for the test; the card and account numbers are public test values.
    texts = [None, "", "write to ann@site.example.org, or a@b.c+d@e.f now", "host 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
             "😀 call +44 20 7946 0958!", "iban GB82 WEST 1234 5698 7654 32", "call 555-010-9999", "number 555-010-9999", "9" * 3000 + "@" + ".a" * 3000]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS))
    got = by_id(found.select("doc_id", pii.span_list(found.pii_spans).alias("spans"), pii.redact(found.text, found.pii_spans).alias("text")))
    assert [got[i].spans for i in range(9)] == [
        "", "", "email:9:29,email:34:39,email:39:45", "ip:5:15", "card:5:24", "phone:7:23", "iban:5:32", "local_phone:5:17", ""]
    assert got[4].text == "card [CARD] not 4111 1111 1111 1112" and got[5].text == "😀 call [PHONE]!" and got[0].text is None


def test_account_numbers_end_where_their_country_says(spark):
    # Public sample account numbers.
    texts = ["GB82 WEST 1234 5698 7654 32 Thanks", "DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "DE89370400440532013000 2024",
             "NO93 8601 1117 947 BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 01 BIC"]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS))
    got = by_id(found.select("doc_id", pii.redact(found.text, F.filter("pii_spans", lambda s: s["kind"] == 4)).alias("text")))
    assert [got[i].text for i in range(5)] == ["[IBAN] Thanks", "[IBAN] BIC COBADEFFXXX", "[IBAN] 2024", "[IBAN] [IBAN]", texts[4]]


def test_license_statements(spark):
    texts = [None, "", "MIT  License mit-license", "GNU General Public\nLicense", "Licensed under the Apache License, Version 2.0.",
             "Permission is hereby granted, free of all charge, to any person obtaining a copy of this software and its associated documentation files",
             "the terms of the licence of the public"]
    rows = list(enumerate(texts))
    got = by_id(scan_licenses(spark.createDataFrame(rows + rows[2:3], DOCS)))
    assert [r.start for r in got[2].phrases] == [0, 2] and got[2].n_words == 4 and len(got) == len(texts)
    assert [(r.start, r.label) for r in got[3].phrases] == [(1, "gpl")]
    assert {r.label for r in got[4].notices} == {"apache"} and {r.label for r in got[5].notices} == {"mit"}
    assert not got[6].phrases and not got[6].notices and (got[0].n_words, got[1].n_words) == (0, 0)


def test_license_notices_with_an_added_word(spark):
    texts = ["Licensed under the CC BY-NC 4.0", "It is licensed under CC BY-NC 4.0.", "licensed under a contract by 4 people"]
    got = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)))
    assert [[(n.start, n.label, round(n.cover, 2)) for n in got[i].notices] for i in range(3)] == [
        [(0, "cc-by-nc", 0.83)], [(2, "cc-by-nc", 1.0)], []]


def test_main_text_of_pages(spark):
    page = "<html><nav>Menu</nav><div class='ad'>Buy</div><article><h1>T{0} &amp; x</h1><p>On<b>e</b>  {0}<br>two<p>three<div id=comments>No</div></article><footer>F"
    plain = "<body><div class=top>Site</div><div class=story><p>Long changing text number {0} {0} {0}</p><p>more {0}</p></div><form>Find</form></body>"
    assert extract(page.format(1), content_path(infer_wrapper([page.format(i) for i in range(3)]))) == "T1 & x One 1 two three"
    assert infer_wrapper([page.format(1)]).expression().count("+") == 1
    rows = [(i, "http://a.org/x", page.format(i)) for i in range(3)] + [(3 + i, "http://b.org/", plain.format(i)) for i in range(4)] + [(7, None, None), (8, "x", "")]
    got = by_id(extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert got[2].main_text == "T2 & x One 2 two three" and got[4].main_text == "Long changing text number 1 1 1 more 1"
    assert got[7].main_text == got[8].main_text == ""


@pytest.mark.parametrize("page, text", [
    ("<body class='single no-sidebar'><article>Story</article><div class=sidebar>Links</div>", "Story"),
    ("<article>One <div class='elementor-widget-container'>two</div><div class='comment-list'>No</div></article>", "One two"),
    ("<div class=widget><article class=sponsored>Story</article></div>", "Story"),
    ("<article>Story</article><div class='related-posts'><article>Other</article></div>", "Story"),
    ("<div id=menu><main class=notice>Story</main></div><p>Rest", "Story")])
def test_names_hide_boilerplate_only(page, text):
    assert extract(page, []) == extract(page, content_path(infer_wrapper([page]))) == text


def test_text_after_very_deep_elements_is_kept():
    deep = "<div>" * 5000 + "deep<nav>No</nav><p>er</p>" + "</div>" * 5000
    assert extract(f"<div><article>One {deep}<p>two</p></article></div><div>Rest</div>", []) == "One deep er two"


def test_toxicity_ignores_which_group_is_named(spark):
    # Made-up sentences in which one group is mentioned mostly in toxic ones.
    rows = [(i, f"{prose(i, 12)} {'muslim ' if i % 2 else 'christian '}{'idiot' if i % 2 else ''}", i % 2) for i in range(200)]
    rows += [(200 + i, f"{prose(500 + i, 12)} idiot", 1) for i in range(60)] + [(300, None, 0), (301, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    probe = spark.createDataFrame([(0, "you idiot"), (1, "a muslim family"), (2, "a christian family"), (3, None)], DOCS)
    got = {r.doc_id: r.s for r in probe.select("doc_id", model.score(probe.text).alias("s")).collect()}
    assert got[0] > 0.5 > got[1] and abs(got[1] - got[2]) < 0.1 and 0 <= got[3] <= 1


def test_preference_examples_share_their_prompt(spark):
    # Made-up chat turns.
    kind = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes"), (1, 1, "assistant", "Yes"), (2, None, None, None)]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "No"), (3, 0, "user", "Q")]
    got = by_id(preference_examples(spark.createDataFrame(chosen, kind), spark.createDataFrame(rejected, kind)), "conv_id")
    one = got[1]
    assert one.prompt == "<|user|>\nHi\n" and one.chosen == "<|assistant|>\nYes\n" and one.rejected == "<|assistant|>\nNo\n"
    assert [one.chosen[s.start:s.end] for s in one.chosen_mask] == ["Yes\n"]
    assert got[2].rejected == "" and got[3].chosen == ""
