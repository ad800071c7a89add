"""Text operators against brute force or exact expectations, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import remove_repeated_passages
from ticktide.llm import jaccard_join
from ticktide.llm.common import alnum_words
from ticktide.llm.decontaminate import ItemAutomaton, find_benchmark_words, remove_benchmark_text
from ticktide.llm.fingerprints import compare_versions, fingerprint_versions, paragraph_digests, with_next_text
from ticktide.llm.jaccard_join import similar_documents
from ticktide.llm.language_id import fit_languages, identify_languages
from ticktide.llm.license_scan import (
    BASE_PHRASES,
    detect,
    phrase_places,
    scan_licenses,
    signature_rules,
)
from ticktide.llm.mixing import mix_sources
from ticktide.llm.pu_learning import fit_nnpu
from ticktide.llm.quality import fit_quality, score_quality
from ticktide.llm.suffix_dedup import LENGTH, remove_repeats
from ticktide.llm.toxicity import fit_toxicity, score_toxicity
from ticktide.llm.url_filter import filter_urls

DOCS = "doc_id long, text string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


def odd_docs(spark):
    """Null, empty, repeated and very long texts, ids that are null, and a clashing column."""
    rows = [(1, None), (2, ""), (3, "one"), (3, "one"), (None, "two words"), (4, prose(9, 40_000)),
            (5, "Ünïcode text €."), (6, "for " * 500)]
    return spark.createDataFrame([(*r, 0.5) for r in rows], DOCS + ", score double")


def brute_repeats(texts, length=LENGTH):
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for b in data:
        for i in range(len(b) - length + 1):
            seen[b[i:i + length]] = seen.get(b[i:i + length], 0) + 1
    out = []
    for b in data:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        out.append(bytes(x for x, g in zip(b, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("most_contexts", [20_000, 1])
def test_repeats_go_byte_for_byte(spark, most_contexts):
    shared, other = prose(1, 120), prose(2, 90)
    texts = [prose(3, 50) + shared + prose(4, 50), shared[50:] + prose(5, 20), other + "é" + other,
             prose(6, 10) + shared[:450] + "!" + shared[451:], "ab " * 400, shared[:LENGTH - 1], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, most_contexts).collect()}
    assert [got[i] for i in range(len(texts))] == brute_repeats(texts)


def test_shorter_repeats_go_too(spark):
    shared = prose(1, 60)
    texts = [prose(3, 30) + shared[:220] + prose(4, 50), shared[10:250] + prose(5, 20), shared[:199], shared[40:]]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    for most_contexts in (20_000, 1):
        got = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, most_contexts, length=200).collect()}
        assert [got[i] for i in range(len(texts))] == brute_repeats(texts, 200)


def test_corpus_loses_passages_of_fifty_words(spark):
    passage = prose(1, 51)
    texts = [f"{prose(2, 80)} {passage} {prose(3, 80)}", f"{prose(4, 80)} {passage} {prose(5, 80)}", prose(6, 99)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark, docs, "").collect()}
    assert got == {i: t.replace(f" {passage} ", "") for i, t in enumerate(texts)}


def test_similar_documents_match_all_pairs(spark):
    rng, texts = random.Random(7), []
    for group in range(6):
        words = prose(group, 60).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = "edit%d" % rng.randrange(9)
            texts.append(" ".join(copy))
    texts += ["a b", "A  b", "", None, "solo"]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_unlike_copies_of_one_text_make_few_pairs(spark, monkeypatch):
    base, rows = prose(1, 200).split(), []
    for i in range(40):  # every copy has 10 words of its own, far apart: too few shingles remain in common
        copy = list(base)
        for k in range(10):
            copy[20 * k + (7 * i + k) % 20] = f"own{i}x{k}"
        rows.append((i, " ".join(copy)))
    counts, open_pairs = [], jaccard_join._open_pairs

    def counted(entries):
        pairs = open_pairs(entries)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_open_pairs", counted)
    got = similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert all(r.component_id == r.doc_id for r in got)
    assert counts[0] <= len(rows)


def test_benchmark_words_match_windows(spark):
    rng, items = random.Random(3), [prose(20, 25), prose(21, 10), "short item", "", None]
    parts = [items[0][30:110], items[1], "Short, ITEM!", prose(22, 12), "item"]
    texts = [" ".join(rng.sample(parts, 3)) for _ in range(12)] + [None, ""]
    want = {}
    for i, text in enumerate(texts):
        w = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        hit, found = set(), set()
        for k, item in enumerate(items):
            x = (item or "").split()
            for s in range(max(1, len(x) - 9) if x else 0):
                window = x[s:s + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(k))
        want[i] = (len(w), len(hit), sorted(found))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for most in (2_000_000, 12):  # one automaton, and several
        got = {r.doc_id: (r.n_words, sum(s.last - s.first + 1 for s in r.spans), list(r.items))
               for r in find_benchmark_words(docs, benchmark, max_words=most).collect()}
        assert got == want
    kept = {r.doc_id: r.text for r in remove_benchmark_text(docs, benchmark, max_coverage=1).collect()}
    assert all("short" not in (t or "").lower() for t in kept.values())


def test_benchmark_scan_of_one_repeated_word_stays_linear():
    automaton = ItemAutomaton(10).build([[b"x"] * 3000, [b"x"] * 3, [b"y", b"x"]])
    started = time.process_time()
    assert automaton.scan([b"x"] * 100_000 + [b"y"]) == ([(0, 99_999)], {0, 1})
    assert time.process_time() - started < 10  # a walk along the links takes minutes


def test_fingerprints_find_shared_paragraphs(spark):
    texts = {i: ". ".join(prose(100 * i + k, 4) for k in range(12)) for i in range(5)} | {7: "", 8: None}
    texts[9] = texts[0]
    got = {r.doc_id: r for r in fingerprint_versions(
        spark.createDataFrame(list(texts.items()), DOCS)).collect()}
    order = sorted(texts, reverse=True)
    for i, doc in enumerate(order):
        text, after = texts[doc] or "", texts[order[(i + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        sets = [{p for p in re.split(r"[.] *", t) if p} for t in (text, edited, after)]
        near = [len(sets[0] & s) / len(sets[0] | s) if sets[0] | s else 1.0 for s in sets[1:]]
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert [got[doc].near_edited, got[doc].near_next] == pytest.approx(near)
    assert got[0].fingerprint == got[9].fingerprint != got[1].fingerprint


def test_fingerprints_see_kept_half_without_sentence_marks(spark):
    rng = random.Random(8)
    texts = [prose(70, 60), "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(300)), prose(71, 25),
             "".join(chr(rng.randrange(0x0E01, 0x0E2F)) for _ in range(300)), "again " * 60, prose(72, 400)]
    got = fingerprint_versions(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert len(got) == len(texts) and all(r.near_edited > 0.1 for r in got)
    assert all(r.near_next == 0 for r in got)


@pytest.mark.parametrize("ids", [
    [*range(5000), 1 << 62], [i * (1 << 51) - (1 << 63) for i in range(4096)], [f"d{i * i}" for i in range(3000)],
    [7] * 50 + [None, None, 3]])
def test_next_text_for_ids_of_any_spread_and_type(spark, ids):
    kind = "string" if isinstance(ids[0], str) else "long"
    docs = [(doc, f"text {i}") for i, doc in enumerate(ids)]
    got = with_next_text(spark.createDataFrame(docs, f"doc_id {kind}, text string"), 100).collect()
    known = sorted((d for d in docs if d[0] is not None), reverse=True)
    order = known + sorted((d for d in docs if d[0] is None), key=lambda d: d[1], reverse=True)
    after = {text: order[(i + 1) % len(order)][1] for i, (_, text) in enumerate(order)}
    assert {r.text: r.next for r in got} == after and len(got) == len(docs)
    sizes = Counter(r.part for r in got)
    assert max(sizes.values()) < 400 and len(sizes) >= len(set(ids)) // 400


def test_differing_paragraphs_are_recovered(spark):
    kept, old, new = ([prose(k + i, 4) for i in range(n)] for k, n in ((300, 40), (400, 5), (500, 150)))
    rows = [(1, ". ".join(old + kept), ". ".join(kept + new)), (1, "same", "same"), (2, None, "one"),
            (2, None, "one"), (3, "", None)]
    got = compare_versions(spark.createDataFrame(rows, "doc_id long, old string, new string")).collect()
    one = spark.createDataFrame([(". ".join(old), ". ".join(new), "one")], "old string, new string, one string")
    # A blank before a paragraph isn't part of it.
    want = one.select(*[paragraph_digests(one[c]).alias(c) for c in one.columns]).first()
    assert sorted((r.doc_id, sorted(r.removed), sorted(r.added)) for r in got) == sorted([
        (1, sorted(want.old), sorted(want.new)), (1, [], []), (2, [], want.one), (3, [], [])])


def test_sketches_that_cannot_be_peeled_are_compared(spark, monkeypatch):
    monkeypatch.setattr("ticktide.llm.fingerprints.TRIES", ((3, 8), (3, 9)))
    monkeypatch.setattr("ticktide.llm.fingerprints._PER_SKETCH", 50)
    texts = [". ".join(prose(k + i, 4) for i in range(20)) for k in (600, 610)]
    got = compare_versions(spark.createDataFrame([(1, *texts)], "doc_id long, old string, new string")).first()
    assert (len(got.removed), len(got.added)) == (10, 10)


def test_mix_meets_targets(spark):
    rows = [(i, "x " * (i % 40 + 1), "abc"[i % 3]) for i in range(1200)] + [(2000, None, None)]
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    got = mix_sources(docs).collect()
    total = sum(r.size for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert sum(r.taken for r in got if r.source == source) == pytest.approx(target, rel=0.01)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    assert sorted(got, key=str) == sorted(mix_sources(docs).collect(), key=str)


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/en/", "block"),
                                   ("www.a.com", "/en/", "allow")],
                                  "host string, path string, verdict string")
    urls = {"http://x.A.com/en/1?q": ("a.com/en/", "block"), "https://www.a.com/en/": ("www.a.com/en/", "allow"),
            "http://b.com/en": ("com/", "allow"), "http://a.com": (None, "allow"),
            "http://ba.com/en/": ("com/", "allow"), "a.com/en/": (None, "allow"), None: (None, "allow")}
    rows = [(u,) for u in urls] + [(f"http://h{i}.org/{i}",) for i in range(300)]
    got = {r.url: (r.rule, r.verdict) for r in filter_urls(
        spark.createDataFrame(rows, "url string"), rules).collect()}
    assert {u: got[u] for u in urls} == urls
    assert all(v == (None, "allow") for u, v in got.items() if u not in urls)


def test_license_rules(spark):
    texts = ["Licensed under the GNU General Public License, version 3.", "the MIT license. MIT License",
             "nothing here", None]
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.labels, r.score)
           for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert got == {0: (1, 3, 3, "gpl,gpl-3", 1.0), 1: (2, 1, 3, "mit", 0.25), 2: (0, None, None, "", 0.0),
                   3: (0, None, None, "", 0.0)}


@pytest.mark.parametrize(("text", "label"), [
    ("GPLv2", "gpl-2"), ("GNU GPLv3+", "gpl-3"), ("under LGPLv2.1 or later", "lgpl-2.1"), ("LGPLv3", "lgpl-3"),
    ("AGPL3", "agpl-3"), ("MPLv2.0", "mpl-2.0"), ("Apache License v2.0", "apache-2.0"), ("GPL v3", "gpl-3"),
    ("Apache License, Version 2.0", "apache-2.0"), ("gplv25", None)])
def test_license_versions_joined_to_v_or_name(text, label):
    found = detect(alnum_words(text.encode()), signature_rules())
    assert [r.label for _, _, r in found] == ([label] if label else [])


@pytest.mark.parametrize(("text", "label"), [
    ("// SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: GPL-3.0-or-later", "gpl-3"),
    ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"), ("Apache-2.0", "apache-2.0"), ("MIT licence", "mit"),
    ("the Apache 2.4 server", None), ("https://creativecommons.org/licenses/by-sa/4.0/deed.de", "cc-by-sa-4.0"),
    ("creativecommons.org/publicdomain/zero/1.0/", "cc0-1.0"), ("http://www.gnu.org/licenses/gpl-3.0.html", "gpl-3"),
    ("http://www.apache.org/licenses/LICENSE-2.0", "apache-2.0"), ("https://opensource.org/license/mit/", "mit"),
    ("version 2 of the GNU General Public License", "gpl-2"),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
     "either version 2.1 of the License, or (at your option) any later version", "lgpl-2.1"),
    ("Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote "
     "products derived from this software", "bsd-3-clause"), ("a foundation of zlib and spdx", None)])
def test_licenses_in_tags_links_and_notices(text, label):
    found = detect(alnum_words(text.encode()), signature_rules())
    assert [r.label for _, _, r in found] == ([label] if label else [])


def test_licenses_in_long_texts_match_brute_force():
    rng, rules = random.Random(4), signature_rules()
    parts = ["licensed under the", "gnu general public license", "gpl", "version 3", "apache license",
             "2 0", "cc by", "cc by sa", "4 0", "mit license", "lesser", "word"]
    words = " ".join(rng.choices(parts, k=3000)).encode().split()
    text = b" " + b" ".join(words) + b" "
    found = sorted(((m.start(), m.end(), r) for r in rules for m in r.pattern.finditer(text)),
                   key=lambda d: (-d[2].priority, d[0] - d[1], d[0]))
    kept = []
    for one in found:
        if not any(a <= one[0] and one[1] <= b for a, b, _ in kept):
            kept.append(one)
    assert detect(words, rules) == kept

    places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.encode().split()]
    assert phrase_places(words, BASE_PHRASES) == places


def test_languages_of_pages(spark):
    texts = [(i, prose(i, 80) if i % 2 else prose(i, 80).translate(str.maketrans("abcdefgh", "stuvwxyz")),
              "aa" if i % 2 else "bb") for i in range(20)]
    model = fit_languages(spark.createDataFrame(texts, DOCS + ", lang string"))
    pages = [(i, f"http://h.org/{i}", f'<html lang="bb"><script>x</script><p>{prose(50 + i, 60)}</p>')
             for i in range(4)] + [(9, None, None)]
    got = {r.page_id: r.lang for r in identify_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert set(got) == {0, 1, 2, 3, 9} and [got[i] for i in range(4)] == ["aa"] * 4


def test_rare_languages_are_known(spark):
    texts = [(i, prose(i, 5), "aa" if i % 2 else "bb") for i in range(3000)]
    texts += [(None, "xyz zyx yxz", "cc"), (3001, "pqr rqp qpr", "dd"), (3002, None, "ee"), (3003, "x", None)]
    model = fit_languages(spark.createDataFrame(texts, DOCS + ", lang string"), most=20)
    assert model.languages == ["aa", "bb", "cc", "dd"]
    page = [(1, "http://h.org/", '<html lang="cc"><p>xyz zyx yxz xyz zyx</p>')]
    got = identify_languages(spark.createDataFrame(page, "page_id long, url string, html string"), model).first()
    assert (got.declared, got.lang) == ("cc", "cc")


def test_classifiers_separate_held_out_texts(spark):
    # Made-up insults mark the toxic texts, shouting the poor ones.
    rows = [(i, prose(i, 60) + (" zzfool zzclod" if i % 4 == 0 else ""), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], DOCS)
    model = fit_toxicity(docs.filter("doc_id < 300"), docs.filter("doc_id < 300 AND doc_id % 4 = 0"), 0.25)
    got = score_toxicity(docs.filter("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in got)
    docs = spark.createDataFrame([(i, t.upper() if bad else t) for i, t, bad in rows], DOCS)
    quality = fit_quality(docs.filter("doc_id < 300"), docs.filter("doc_id < 300 AND doc_id % 4 != 0"), 0.75)
    got = score_quality(docs.filter("doc_id >= 300"), quality).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in got)


def test_fit_does_not_depend_on_row_order():
    rng = np.random.default_rng(5)
    good, mixed = rng.normal(0.5, 1, (500, 6)), rng.normal(0, 1, (900, 6))
    assert fit_nnpu(good[::-1], mixed[::-1], 0.4) == pytest.approx(fit_nnpu(good, mixed, 0.4), abs=1e-10)


def test_odd_and_empty_tables(spark):
    odd = odd_docs(spark)
    sourced = odd.selectExpr("doc_id", "text", "score", "cast(null as string) AS source")
    benchmark = spark.createDataFrame([(None, None)], "item_id long, text string")
    none = odd.filter("doc_id < 0")
    for docs in (odd, odd.limit(0)):
        model, style = fit_toxicity(docs, none, 0.1), fit_quality(docs, none, 0.9)
        results = [remove_repeats(docs), similar_documents(docs), find_benchmark_words(docs, benchmark),
                   fingerprint_versions(docs), scan_licenses(docs), score_toxicity(docs, model),
                   score_quality(docs, style)]
        assert [r.count() for r in results] == [docs.count()] * len(results)
    assert mix_sources(sourced).count() == 8 and mix_sources(sourced.limit(0)).count() == 0
