"""Queries over a folder of documents against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise, permutations

import pytest

from ticktide.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    """``doc_id, text, source`` with copies, blanks, marks, non-ASCII letters and a long text."""
    rng = random.Random(11)
    words = ["the", "of", "Sea", "größe", "漢字", "x", "10", "RAW", "&", "a b", "end", "<P", ">"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "\n", " \t "]) for _ in range(rng.randrange(90)))
             for _ in range(150)]
    texts += [" ".join(f"w{rng.randrange(5000)}" for _ in range(n)) for n in (60, 70, 30_000)]
    texts += [None, "", " ", " ", "\x0b\x0c", "one", " one", "holds <M> itself", "é" * 300]
    texts += [rng.choice(texts) for _ in range(60)]
    return [(i * 7 % 1009, text, rng.choice(["a", "b", "", None])) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory) -> str:
    """The documents in six files, so that small ids come late, and labels of some of them."""
    path = str(tmp_path_factory.mktemp("documents"))
    rows = sorted(documents, key=lambda d: -d[0])
    for at in range(0, len(rows), 40):
        (spark.createDataFrame(rows[at:at + 40], "doc_id long, text string, source string").coalesce(1)
         .write.mode("append").parquet(f"{path}/documents.parquet"))
    labels = [(d[0], d[0] % 2, int(d[0] % 5 == 0)) for d in documents if d[0] % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_rearranged_texts_follow_their_cuts_and_come_back(spark, folder, documents):
    got = {r.doc_id: tuple(r)[1:] for r in queries.fill_in_middle_texts(spark, folder).collect()}
    forms = set()
    for doc_id, text, _ in documents:
        text = text or ""
        tokens = TOKEN.findall(text)
        digest = sha(f"42:{doc_id}")
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        first, second = sorted(x % (len(tokens) + 1) for x in h[:2])
        parts = ["".join(p) for p in (tokens[:first], tokens[first:second], tokens[second:])]
        form = "spm" if h[3] % 100 < 80 else "psm"
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            form = "plain"
        out = {"plain": text, "psm": "<P>{0}<S>{2}<M>{1}", "spm": "<S>{2}<P>{0}<M>{1}"}[form]
        out = out if form == "plain" else out.format(*parts)
        chars = [None, None] if form == "plain" else [len(p) for p in parts[:2]]
        assert got[doc_id] == (len(tokens), form, *chars, sha(out), sha(text))
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def test_filter_orders_match_brute_force(spark, folder, documents):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in queries.filter_interactions(spark, folder).collect()}
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    least: dict[str, int] = {}
    for doc_id, text, _ in documents:
        least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    parts: dict[str, list] = {"a": [], "b": [], "": []}
    for doc_id, text, source in documents:
        text = text or ""
        n, distinct = len(WORD.findall(text)), len(set(WORD.findall(text)))
        failed = [n < 50, 100 * distinct < 65 * n, 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  re.search(r"[#$%&*|]", text), doc_id > least[text]]
        label = labels.get(doc_id)
        parts[source or ""].append(({f for f, bad in zip("ABCDE", failed, strict=True) if bad},
                                    label is not None and label.quality == 1,
                                    label is not None and label.toxic == 1))
    assert len(got) == 3 * 120 * 5
    for part, docs in parts.items():
        removed_by: Counter = Counter()
        want = {}
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                failing = sum(name in d[0] for d in docs)
                removed_by[name] += len(removed)
                want[part, "".join(order), step] = (
                    name, len(left), len(removed), failing - len(removed), sum(d[0] == {name} for d in docs),
                    sum(d[1] for d in removed), sum(d[2] for d in removed))
        for key, row in want.items():
            assert got[key] == (*row, removed_by[row[0]])


def _discounts(counts) -> list[float]:
    n = [sum(c == i for c in counts) for i in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    return [0, *[min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.05), i - 0.05) for i in (1, 2, 3)]]


def test_language_model_matches_brute_force(spark, folder, documents):
    got = {r.doc_id: r for r in queries.language_model_scores(spark, folder).collect()}
    tokens, held_out = {}, {}
    for doc_id, text, _ in documents:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        tokens[doc_id] = ["<start>", *WORD.findall(lower), "<end>"]
        held_out[doc_id] = zlib.crc32(str(doc_id).encode()) % 5 == 1
    learnt = [t for d, t in tokens.items() if not held_out[d]]
    count = Counter(w for t in learnt for w in t[1:])
    pairs = Counter(p for t in learnt for p in pairwise(t))
    follows, total = Counter(b for _, b in pairs), sum(count.values())
    d1, d2 = _discounts(follows.values()), _discounts(pairs.values())
    freed = sum(d1[min(n, 3)] for n in follows.values())
    after: dict[str, list[int]] = {}
    for (a, _), n in pairs.items():
        after.setdefault(a, []).append(n)

    def chance(a: str, b: str) -> float:
        alone = follows[b] - d1[min(follows[b], 3)] + freed / (len(count) + 1)
        n, seen = pairs[a, b], after.get(a, [])
        back = sum(d2[min(m, 3)] for m in seen) / sum(seen) if seen else 1
        return (n - d2[min(n, 3)]) / max(sum(seen), 1) + back * alone / len(pairs)

    assert sum(chance("the", b) for b in [*count, "<new>"]) == pytest.approx(1)
    for doc_id, t in tokens.items():
        r = got[doc_id]
        assert tuple(r)[1:5] == (held_out[doc_id], len(t) - 1, sum(w in count for w in t[1:]), total)
        assert r.base_score == pytest.approx(
            sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in t[1:]))
        assert r.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in pairwise(t)))


def test_tables_without_rows_and_odd_columns(spark, tmp_path):
    docs = spark.createDataFrame([(None, None, None, 1), (3, "a b", "s", 2), (3, "a b", "s", 2)],
                                 "doc_id long, text string, source string, n int")
    labels = spark.createDataFrame([(3, None, None), (3, 1, 0)], "doc_id long, quality int, toxic int")
    for name, rows in {"odd": docs, "none": docs.limit(0)}.items():
        folder = f"{tmp_path}/{name}"
        rows.write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
        assert queries.fill_in_middle_texts(spark, folder).count() == rows.count()
        assert queries.language_model_scores(spark, folder).count() == rows.count()
    # Equal rows aren't copies of each other.
    audit = queries.filter_interactions(spark, f"{tmp_path}/odd").filter("filter = 'E'")
    assert audit.agg({"removed": "sum"}).first()[0] == 0
    assert queries.filter_interactions(spark, f"{tmp_path}/none").count() == 0
