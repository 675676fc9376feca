"""Packing, the filter audit and source wording against plain Python; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedrank.llm import bpe, filter_audit, packing, source_terms

# the operators use several of these further column names themselves
DOCS = "doc_id long, text string, lang string, source string, part string, term string, row long, size long"
ODD = [None, "", " \n\t ", "word", "$ # | one", "Zwei Wörter", "日本語 😀 é", "a" * 3000, "LOUD TEXT", "x\x1cy\x85z", "abcdefgh abcdefghi abcdefgh"]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash", 1, 1) for r in rows], DOCS)


def sample(rng, n):
    """Documents with odd texts, copies, a null id, a repeated id, null sources and one source with a third of all rows."""
    words = [f"w{'abcdefghij'[k % 10] * (k // 3 + 1)}" for k in range(40)]
    texts = ODD + [" ".join(rng.choice(words) for _ in range(rng.choice([3, 30, 250]))) for _ in range(n)]
    texts += texts[::5]
    rows = [(i, t, rng.choice(["en", "de", None]), "hot" if i % 3 == 0 else rng.choice(["a", "b", None, ""])) for i, t in enumerate(texts)]
    return rows + [(None, texts[12], "en", "a"), rows[15]]


@pytest.mark.parametrize("width,most", [(64, 1024), (64, 4)])
def test_packing_loses_no_token(spark, monkeypatch, width, most):
    monkeypatch.setattr(packing, "MOST_OPEN", most)
    tokenizer = bpe.tokenizer_json("word_bpe_49k.json")
    library, rows = Tokenizer.from_str(tokenizer), sample(random.Random(2), 150)
    got = packing.pack_texts(frame(spark, rows).repartition(3), tokenizer, end_id=1, width=width).collect()
    windows, docs = defaultdict(list), defaultdict(list)
    for r in got:
        n = len(r["ids"]) // 4
        assert n and r["offset"] + n <= width
        windows[r["sequence_id"]].append((r["offset"], n))
        docs[r["id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
    sizes = []
    for pieces in windows.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        sizes.append(end)
    assert sum(s < width for s in sizes) <= 1
    count = Counter(r[0] for r in rows)
    for i, text, *_ in rows:
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(docs[i])
        assert {p[2] for p in pieces} == {len(want)} if count[i] == 1 else True
        assert sorted(x for p in pieces for x in p[1]) == sorted(want * count[i])
        if count[i] == 1:
            assert [x for p in pieces for x in p[1]] == want and [p[0] for p in pieces] == np.cumsum([0, *[len(p[1]) for p in pieces]])[:-1].tolist()


def test_sum_of_squares_keeps_levels_even():
    packer = packing.Packer(10)
    for size in (6, 6, 3):
        assert packer.add((0, 0, b"", 0), size) == []
    # two windows at level 6: the third piece goes onto one of them rather than into a new one
    assert {level: len(w) for level, w in packer.open.items() if w} == {6: 1, 9: 1}
    assert [size for size, _ in packer.add((0, 0, b"", 0), 4)[0]] == [6, 4]


def test_packing_no_rows(spark):
    assert packing.pack_texts(frame(spark, []), bpe.tokenizer_json("word_bpe_49k.json"), end_id=1).collect() == []


def brute_audit(rows, good):
    table, fails = defaultdict(list), {}
    for n, (i, text, _, source) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same = i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in rows)
        fails[n] = "".join(f for f, x in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search(r"[#$%&*|]", text)), same)) if x)
        table[source or ""].append(n)
    out = {}
    for part, members in table.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = list(members)
            for step, f in enumerate(order, 1):
                gone = [n for n in left if f in fails[n]]
                left = [n for n in left if f not in fails[n]]
                every = sum(f in fails[n] for n in members)
                total[f] += len(gone)
                out[part, "".join(order), step] = [f, len(left), len(gone), every - len(gone), sum(fails[n] == f for n in members),
                                                   sum(rows[n][0] in good for n in gone)]
        for (p, _, _), row in out.items():
            if p == part:
                row.append(total[row[0]])
    return out


@pytest.mark.parametrize("bits", [16, 2])
def test_filter_audit_equals_brute_force(spark, monkeypatch, bits):
    monkeypatch.setattr(filter_audit, "RANGE_BITS", bits)
    rows = sample(random.Random(4), 60)
    good = set(range(0, 80, 7))
    flags = filter_audit.text_filters(frame(spark, rows)).withColumn("good", filter_audit.F.col("id").isin(good))
    got = filter_audit.filter_interactions(flags, list("ABCDE"), ["good"]).collect()
    want = brute_audit(rows, good)
    assert len(got) == len(want) == 120 * 5 * 4
    assert {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in got} == want


def test_filter_audit_of_no_rows(spark):
    assert filter_audit.filter_interactions(filter_audit.text_filters(frame(spark, [])), list("ABCDE"), []).collect() == []


def test_merging_sorted_lists():
    rng = random.Random(1)
    for _ in range(50):
        lists = [np.array(sorted(rng.sample(range(60), rng.randrange(40))), np.int64) for _ in range(rng.randrange(5))]
        assert filter_audit.union_of(lists).tolist() == sorted(set().union(*map(list, lists)))


def brute_divergence(rows, least, top):
    uses, groups, docs = defaultdict(Counter), set(), defaultdict(Counter)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = {s: uses[lang, s] for k, s in groups if k == lang}
        sources[None] = sum(sources.values(), Counter())
        size = {s: sum(c[t] for t in kept) + 2 * len(kept) for s, c in sources.items()}
        p = lambda s, t: 1 + 10**9 * (sources[s][t] + 2) // size[s]
        f = lambda a, b: (a - b) ** 2 // (a + b)
        pairs = [(-sum(f(p(source, t), p(s, t)) for t in kept), s) for s in sources if s not in (None, source)]
        terms = [(-f(p(source, t), p(None, t)), t) for t in kept if sources[source][t] and p(source, t) > p(None, t)]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
            out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("cells", [250_000, 20])
def test_divergence_equals_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(source_terms, "CELLS", cells)
    monkeypatch.setattr(source_terms, "SLICE_BYTES", 3000)
    rows = sample(random.Random(6), 120) + [(999, "lonely", "fr", "a"), (998, None, "fr", "b")]
    got = source_terms.source_divergence(frame(spark, rows), least_docs=3, top=4).collect()
    assert {tuple(r) for r in got} == brute_divergence(rows, 3, 4) and len(got) == len(set(got))


def test_divergence_of_no_rows(spark):
    assert source_terms.source_divergence(frame(spark, [])).collect() == []
