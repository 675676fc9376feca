"""Near-duplicate texts, BPE, token files and mixing against plain Python; all texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedrank.llm import bpe, mixing, near_text, token_files
from feedrank.session import new_work_dir

DOCS = "doc_id long, text string, source string, id string, grp long"
ODD = [None, "", " \n\t ", "word", "two words", "Zwei Wörter", "İstanbul ΣΑΣ 日本語 😀 é", "a" * 3000, "don't I'LL 12½ _x_ <|endoftext|>b", "a\x1cb\x85c"]


def frame(spark, rows):
    """Documents with two further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "clash", 1) for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.tokenizer_json("word_bpe_49k.json")


def edited(words, rng, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def brute_components(texts, width, percent):
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = least
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize("block", [near_text.GROUP, 16])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_text, "GROUP", block)  # small blocks send the large group through all three comparisons
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = [(k, edited(base, rng, rng.randrange(5))) for k in range(90)]
    texts += [(100 + k, edited([f"v{k}x{j}" for j in range(40)], rng, 1)) for k in range(10) for _ in range(1)]
    texts += [(200 + k, texts[k % 7][1].upper()) for k in range(20)] + [(300 + k, t) for k, t in enumerate(ODD)]
    got = near_text.near_duplicates(frame(spark, [(i, t, "s") for i, t in texts]), width=3, percent=85).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == brute_components(texts, 3, 85)


def test_near_duplicates_of_no_rows(spark):
    assert near_text.near_duplicates(frame(spark, [])).collect() == []


def test_bpe_equals_the_library(spark, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    got = bpe.encode_texts(frame(spark, [(i, t, None) for i, t in enumerate(ODD)] + [(0, "again", None)]), tokenizer).collect()
    assert len(got) == len(ODD) + 1
    for row in got[:-1]:
        ids = library.encode(ODD[row["id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_words_with_letters_of_other_blocks_or_unusual_spaces_equal_the_library(tokenizer):
    texts = ["\u023ab the \u023e", "a \x1ccat\x85the\xa0dog", "<|ENDOFTEXT|> CAT", "the cat", None, ""]
    library = Tokenizer.from_str(tokenizer)
    for encoder in (token_files._encoder(tokenizer), bpe.WordBpe(tokenizer).encoder):
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_merging_takes_the_leftmost_lowest_rank():
    ranks, merged = {1 << 20 | 1: 0, 2 << 20 | 1: 1}, [2, 3]
    assert bpe.merge([1] * 5, ranks, merged) == [2, 3]
    table = bpe.MergeTable([(1, 1), (2, 1)], merged)
    rng = np.random.default_rng(1)
    rows = rng.integers(1, 3, (200, 16))
    for row, out in zip(rows, table.merge_rows(rows.copy())):
        assert out[out >= 0].tolist() == bpe.merge(row.tolist(), ranks, merged)


def test_token_files_round_trip(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 500)
    library, path = Tokenizer.from_str(tokenizer), new_work_dir(spark, "tokens")
    texts = {3 * i: t for i, t in enumerate(ODD + ["the cat"] * 40)}
    token_files.write_token_files(frame(spark, [(i, t, None) for i, t in texts.items()]), path, tokenizer, end_id=1)
    every, start = [], {}
    for i in sorted(texts):
        start[i] = len(every)
        every += library.encode(texts[i] or "", add_special_tokens=False).ids + [1]
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r["id"] for r in got] == sorted(texts)
    assert {r["id"]: r["start"] for r in got} == start
    assert zlib.crc32(b"".join(r["ids"] for r in got)) == zlib.crc32(np.array(every, "<u4").tobytes())
    found = sorted(r["place"] for r in token_files.find_token(spark, path, 1).collect())
    assert found == [i for i, x in enumerate(every) if x == 1]


def test_wavelet_matrix_lookups():
    rng = np.random.default_rng(0)
    for n, kinds in ((1, 1), (0, 1), (3000, 300), (700, 60_000)):
        ids = rng.integers(0, kinds, n).astype(np.uint32)
        m = token_files.WaveletMatrix.of(ids)
        assert (m.ids() == ids).all() and m.count(70_000) == 0
        for i in rng.integers(0, n, 10).tolist() if n else ():
            token = int(ids[i])
            assert m[i] == token and m.count(token, i) == (ids[:i] == token).sum()
            assert (m.places(token) == np.flatnonzero(ids == token)).all()


def test_mixing_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randrange(1, 60), "big" if i % 3 else rng.choice(["a", "b", None])) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", "empty")]
    got = mixing.mix_sources(frame(spark, rows)).collect()
    again = mixing.mix_sources(frame(spark, rows[::-1])).collect()
    assert len(got) == len(rows) and sorted((r["id"], r["taken"]) for r in got) == sorted((r["id"], r["taken"]) for r in again)
    sizes, targets, taken = {}, {}, {}
    for r in got:
        assert 0 <= r["copies"] <= 2
        sizes[r["source"]], targets[r["source"]] = r["source_size"], r["target"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 60 for s in targets)
    assert targets["empty"] == 0 and sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    # the level that the uncapped sources share
    weights = dict(zip(["a", "b", "big", "empty", None], (3, 1, 2, 3, 1)))
    free = {s: targets[s] / weights[s] for s in targets if targets[s] < 2 * sizes[s] - 1e-6}
    assert len({round(x, 3) for x in free.values()}) == 1
    assert all(2 * sizes[s] / weights[s] <= min(free.values()) + 1e-6 for s in targets if s not in free)


def test_tokenizer_folder_is_an_argument():
    assert bpe.tokenizer_json("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])
