"""Repeated passages, aligned tokenizers and target resampling, against plain versions. All texts are made up."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from spendcat.llm import alignment, passages, resampling

ODD_TEXTS = [None, "", " \n\t ", "word", "a b " * 300, "x" * 50_000, "é漢🙂 <|endoftext|> </s> \x1c ok", " " * 2000 + "a▁b", "\xa0　x"]


def frame(spark, texts):
    """Texts with ids, one repeated row, and columns whose names the operators use themselves."""
    rows = [(i, t, "keep", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, places string, n_words int")


def test_a_cover_aligns_any_two_places():
    differences = {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER}
    assert differences == set(range(passages.PERIOD))


def test_repeated_passages_equal_counting_all_windows(spark):
    pick = random.Random(7)
    shared = [" ".join(f"s{pick.randrange(90)}" for _ in range(n)) for n in (22, 34, 35, 36, 80)]
    fresh = lambda: " ".join(f"w{pick.randrange(10**6)}" for _ in range(pick.randrange(30)))
    texts = [f"{fresh()} {pick.choice(shared)} {fresh()} {pick.choice(shared)}\n{fresh()}" for _ in range(60)] + ODD_TEXTS
    docs = frame(spark, texts)
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in [*texts, texts[-1]]]
    count = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    rows = passages.drop_repeated_passages(docs).collect()
    assert len(rows) == len(words)
    for row in rows:
        w = words[row.doc_id]
        covered = {j for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert (row.n_words, row.n_removed, row.places) == (len(w), len(covered), "keep")
        assert row.kept_text == " ".join(x for j, x in enumerate(w) if j not in covered)
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0


def test_every_window_of_a_copy_is_repeated(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (2, text), (3, text[:-4]), (4, " ".join(text.split()[:30]))], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in passages.drop_repeated_passages(docs).collect()} == {1: 40, 2: 40, 3: 39, 4: 0}


@pytest.fixture(scope="module")
def tokenizer_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("broadcast", [0, 10**6])
def test_alignment_equals_walking_both_token_lists(spark, tokenizer_files, monkeypatch, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    pick = random.Random(8)
    parts = ["th", "e", " ", "  ", "\n", "'s", "ß", "漢", "🙂", "12", "!", "aaaa", "Zq", "и"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(60)] + ODD_TEXTS
    byte_level = Tokenizer.from_file(tokenizer_files[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_files[1])
    sides = alignment.BytePairTokens(open(tokenizer_files[0], encoding="utf-8").read()), alignment.PieceTokens(open(tokenizer_files[1], "rb").read())

    def groups(text):
        ids = [byte_level.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
        data = [[side.bytes_of[i] for i in x] for side, x in zip(sides, ids, strict=True)]
        if not text or any(b"".join(d) != f" {text}".encode() for d in data):
            return []
        ends = [[sum(map(len, d[: i + 1])) for i in range(len(d))] for d in data]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        return [[[i for i, e in zip(x, end, strict=True) if low < e <= high] for x, end in zip(ids, ends, strict=True)] for low, high in zip([0, *cuts], cuts)]

    expected = [groups(t) for t in [*texts, texts[-1]]]
    links = [Counter((a, b) for left, right in g for a in left for b in right) for g in expected]
    n_docs = Counter(pair for per_text in links for pair in per_text)
    most = {a: max(n for (x, _), n in n_docs.items() if x == a) for a, _ in n_docs}
    rows = alignment.with_link_support(alignment.align_texts(frame(spark, texts), *tokenizer_files)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        own, pairs = expected[row.doc_id], links[row.doc_id]
        assert row.token_groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own))
        best = sum(n for p, n in pairs.items() if n_docs[p] == most[p[0]])
        assert (row.n_links, row.n_best, row.count_sum) == (pairs.total(), best, sum(n * n_docs[p] for p, n in pairs.items()))


def test_checksums_of_joined_words():
    pick = random.Random(9)
    texts = [" ".join(pick.choice(["a", "Été", "x" * pick.randrange(1, 3000), "42", "-"]) for _ in range(30)) for _ in range(5)]
    for text, (n, buckets) in zip(texts, resampling.feature_buckets(texts), strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        features = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        assert n == len(words) and buckets.tolist() == [zlib.crc32(f.encode()) % 10_000 for f in features]


def test_drawn_documents_resemble_the_target(spark):
    pick = random.Random(10)
    make = lambda words: " ".join(pick.choices(words, k=40))
    texts = [make("alpha beta gamma".split()) for _ in range(50)] + [make("one two three".split()) for _ in range(150)] + ODD_TEXTS
    target = spark.createDataFrame([("alpha beta gamma " * 50,), (None,)], "text string")
    rows = resampling.draw_like_target(frame(spark, texts), target).collect()
    drawn = sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])
    able = [r for r in rows if len(re.findall(r"\w+", texts[r.doc_id] or "")) >= 20]
    assert len(rows) == len(texts) + 1 and [r["rank"] for r in drawn] == list(range(1, len(able) * 25 // 100 + 1))
    assert [(r.score, r.doc_id) for r in drawn] == [(r.score, r.doc_id) for r in sorted(able, key=lambda r: (-r.score, r.doc_id))[: len(drawn)]]
    assert sum(r.doc_id < 50 for r in drawn) >= 40
    for r in rows:
        h = int(hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()[:8], 16)
        assert r.score == r.weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    assert resampling.draw_like_target(frame(spark, texts).limit(0), target).count() == 0
