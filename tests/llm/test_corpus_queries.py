"""Every column of the corpus queries over a small table, against plain Python. All texts are made up."""

import hashlib
import os
import random
import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from spendcat.llm import queries

WORD = r"[^\x20\x09-\x0D]+"


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The folder of a documents table, and its texts by doc_id. Numbers, addresses and cards are invented."""
    pick = random.Random(21)
    parts = [
        "the", "The", "ÉCLAIR", "éclair", "pump", "#", "$5|", "<b>", "\n", "\n", "\n\n", "\t", "\xa0", "🙂", "a.b@x.example.com",
        "me@host", "10.0.0.255", "999.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (407) 555-7710", "+12",
        "one two three four five six\n", "12 34",
    ]
    texts = [" ".join(pick.choices(parts, k=pick.randrange(60))) for _ in range(150)]
    texts += [None, "", " \n ", "word", "a b " * 2000, "same line\n" * 5, texts[3], "x" * 30_000]
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    return folder, [t or "" for t in texts]


def by_id(found, texts):
    rows = sorted(found.collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    return rows


def test_fingerprints(spark, tables):
    folder, texts = tables
    lower = str.maketrans(ascii_uppercase, ascii_lowercase)
    for row, text in zip(by_id(queries.near_duplicate_documents(spark, folder), texts), texts, strict=True):
        words = re.findall(WORD, text.translate(lower))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.fingerprint == f"{bits:016x}" and row.component_id <= row.doc_id


def test_quality_counts(spark, tables):
    folder, texts = tables
    for row, text in zip(by_id(queries.documents_by_quality_rules(spark, folder), texts), texts, strict=True):
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        starts = {}
        for i in range(len(words) - 4):
            starts.setdefault(tuple(words[i : i + 5]), []).append(i)
        repeated = {i + j for places in starts.values() if len(places) > 1 for i in places for j in range(5)}
        counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def passes_luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_digests(spark, tables):
    folder, texts = tables
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    for row, text in zip(by_id(queries.personal_data_in_documents(spark, folder), texts), texts, strict=True):
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text) if valid(m[0])] for k, (p, valid) in kinds.items()}
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(map(len, spans.values()))
        assert row.base_sha256 == sha256(",".join(s for found in spans.values() for s in found))
        assert set(row.spans.split(",")) >= {s for found in spans.values() for s in found}


def test_token_digests(spark, tables):
    folder, texts = tables
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row, text in zip(by_id(queries.encoded_documents(spark, folder), texts), texts, strict=True):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded))
