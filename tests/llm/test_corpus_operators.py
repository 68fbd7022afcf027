"""Operators that compare rows with each other, against brute force. All texts are made up."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendcat.llm import backoff, quotations, revisits, simhash


def texts_with_copies(seed):
    """Random texts, near copies of some, exact copies, and texts without words."""
    pick = random.Random(seed)
    texts = [" ".join(f"w{pick.randrange(500)}" for _ in range(150)) for _ in range(150)]
    texts += [t.replace(" w1", " v1", 1) for t in texts[:60]] + texts[:20] + [None, "", "  ", "Two Words", "two words"]
    return list(enumerate(texts))


@pytest.mark.parametrize("bucket_rows", [500, 3])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rows = texts_with_copies(1)
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    group = {i: i for i, _ in rows}
    for a, _ in rows:
        for b in range(a):
            if ((got[a].fingerprint ^ got[b].fingerprint) & (2**64 - 1)).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert got[230].fingerprint == got[231].fingerprint == 0


def test_near_duplicates_of_nothing(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_backoff_scores_equal_counting(spark):
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choices("abcdefgh", k=pick.randrange(60)))) for i in range(200)] + [(200, None), (201, "")]
    rows += [(202 + i, t) for i, (_, t) in enumerate(rows[:30])] + [(240, "one"), (241, "one  two\n")]  # copies and short texts
    words = {i: (t or "").split() for i, t in rows}
    counts = Counter(tuple(w[i : i + n]) for w in words.values() for n in (1, 2, 3) for i in range(len(w) - n + 1))
    total = sum(map(len, words.values()))

    def score(w, at):
        for n in range(min(3, at + 1), 0, -1):
            gram, penalty = tuple(w[at - n + 1 : at + 1]), math.log(0.4) * (min(3, at + 1) - n)
            if n == 1:
                return penalty + math.log(counts[gram] / total)
            if counts[gram] > 1:
                return penalty + math.log(counts[gram] / counts[gram[:-1]])

    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("gram", F.lit("a clashing name"))
    scored = backoff.score_documents(docs).collect()
    assert sorted(r.doc_id for r in scored) == [i for i, _ in rows]
    assert backoff.score_documents(docs.limit(0)).count() == 0
    for row in scored:
        w = words[row.doc_id]
        assert row.n_words == len(w) and row.log_score == pytest.approx(sum(score(w, i) for i in range(len(w))), abs=1e-6)


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://www.A.example/x?b=2&a=1#top", "2024-01-01 00:00:00", "response", "d1", {"etag": "1", "content-type": "text/html"}),
        (2, "https://a.example:443/x/?a=1&b=2", "2024-01-01 00:10:00", "revisit", "d1", {"etag": "1", "content-length": "0", "date": "now"}),
        (3, "http://a.example/x?a=1&b=2", "2024-03-01 00:00:00", "response", "d2", {"etag": "2"}),
        (4, "http://a.example/x?a=1&b=2", "2024-03-05 00:00:00", "revisit", "d1", None),
        (5, "http://a.example/x?a=1&b=2", "2023-12-01 00:00:00", "revisit", "d1", {}),
        (6, None, None, "revisit", None, None),
    ]
    captures = spark.createDataFrame(rows, "record_id int, url string, at string, kind string, payload_digest string, headers map<string,string>")
    got = {r.record_id: r for r in revisits.resolve_revisits(captures.selectExpr("*", "timestamp(at) captured_at")).collect()}
    assert {i: (r.origin_id, r.status) for i, r in got.items()} == {
        2: (1, "resolved"), 4: (3, "changed"), 5: (None, "missing"), 6: (None, "missing"),
    }
    assert got[2].headers == {"etag": "1", "content-type": "text/html", "date": "now"}


def test_revisits_equal_looking_at_every_response(spark):
    pick = random.Random(13)
    rows = [
        (pick.randrange(60), pick.choice(["http://a.example/", "https://a.example", "http://b.example", None]),
         pick.choice([None, *(1_700_000_000 + 900 * i for i in range(12))]), pick.choice(["response", "revisit"]),
         pick.choice(["d1", "d2", None]), pick.choice([None, {}, {"etag": "1"}, {"etag": "2"}]))
        for _ in range(150)
    ]
    rows += rows[:40]  # repeated rows
    schema = "record_id int, url string, at long, kind string, payload_digest string, headers map<string,string>"
    captures = spark.createDataFrame(rows, schema).withColumn("captured_at", F.timestamp_seconds("at"))

    def expected(row):
        _, url, at, _, digest, headers = row
        site = lambda u: u and u.split("//")[1].strip("/")
        earlier = [r for r in rows if r[3] == "response" and r[1] and r[2] and url and at and site(r[1]) == site(url) and r[2] < at]
        if not earlier:
            return None, "missing"
        order = lambda r: (r[2], r[0], r[4] or "", (r[5] or {}).get("etag", ""))
        found = max(earlier, key=order)
        pairs = (digest, found[4]), ((headers or {}).get("etag"), (found[5] or {}).get("etag"))
        return found[0], "changed" if any(a and b and a != b for a, b in pairs) else "resolved"

    got = Counter((r.record_id, r.origin_id, r.status) for r in revisits.resolve_revisits(captures).collect())
    assert got == Counter((r[0], *expected(r)) for r in rows if r[3] == "revisit")
    assert revisits.resolve_revisits(captures.limit(0)).count() == 0


def test_quotes_lead_to_the_message_they_repeat(spark):
    rows = [
        (1, 10, 0, "Hello all\n\nSecond  paragraph"),
        (1, 11, 1, "> hello ALL\nHi"),
        (1, 12, 2, ">> Hello all\n> Hi\n\nBoth of you"),
        (1, 13, 3, "> never said\nWhat?"),
        (2, 20, 0, "> Hello all\nother thread"),
        (2, 21, 1, None),
    ]
    threads = quotations.build_conversations(spark.createDataFrame(rows, "thread_id int, message_id int, position int, text string"))
    assert [tuple(r)[2:] for r in threads.collect()] == [
        (10, None, "Hello all\n\nSecond  paragraph"), (11, 10, "Hi"), (12, 11, "Both of you"), (13, None, "What?"),
        (20, None, "other thread"), (21, None, ""),
    ]


def test_quotes_of_a_sentence_or_line_are_linked(spark):
    rows = [
        (1, 10, 0, "The pump is loud. It has been leaking since last week.\nPlease send someone to look at it"),
        (1, 11, 1, "Noted.\n\nIt has been leaking since last week."),
        (1, 12, 2, "> please send someone to look at it\nOn my way"),
        (1, 13, 3, "> The pump is  loud. It has been\n> leaking since last week.\nStill?"),
        (1, 14, 4, "> It has been leaking since last week.\nWhole paragraphs win"),
        (1, 15, 5, "> Noted. Thanks\nShort parts are not looked up"),
    ]
    threads = quotations.build_conversations(spark.createDataFrame(rows, "thread_id int, message_id int, position int, text string"))
    assert {r.message_id: r.reply_to for r in threads.collect()} == {10: None, 11: None, 12: 10, 13: 10, 14: 11, 15: None}
    assert quotations.build_conversations(spark.createDataFrame([], "thread_id int, message_id int, position int, text string")).count() == 0
