"""Aligns the tokens of two tokenizers over the same bytes, by interval coalescing.

Every token covers a range of bytes. All tokens of both tokenizers are sorted by where they start, and the
greatest end so far is carried along. Where a token starts at that end, no token crosses, so a new group
begins. Tokens of one group belong together, and each pair of them is a link. How many documents link
two ids tells which id of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendcat.llm.bpe import BEYOND_CYRILLIC, PIECES, byte_alphabet
from spendcat.llm.texts import add_columns
from spendcat.sources.tables import work_dir

LONG_SPACE = re.compile(r"\s{500}")
SPACE_MARK = "▁"  # stands for a space in pieces
BROADCAST_PAIRS = 3_000_000
PLAIN, LAST_OF_SIDE, LAST_OF_GROUP = ",", "|", ";"


class BytePairTokens:
    """Ids by a byte-level tokenizer file, and the bytes of every id. Special tokens in texts are plain text."""

    def __init__(self, tokenizer_json: str):
        self.spec, alphabet = tokenizer_json, byte_alphabet()
        spec = json.loads(tokenizer_json)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
        ranks = {bytes(alphabet[c] for c in t): i for t, i in plain.items()}
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.fast = tiktoken.Encoding("plain", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
        self.exact: Tokenizer | None = None

    def encode(self, text: str) -> list[int]:
        """Rare scripts and long white space go to the tokenizer itself, everything else to the faster encoder."""
        if not BEYOND_CYRILLIC.search(text) and not LONG_SPACE.search(text):
            return self.fast.encode_ordinary(text)
        if self.exact is None:
            self.exact = Tokenizer.from_str(self.spec)
            self.exact.no_truncation()
            self.exact.no_padding()
            self.exact.encode_special_tokens = True
        return self.exact.encode(text, add_special_tokens=False).ids


class PieceTokens:
    """Ids by a sentencepiece model, which puts a space before each text, and the bytes of every id."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of = {}
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            byte = self.model.is_byte(i)
            self.bytes_of[i] = bytes([int(piece[3:5], 16)]) if byte else piece.replace(SPACE_MARK, " ").encode()

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


def coalesce(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of intervals by start, and in that order the number of the group that each one belongs to."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.concatenate([[0], starts[order][1:] >= reach[:-1]])[: len(order)]
    return order, np.cumsum(breaks)


def _times(*columns: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct rows of integers under 2**20, the first under 2**23, in order, each with its number or summed weight."""
    packed = columns[0].astype(np.int64)
    for column in columns[1:]:
        packed = packed << 20 | column
    if weight is None:
        distinct, times = np.unique(packed, return_counts=True)
    else:
        distinct, at = np.unique(packed, return_inverse=True)
        times = np.bincount(at, weight, len(distinct)).astype(np.int64)
    parts = [distinct >> 20 * i & (1 << 20) - 1 for i in range(len(columns) - 2, -1, -1)]
    return distinct >> 20 * (len(columns) - 1), *parts, times


def linked_pairs(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct linked ids (a, b) in order, with the number of their links. Groups are numbered from 0."""
    group_a, a, times_a = _times(group_a, a)
    group_b, b, times_b = _times(group_b, b)
    first, last = (np.searchsorted(group_b, group_a, side) for side in ("left", "right"))
    width = last - first
    left = np.repeat(np.arange(len(a)), width)
    right = np.repeat(first - np.cumsum(width) + width, width) + np.arange(width.sum())
    return _times(a[left], b[right], weight=times_a[left] * times_b[right])


class Aligner:
    """Aligns single texts; built once per task."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.sides = BytePairTokens(tokenizer_json), PieceTokens(piece_model)
        self.lengths, self.names = [], []
        for side in self.sides:
            size = max(side.bytes_of) + 1
            self.lengths.append(np.array([len(side.bytes_of.get(i, b"")) for i in range(size)], np.int64))
            names = [f"{i}{mark}" for mark in (PLAIN, LAST_OF_SIDE, LAST_OF_GROUP) for i in range(size)]
            self.names.append(np.array(names, object))

    def align(self, text: str | None) -> tuple:
        """(n_a, n_b, n_groups, n_links, token_groups, linked_a, linked_b, times) of a text."""
        whole = " " + (text or "")
        ids = [self.sides[0].encode(whole), self.sides[1].encode(text)] if text else [[], []]
        data = whole.encode()
        if not text or any(b"".join(map(s.bytes_of.__getitem__, i)) != data for s, i in zip(self.sides, ids, strict=True)):
            return 0, 0, 0, 0, "", [], [], []
        ids = [np.array(i, np.int64) for i in ids]
        ends = [np.cumsum(n[i]) for n, i in zip(self.lengths, ids, strict=True)]
        starts = [e - n[i] for e, n, i in zip(ends, self.lengths, ids, strict=True)]
        order, group = coalesce(np.concatenate(starts), np.concatenate(ends))
        groups = np.empty_like(group)
        groups[order] = group
        groups = groups[: len(ids[0])], groups[len(ids[0]) :]
        sizes = [np.bincount(g) for g in groups]
        links = linked_pairs(groups[0], ids[0], groups[1], ids[1])
        written = self.written(ids, groups)
        return len(ids[0]), len(ids[1]), len(sizes[0]), int(sizes[0] @ sizes[1]), written, *(x.astype(np.int32) for x in links)

    def written(self, ids: list[np.ndarray], groups: tuple[np.ndarray, np.ndarray]) -> str:
        """`a1,a2|b1;a3|b2,b3`: the ids of both sides, group by group."""
        parts = []
        for side, mark in ((0, 1), (1, 2)):
            last = np.append(groups[side][1:] != groups[side][:-1], True)
            parts.append(self.names[side][ids[side] + last * mark * (len(self.names[side]) // 3)])
        order = np.argsort(np.concatenate([groups[0] * 2, groups[1] * 2 + 1]), kind="stable")
        return "".join(np.concatenate(parts)[order].tolist())[:-1]


def align_texts(docs: DataFrame, byte_pair_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """Adds `n_a`, `n_b`, `n_groups`, `n_links`, `token_groups`, and for each distinct pair of linked ids its parts in
    `linked_a` and `linked_b` and its number of links in `times`. A is the byte-level tokenizer over the text
    behind a space, B the piece model.

    Null and empty texts have no tokens, nor have texts that one of the two doesn't give back byte for byte."""
    with open(byte_pair_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(piece_file, "rb") as file:
        piece_model = file.read()

    def make() -> Callable[[list], list[tuple]]:
        aligner = Aligner(tokenizer_json, piece_model)
        return lambda texts: [aligner.align(t) for t in texts]

    counts = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
    links = "linked_a array<int>, linked_b array<int>, times array<int>"
    return add_columns(docs, text, f"{counts}, token_groups string, {links}", make)


def pair_counts(links: DataFrame) -> DataFrame:
    """(a, b, n_docs, best) of every pair of ids that some document links; `best` marks an A id's most frequent
    partners. `links` has one row for each pair that a document links."""
    counts = links.groupBy("a", "b").agg(F.count("*").alias("n_docs")).checkpoint()
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Replaces the linked ids by `n_best`, the links to a most frequent partner of their A id, and `count_sum`, the
    number of documents that hold each link's ids linked, summed over the links.

    The rows are written to the folder of `spark.checkpoint.dir` first, as tokenizing costs more than reading.
    The table of pairs is broadcast if it has at most 3 million rows, and joined by a shuffle otherwise."""
    spark = aligned.sparkSession
    folder = work_dir(spark, "token_links")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    links = aligned.select("_row", F.inline(F.arrays_zip("linked_a", "linked_b", "times")).alias("a", "b", "times"))
    counts = pair_counts(links).checkpoint()
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    support = links.join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )
    joined = aligned.drop("linked_a", "linked_b", "times", "n_best", "count_sum").join(support, "_row", "left").drop("_row")
    return joined.fillna(0, ["n_best", "count_sum"])
