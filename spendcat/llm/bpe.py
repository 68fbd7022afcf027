"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding applies merges in order of rank. The same ids follow from one pass over the bytes:
every prefix of a piece has exactly one encoding, so it is enough to store that encoding's last token.
An automaton lists the vocabulary entries that end at a position. The right one is the entry that may
stand behind the last token of the prefix before it, which a test on the two tokens' merges decides.
Following the stored tokens back from the end gives the ids, in time linear in the length of the piece.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from spendcat.llm.texts import add_columns

PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Up to here the character classes of `regex` and `tokenizers` follow the same Unicode data.
BEYOND_CYRILLIC = regex.compile(r"[^\x00-ԯ]")
MAX_CACHED_PIECES = 400_000


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary: printable Latin-1 characters for
    themselves, and those from U+0100 on, in order, for the other bytes."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes with the vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, alphabet = spec["model"]["vocab"], byte_alphabet()
        self.bytes_of = {i: bytes(alphabet[c] for c in token) for token, i in vocab.items()}
        self.rank = dict.fromkeys(self.bytes_of, -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, joined = (vocab[left], vocab[right]), vocab[left + right]
            self.merges[pair], self.rank[joined], self.halves[joined] = rank, rank, pair
        self.endings = ahocorasick.Automaton()
        for token, data in self.bytes_of.items():
            self.endings.add_word(data.decode("latin-1"), (len(data), token))
        self.endings.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.exact_split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.compatible: dict[tuple[int, int], bool] = {}
        self.cache: dict[str, bytes] = {}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined bytes are encoded.

        Undoes their merges, latest first, on both sides of the border. If at some point the two
        neighbours at the border could have merged earlier than the merge just undone, they would have.
        Of equal merges the left one comes first."""
        before = len(self.merges)
        while True:
            if self.merges.get((left, right), before) < before:
                return False
            if self.rank[left] > self.rank[right]:
                before, left = self.rank[left], self.halves[left][1]
            elif self.rank[right] >= 0:
                before, right = self.rank[right] + 1, self.halves[right][0]
            else:
                return True

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece as unsigned 32-bit little-endian integers."""
        data = piece.encode().decode("latin-1")
        last: list[tuple[int, int]] = [(0, -1)] * (len(data) + 1)  # length and id of each prefix's last token
        done, known = 0, self.compatible
        for end, (length, token) in self.endings.iter(data):
            end += 1
            if end == done:
                continue
            if end > length:
                pair = (last[end - length][1], token)
                fits = known.get(pair)
                if fits is None:
                    fits = known[pair] = self.may_follow(*pair)
                if not fits:
                    continue
            last[end], done = (length, token), end
        ids, end = [], len(data)
        while end:
            length, token = last[end]
            ids.append(token)
            end -= length
        return b"".join(i.to_bytes(4, "little") for i in reversed(ids))

    def pieces(self, text: str) -> list[str]:
        if BEYOND_CYRILLIC.search(text):
            return [text[a:b] for _, (a, b) in self.exact_split.pre_tokenize_str(text)]
        return PIECES.findall(text)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, packed like those of a piece; none for a null or empty text."""
        out, cache = [], self.cache
        for i, part in enumerate(self.special_pattern.split(text or "") if self.special_pattern else [text or ""]):
            if i % 2:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            for piece in self.pieces(part):
                ids = cache.get(piece)
                if ids is None:
                    if len(cache) >= MAX_CACHED_PIECES:
                        cache.clear()
                        self.compatible.clear()
                    ids = self.encode_piece(piece)
                    if len(piece) <= 64:
                        cache[piece] = ids
                out.append(ids)
        return b"".join(out)

    def decode(self, packed: bytes | None) -> str:
        """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
        ids = np.frombuffer(packed or b"", "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")


_CODECS: dict[int, BytePairCodec] = {}


def codec(tokenizer_json: str) -> BytePairCodec:
    """One codec per worker process, so that tasks share its tables and the pieces it has met."""
    key = hash(tokenizer_json)
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = BytePairCodec(tokenizer_json)
    return _CODECS[key]


def _with_codec(spec: str, function: Callable[[BytePairCodec, list], list[tuple]]) -> Callable:
    def make() -> Callable[[list], list[tuple]]:
        ours = codec(spec)
        return lambda values: function(ours, values)

    return make


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Adds `token_ids` (unsigned 32-bit little-endian integers, the usual layout of training shards) and
    `n_tokens`. The tokenizer file is read once, here, and its content goes to the tasks."""

    def encoded(ours: BytePairCodec, texts: list) -> list[tuple]:
        packed = [ours.encode(t) for t in texts]
        return [(p, len(p) // 4) for p in packed]

    with open(tokenizer_file, encoding="utf-8") as file:
        return add_columns(docs, text, "token_ids binary, n_tokens bigint", _with_codec(file.read(), encoded))


def decode_ids(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids") -> DataFrame:
    """Adds `decoded`, the text of packed token ids; empty for null or no ids."""

    def decoded(ours: BytePairCodec, rows: list) -> list[tuple]:
        return [(ours.decode(r),) for r in rows]

    with open(tokenizer_file, encoding="utf-8") as file:
        return add_columns(docs, ids, "decoded string", _with_codec(file.read(), decoded))
