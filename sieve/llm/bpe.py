"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary and merges come from a ``tokenizers`` JSON definition. A text
is split by the definition's special tokens and the byte-level word pattern;
each word starts as its bytes and is merged with a priority queue of merge
ranks over a doubly linked symbol list, so a word of n bytes takes
O(n log n) steps however long it is. Decoding concatenates the vocabulary's
strings.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d"
                r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Unicode white space. Words never reach across it but for one leading space,
# so texts are first cut there, and each different piece is encoded once.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE_PATTERN = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

# Encoded pieces, and words within them, remembered per Python worker; those
# not used for longest are forgotten first.
REMEMBERED = 300_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the other bytes take
    the code points from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes texts with one tokenizer definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or spec["normalizer"] or splitter.get("type") != "ByteLevel"
                or splitter.get("add_prefix_space") or model.get("ignore_merges")):
            raise ValueError("only plain byte-level BPE definitions are supported")
        letters = byte_letters()
        vocab = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.byte_ids = {letters[c]: i for c, i in vocab.items() if len(c) == 1}.__getitem__
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.strings |= {i: content.encode() for content, i in self.special.items()}
        self.words = regex.compile(WORD_PATTERN)
        self.pieces = re.compile(PIECE_PATTERN)
        longest_first = sorted(self.special, key=len, reverse=True)
        self.splits = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if longest_first else None
        self.word_ids = lru_cache(REMEMBERED)(self.encode_word)
        self.piece_ids = lru_cache(REMEMBERED)(self.encode_piece)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply merges in order of rank, leftmost first among equals.

        A queue entry holds the rank above the position. It is stale, and
        skipped, if the pair now at its position has another rank."""
        n, rank_of, merged = len(symbols), self.ranks.get, self.merged
        bits = n.bit_length()
        last = (1 << bits) - 1
        queue = [rank << bits | i for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False))
                 if (rank := rank_of(a << 32 | b)) is not None]
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            entry = heappop(queue)
            rank, i = entry >> bits, entry & last
            j, left = after[i], symbols[i]
            if j == n or left < 0 or rank_of(left << 32 | symbols[j]) != rank:
                continue
            symbols[i] = new = merged[rank]
            symbols[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of(new << 32 | symbols[k])) is not None:
                    heappush(queue, rank << bits | i)
            k = before[i]
            if k >= 0 and (rank := rank_of(symbols[k] << 32 | new)) is not None:
                heappush(queue, rank << bits | k)
        return [s for s in symbols if s >= 0]

    def encode_word(self, word: str) -> bytes:
        return array("i", self.merge(list(map(self.byte_ids, word.encode())))).tobytes()

    def encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self.word_ids, self.words.findall(piece)))

    def encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.piece_ids, self.pieces.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text as 32-bit integers."""
        if not self.splits or not self.splits.search(text):
            return np.frombuffer(self.encode_plain(text), np.int32)
        return np.frombuffer(b"".join(
            array("i", [self.special[part]]).tobytes() if part in self.special else self.encode_plain(part)
            for part in self.splits.split(text)), np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def _shared_definition(spark: SparkSession, definition_path: str):
    with open(definition_path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _encode_all(bpe: BytePairCodec, texts: pa.Array) -> pa.ListArray:
    ids = [bpe.encode(text.as_py() or "") for text in texts]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32)))


def _decode_all(bpe: BytePairCodec, tokens: pa.Array) -> pa.Array:
    return pa.array((bpe.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in tokens),
                    pa.string())


def encoder(spark: SparkSession, definition_path: str):
    """A column function: text -> array of token ids (null text: no tokens)."""
    shared = _shared_definition(spark, definition_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode_all(codec(shared.value), texts)

    return encode


def decoder(spark: SparkSession, definition_path: str):
    """A column function: array of token ids -> text (null array: null)."""
    shared = _shared_definition(spark, definition_path)

    @F.arrow_udf("string")
    def decode(tokens: pa.Array) -> pa.Array:
        return _decode_all(codec(shared.value), tokens)

    return decode


def round_trip(spark: SparkSession, definition_path: str):
    """A column function: text -> its token ids and the text decoded from
    them. Spark would encode twice if the decoder read the encoder's column
    and both were kept; here every text is encoded once."""
    shared = _shared_definition(spark, definition_path)

    @F.arrow_udf("token_ids array<int>, decoded_text string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        bpe = codec(shared.value)
        ids = _encode_all(bpe, texts)
        return pa.StructArray.from_arrays([ids, _decode_all(bpe, ids)], ["token_ids", "decoded_text"])

    return encode_and_decode


def ids_text(tokens: Column) -> Column:
    """Token ids as decimal numbers joined by commas."""
    return F.array_join(tokens.cast("array<string>"), ",")
