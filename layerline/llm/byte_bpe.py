"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Merging by rank gives every byte prefix of a piece exactly one encoding, and
that encoding's last token fixes the rest of it: what stands before the last
token is the encoding of the shorter prefix. So one token per prefix is all
there is to store. It is found as the token that ends the prefix and whose
join with the last token before it is one that merging would leave alone.
Stored tokens stay valid when bytes are appended, or for the part before an
edit, so an encoding is extended or repaired from there.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.llm.blocks import text_blocks
from layerline.llm.tables import read

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: The published split pattern of the rank files: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words as the split pattern can never cut them further apart: it begins a new piece where white space follows a word.
WORD = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: Entries of each table that a Python worker keeps before it starts the table anew, and bytes of what it keeps there.
REMEMBERED, REMEMBERED_BYTES = 1 << 19, 64


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def remember(table: dict, key, value) -> None:
    if len(table) >= REMEMBERED:
        table.clear()
    table[key] = value


class OtherSpace(Exception):
    """A word ends in white space other than blanks and line feeds, so the next one may belong to it."""


class PrefixEncoder(dict):
    """Encodes texts; as a dict, it maps a word (str) to its ids as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.joins: dict[tuple[int | None, int], bool] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.finder.add_word(token.decode("latin-1"), (len(token), rank))
        self.finder.make_automaton()

    def ids(self, text: str) -> bytes:
        try:
            return b"".join(map(self.__getitem__, WORD.findall(text)))
        except OtherSpace:
            return self._ids_of_pieces(text)

    def __missing__(self, word: str) -> bytes:
        if word[-1].isspace() and word[-1] not in " \n":
            raise OtherSpace
        ids = self._ids_of_pieces(word)
        if len(word) <= REMEMBERED_BYTES:
            remember(self, word, ids)
        return ids

    def _ids_of_pieces(self, text: str) -> bytes:
        return array("I", chain.from_iterable(self.encode(piece.encode()) for piece in self.split(text))).tobytes()

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece; a piece that is a token is that token."""
        token = self.ranks.get(piece)
        return self.read_back(self.last_tokens(piece)) if token is None else [token]

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each prefix of ``piece``; ``known`` holds those of a prefix that is already encoded."""
        last, joins = list(known or []), self.joins.get
        end = len(last)
        for at, (length, token) in self.finder.iter(piece.decode("latin-1")):
            if at == end:
                left = last[at - length] if at >= length else None
                stays = joins((left, token))
                if self.stays(left, token) if stays is None else stays:
                    last.append(token)
                    end += 1
        return last

    def read_back(self, last: list[int]) -> list[int]:
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def stays(self, left: int | None, right: int) -> bool:
        """Whether merging the bytes of the two tokens gives just these tokens."""
        if left is None:
            same = self._merge(self.tokens[right]) == [self.tokens[right]]
        else:
            same = self._border_holds(left, right)
        remember(self.joins, (left, right), same)
        return same

    def _border_holds(self, left: int, right: int) -> bool:
        """Takes the merges beside the border back, the latest first, and looks for an earlier one across it.

        ``until`` is the rank at which the two neighbours of the border were
        merged further; of equal ranks the merge on the left comes first.
        """
        ranks, tokens, until = self.ranks, self.tokens, len(self.tokens) * 2
        while True:
            if ranks.get(tokens[left] + tokens[right], until) < until:
                return False
            of_left, of_right = self._halves(left), self._halves(right)
            if of_left and (left > right or not of_right):
                left, until = of_left[1], left
            elif of_right:
                right, until = of_right[0], right + 1
            else:
                return True

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives this one; none for a single byte."""
        if token not in self.halves:
            parts = self._merge(self.tokens[token], token)
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def _merge(self, text: bytes, below: int | None = None) -> list[bytes]:
        """The defining rule, for short texts: join the neighbours of lowest rank until none are a token (of a rank ``below``)."""
        below = len(self.tokens) * 2 if below is None else below
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


_ENCODERS: dict[str, PrefixEncoder] = {}


def worker_encoder(ranks, name: str) -> PrefixEncoder:
    """The Python worker's encoder for a broadcast vocabulary; it stays for the worker's later tasks."""
    if name not in _ENCODERS:
        _ENCODERS[name] = PrefixEncoder(ranks.value)
    return _ENCODERS[name]


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``n_tokens`` and ``token_ids`` (binary: little-endian 32-bit ids) to documents.

    Whole texts are encoded, without special tokens; a null or empty text has
    no tokens. Columns of these names are replaced. The vocabulary is one
    file of under 1 MB, which the driver reads and broadcasts.
    """
    docs = docs.drop("n_tokens", "token_ids")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ranks, ranks_path)
        for block in text_blocks(batches):
            ids = [encoder.ids(text.decode()) for text in block.texts()]
            counts = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([*block.rows.columns, counts, pa.array(ids, pa.binary())], [*block.rows.schema.names, "n_tokens", "token_ids"])

    added = [T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``token_ids`` stand for; null ids give null."""
    encoded = encoded.drop("decoded")
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = worker_encoder(ranks, ranks_path).tokens.__getitem__
        for batch in batches:
            texts = [ids if ids is None else b"".join(map(token, memoryview(ids).cast("I"))) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and digests of ids and of decoded bytes."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    both = decode(encode(read(spark, sf_dir, "documents").select("doc_id", "text"), path).drop("text"), path)
    return both.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
