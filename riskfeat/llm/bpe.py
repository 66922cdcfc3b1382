"""Byte-pair encoding and decoding of whole texts.

A text is split into pieces (words with their leading space, numbers, runs of
symbols, white space) and every piece is merged on its own. The ranks of the
adjacent symbol pairs of a piece are the leaves of a segment tree whose nodes
keep the minimum, so the root always names the lowest-ranked pair, the leftmost
one among equals. A merge changes two leaves, each a logarithmic update, and
merging ends when the root holds no mergeable pair. A piece of n bytes costs
O(n log n), also when a text is one endless word.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from riskfeat.llm.common import read_corpus, text_or_empty

TOKENIZER_FILE = "byte_bpe_50k.json"
# Pieces whose encoding a task remembers; it starts afresh beyond that.
REMEMBERED_PIECES = 400_000
LONGEST_REMEMBERED = 64
# Children of a node of the segment tree: a list's minimum is found faster than a node is visited.
FAN_OUT = 32
NO_PAIR = 1 << 62


def class_ranges(name: str, last: int) -> str:
    """The characters of a Unicode class up to ``last``, as ranges for a
    pattern. The tokenizers library is asked, as Python's Unicode version differs."""
    every = "".join(chr(c) for c in range(last + 1) if not 0xD800 <= c < 0xE000)
    outside = Split(Regex(f"[^{name}]+"), "removed")
    return "".join(f"\\U{ord(run[0]):08x}-\\U{ord(run[-1]):08x}" for run, _ in outside.pre_tokenize_str(every))


@lru_cache(maxsize=2)
def piece_pattern(last: int) -> re.Pattern:
    """Contractions, then letters, digits or symbols with an optional leading
    space, then white space, of which the last leaves its space to a word.
    Covers texts of characters up to ``last``: without the rare ones beyond
    U+FFFF the pattern is much faster."""
    letters, digits, spaces = (class_ranges(name, last) for name in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


def find_pieces(text: str) -> list[str]:
    only_short = len(text.encode("utf-16-le")) == 2 * len(text)
    return piece_pattern(0xFFFF if only_short else 0x10FFFF).findall(text)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: itself where it is printable Latin-1, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encodes to token ids and decodes them, for one vocabulary file."""

    def __init__(self, vocabulary: dict) -> None:
        model = vocabulary["model"]
        to_byte = byte_characters()
        ids = model["vocab"]
        self.bytes_of = {i: bytes(to_byte[c] for c in token) for token, i in ids.items()}
        self.byte_id = [0] * 256
        for i, raw in self.bytes_of.items():
            if len(raw) == 1:
                self.byte_id[raw[0]] = i
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[ids[left] << 32 | ids[right]] = (rank, ids[left + right])
        special = {t["content"]: t["id"] for t in vocabulary.get("added_tokens", [])}
        self.special = special
        self.bytes_of |= {i: text.encode() for text, i in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self.split_special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if special else None
        self.remembered: dict[str, tuple[str, str, bytes]] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        ids = [self.byte_id[b] for b in piece]
        n = len(ids)
        merges = self.merges
        ids.append(-1)
        # a leaf holds rank * 2^32 + position, so the minimum is the leftmost lowest rank
        leaves = [NO_PAIR] * n
        for i in range(n - 1):
            found = merges.get(ids[i] << 32 | ids[i + 1])
            if found:
                leaves[i] = found[0] << 32 | i
        tree = [leaves]
        while len(tree[-1]) > FAN_OUT:
            below = tree[-1]
            tree.append([min(below[k : k + FAN_OUT]) for k in range(0, len(below), FAN_OUT)])
        root, upper = tree[-1], tree[1:]
        after, before = list(range(1, n + 2)), list(range(-1, n))
        while (lowest := min(root, default=NO_PAIR)) != NO_PAIR:
            i = lowest & 0xFFFFFFFF
            j = after[i]
            k = after[i] = after[j]
            merged = ids[i] = merges[ids[i] << 32 | ids[j]][1]
            ids[j] = -1
            before[k] = i
            leaves[j] = NO_PAIR
            found = merges.get(merged << 32 | ids[k]) if k < n else None
            leaves[i] = found[0] << 32 | i if found else NO_PAIR
            h = before[i]
            if h >= 0:
                found = merges.get(ids[h] << 32 | merged)
                leaves[h] = found[0] << 32 | h if found else NO_PAIR
            if upper:
                for node in {i, j, h} - {-1}:
                    below = leaves
                    for level in upper:
                        node //= FAN_OUT
                        level[node] = min(below[node * FAN_OUT : (node + 1) * FAN_OUT])
                        below = level
        return [t for t in ids if t >= 0]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, special tokens whole."""
        found: list[str] = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                found.append(part)
            else:
                found += find_pieces(part)
        return found

    def encode(self, text: str) -> np.ndarray:
        known, recall = self.remembered.get, self.recall
        return np.frombuffer(b"".join([(known(piece) or recall(piece))[2] for piece in self.pieces(text)]), np.int32)

    def decode(self, ids: list[int]) -> str:
        """Bytes that are no valid UTF-8 become the replacement character."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def recall(self, piece: str) -> tuple[str, str, bytes]:
        """A piece's ids joined by commas, what they decode to, and the ids as 32-bit integers."""
        ids = [self.special[piece]] if piece in self.special else self.merge(piece.encode())
        known = (",".join(map(str, ids)), self.decode(ids), np.array(ids, np.int32).tobytes())
        if len(self.remembered) >= REMEMBERED_PIECES:
            self.remembered.clear()
        if len(piece) <= LONGEST_REMEMBERED:
            self.remembered[piece] = known
        return known

    def digests(self, text: str) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the ids joined by commas, SHA-256 of the decoded text."""
        if not text:
            return 0, hashlib.sha256().hexdigest(), hashlib.sha256().hexdigest()
        known, recall = self.remembered.get, self.recall
        ids, decoded, _ = zip(*[known(piece) or recall(piece) for piece in self.pieces(text)])
        listed = ",".join(ids)
        return (
            listed.count(",") + 1,
            hashlib.sha256(listed.encode()).hexdigest(),
            hashlib.sha256("".join(decoded).encode()).hexdigest(),
        )


@lru_cache(maxsize=2)
def codec_of(vocabulary: str) -> BytePairCodec:
    return BytePairCodec(json.loads(vocabulary))


def read_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file's JSON, read where the job is started and sent to the tasks."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every whole text: (doc_id, ids).

    A null text counts as empty and has no ids. Repeated rows give repeated
    rows; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(vocabulary.value)
        for batch in batches:
            ids = [codec.encode(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The texts of (doc_id, ids): (doc_id, text). Null ids count as none."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(vocabulary.value)
        for batch in batches:
            texts = pa.array([codec.decode(ids.as_py() or []) for ids in batch.column("ids")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every whole text and return the digests that prove
    it: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    A null text counts as empty. Repeated rows give repeated rows; other
    columns are ignored; an empty table gives an empty result.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(vocabulary.value)
        for batch in batches:
            rows = [codec.digests(text.as_py()) for text in batch.column("text")]
            counts, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        digest,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def corpus_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return encoding_digests(read_corpus(spark, data_dir))
