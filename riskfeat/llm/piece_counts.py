"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie over bytes. Where the next byte leads nowhere, a
failure link names the node that holds what is left once the longest tokens
matched so far are taken off, and a count says how many tokens those are. Each
byte of a word is therefore read once, whatever the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskfeat.llm.bpe import codec_of, read_vocabulary
from riskfeat.llm.common import read_corpus, text_or_empty

# Words whose count a task remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 64


class LongestMatchCounter:
    """Counts the tokens of a word. Every byte that words or longer tokens hold
    must be a token itself; a byte that isn't raises a ValueError."""

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        vocabulary = set(vocabulary)
        if lacking := {byte for token in vocabulary for byte in token if bytes([byte]) not in vocabulary}:
            raise ValueError(f"the vocabulary has no token for the single bytes {sorted(lacking)}")
        child: dict[int, int] = {}  # node * 256 + byte: the node below
        ends = [False]
        for token in vocabulary:
            node = 0
            for byte in token:
                below = child.get(node << 8 | byte)
                if below is None:
                    below = child[node << 8 | byte] = len(ends)
                    ends.append(False)
                node = below
            ends[node] = True
        self.child, self.link, self.popped = child, [0] * len(ends), [0] * len(ends)
        level = [(0, edge & 255, below) for edge, below in child.items() if edge >> 8 == 0]
        edges: dict[int, list[tuple[int, int, int]]] = {}
        for edge, below in child.items():
            edges.setdefault(edge >> 8, []).append((edge >> 8, edge & 255, below))
        while level:
            for above, byte, node in level:
                if ends[node]:
                    self.popped[node] = 1  # the whole string is a token; nothing is left
                else:
                    left, count = self.link[above], self.popped[above]
                    while (left << 8 | byte) not in child:
                        count += self.popped[left]
                        left = self.link[left]
                    self.link[node], self.popped[node] = child[left << 8 | byte], count
            level = [e for _, _, node in level for e in edges.get(node, ())]
        self.remembered: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        child, link, popped = self.child, self.link, self.popped
        node = count = 0
        for byte in word:
            while (below := child.get(node << 8 | byte)) is None:
                if not node:
                    raise ValueError(f"the vocabulary has no token for the single byte {byte}")
                count += popped[node]
                node = link[node]
            node = below
        while node:
            count += popped[node]
            node = link[node]
        return count

    def recall(self, word: bytes) -> int:
        """The tokens of a word with the space that precedes it."""
        count = self.count(b" " + word)
        if len(self.remembered) >= REMEMBERED_WORDS:
            self.remembered.clear()
        if len(word) <= LONGEST_REMEMBERED:
            self.remembered[word] = count
        return count

    def count_text(self, text: bytes) -> tuple[int, int]:
        """Words and tokens of a text."""
        known, recall = self.remembered.get, self.recall
        words = text.split()  # at ASCII white space, as these are bytes
        return len(words), sum([known(word) or recall(word) for word in words])


@lru_cache(maxsize=2)
def counter_of(vocabulary: str) -> LongestMatchCounter:
    codec = codec_of(vocabulary)
    return LongestMatchCounter(raw for i, raw in codec.bytes_of.items() if i not in codec.special.values())


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every whole text: (doc_id, n_words, n_tokens).

    Words are split at ASCII white space and matched with a leading space, as
    the vocabulary's word starts have one. A null or empty text has no tokens.
    Repeated rows give repeated rows; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(vocabulary.value)
        for batch in batches:
            counts = [counter.count_text(text.as_py()) for text in batch.column("text")]
            n_words, n_tokens = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=["doc_id", "n_words", "n_tokens"],
            )

    return docs.select("doc_id", text_or_empty().cast("binary").alias("text")).mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long"
    )


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document."""
    return count_tokens(read_corpus(spark, data_dir))
