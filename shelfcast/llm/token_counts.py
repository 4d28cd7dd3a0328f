"""Count the tokens that a byte-pair vocabulary gives each text, without making them.

A piece of text starts as one symbol per byte.  A heap holds the rank of each
adjacent pair that the vocabulary merges; the lowest is popped and its two
symbols become one in a linked list, until no pair is left.  Each merge
removes one symbol, so the count is the number of symbols less the merges.

The vocabulary must drop white space, as word-level ones do: then the text can
be cut there, and each distinct chunk is merged once per worker and looked up
afterwards.  Strings of special tokens in a text count as one token.  Null
and empty texts have none.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import read_columns
from shelfcast.llm.shingles import as_bytes

# Chunks remembered by a worker, and the longest that it remembers.
MAX_CHUNKS = 400_000
LONGEST_CHUNK = 64


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """The number of symbols left when every pair in ``ranks`` is merged, lowest rank first, then leftmost."""
    end = len(symbols)
    rank_of = ranks.get
    heap = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
    if not heap:
        return end
    heapq.heapify(heap)
    push, pop = heapq.heappush, heapq.heappop
    after, before, left = list(range(1, end + 1)), list(range(-1, end)), end
    while heap:
        rank, i = pop(heap)
        j = after[i]
        # An earlier merge may have taken either symbol, or made another pair of them.
        if j == end or rank_of((symbols[i], symbols[j])) != rank:
            continue
        merged = symbols[i] = symbols[i] + symbols[j]
        symbols[j] = None
        left -= 1
        k = after[i] = after[j]
        before[k] = i
        if k < end and (rank := rank_of((merged, symbols[k]))) is not None:
            push(heap, (rank, i))
        k = before[i]
        if k >= 0 and (rank := rank_of((symbols[k], merged))) is not None:
            push(heap, (rank, k))
    return left


class ChunkCounts(dict):
    """Tokens of each chunk of UTF-8 text between white space, worked out on first use."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self.normalize = tokenizer.normalizer.normalize_str
        self.pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        if self._split("a b") != self._split("a") + self._split("b"):
            raise ValueError("the vocabulary keeps white space; its texts can't be cut there")
        model = json.loads(definition)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.word_end = model["model"].get("end_of_word_suffix") or ""
        self.special = re.compile("|".join(re.escape(t["content"]) for t in model["added_tokens"]) or "(?!)")
        self.special_bytes = re.compile(self.special.pattern.encode())
        self.folds_case = self.normalize("A") == "a"
        # Most chunks are a plain word with punctuation after it, if any; the library need not cut those.
        self.plain = re.compile(r"([a-z]+)([,.;:!?]*)") if self._split("ab,.c") == ["ab", ",.", "c"] else re.compile("(?!)")
        self.of_piece: dict[str, int] = {}

    def _split(self, text: str) -> list[str]:
        return [piece for piece, _ in self.pieces(self.normalize(text))]

    def _merged(self, piece: str) -> int:
        count = self.of_piece.get(piece)
        if count is None:
            count = count_merged([*piece[:-1], piece[-1] + self.word_end], self.ranks)
            if len(piece) <= LONGEST_CHUNK:
                if len(self.of_piece) >= MAX_CHUNKS:
                    self.of_piece.clear()
                self.of_piece[piece] = count
        return count

    def __missing__(self, chunk: bytes) -> int:
        text = chunk.decode("utf-8", "replace")
        if plain := self.plain.fullmatch(text):
            count = sum(self._merged(piece) for piece in plain.groups() if piece)
        else:
            parts = self.special.split(text)
            count = len(parts) - 1 + sum(self._merged(piece) for part in parts if part for piece in self._split(part))
        if len(chunk) <= LONGEST_CHUNK:
            if len(self) >= MAX_CHUNKS:
                self.clear()
            self[chunk] = count
        return count

    def count(self, text: bytes) -> int:
        """The number of tokens of a whole text."""
        if self.folds_case:
            folded = text.lower()
            # In lower case, what was no special token could become one.
            text = text if self.special_bytes.search(folded) else folded
        return sum(map(self.__getitem__, text.split()))


def _count_texts(definition) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts(definition.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                texts = [t or b"" for t in as_bytes(part.column(1))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, texts), pa.int64()), pa.array(map(counts.count, texts), pa.int64())],
                    ["id", "n_bytes", "n_tokens"],
                )

    return count


def count_tokens(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens``.

    ``vocabulary`` is the path of a vocabulary file in the format of the
    tokenizers library, read where the Spark driver runs; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = Path(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    definition = docs.sparkSession.sparkContext.broadcast(path.read_text(encoding="utf-8"))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(_count_texts(definition), f"id {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    counted = count_tokens(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)
