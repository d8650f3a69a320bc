"""SentencePiece encoding and decoding with a dynamic program over shared prefixes.

A text is cut into marked words: each starts with the mark that stands for a space.  Every
distinct word of a batch is encoded once.  The words are sorted, which lines them up as a
depth-first walk through their trie, and the forward states of a prefix are kept for all words
that start with it.

The vocabulary ranks merges, so of all segmentations of a prefix exactly one is what merging
yields: the one whose neighbouring pieces would not have been merged differently.  The forward
state of a prefix is therefore its only valid path, in place of the best-scored one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.llm.texts import documents

MARK = "▁"
BATCH_CHARS = 1 << 21
KNOWN_WORDS = 250_000
KNOWN_PAIRS = 200_000
NOTHING = -1  # before a word, or beside a character without a piece


class PieceModel:
    """A merge-ranked SentencePiece vocabulary: piece ids, scores and byte pieces."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.ranks = {p: -model.get_score(i) for p, i in self.ids.items()}  # the lowest merges first
        byte_ids = [i for i in range(size) if model.is_byte(i)]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in byte_ids}
        self.written = [p.replace(MARK, " ").encode() for p in self.pieces]
        for value, i in self.bytes.items():
            self.written[i] = bytes([value])
        self.unknown = model.unk_id()
        self.trie: dict = {}  # character -> node; a piece's node has its id under ""
        for piece, i in self.ids.items():
            node = self.trie
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = i
        # No piece holds these characters beside others, so words can be cut around them.
        self.alone = "".join(c for c in "\n\t\r" if not any(c in p for p in self.ids))
        edge = re.escape(self.alone)
        self.words = re.compile(f"{MARK}*[^{MARK}{edge}]+|{MARK}+" + (f"|[{edge}]" if edge else ""))
        self.known: dict[str, tuple[int, ...]] = {}
        self._valid: dict[tuple[int, int], bool] = {}
        self._ends: dict[int, tuple[list, list] | None] = {NOTHING: ([], [])}

    def _edges(self, piece: int) -> tuple[list, list] | None:
        """What stands at either end of a piece while it is merged, or None if merging never yields it.

        Each end is a list of (text, rank of the merge that takes it up), the piece itself last.
        """
        text, rank = self.pieces[piece], self.ranks
        parts, left, right = list(text), [], []
        while len(parts) > 1:
            lowest, at = min((rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(pairwise(parts)))
            if lowest == np.inf:
                return None
            if at == 0:
                left.append((parts[0], lowest))
            if at == len(parts) - 2:
                right.append((parts[-1], lowest))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*left, (text, np.inf)], [*right, (text, np.inf)]

    def follows(self, left: int, right: int) -> bool:
        """Whether merging the texts of two pieces yields exactly these two; ``left`` may be nothing.

        It does unless two parts that meet at the border would merge before either is taken up.
        Of equal ranks the merge further left comes first.
        """
        if len(self._valid) > KNOWN_PAIRS:
            self._valid.clear()
        for piece in (left, right):
            if piece not in self._ends:
                self._ends[piece] = self._edges(piece)
        found = self._ends[left] is not None and self._ends[right] is not None
        if found and left != NOTHING:
            a, b, i, j = self._ends[left][1], self._ends[right][0], 0, 0
            while True:
                (x, x_end), (y, y_end) = a[i], b[j]
                border = self.ranks.get(x + y, np.inf)
                if border < x_end and border <= y_end and border < np.inf:
                    found = False
                    break
                if x_end == y_end == np.inf:
                    break
                i, j = (i + 1, j) if x_end <= y_end else (i, j + 1)
        self._valid[left, right] = found
        return found

    def encode_words(self, words: set[str]) -> dict[str, tuple[int, ...]]:
        """Piece ids of distinct words, sharing the states of common prefixes.

        The state of a prefix is its path, the last piece of it, and the pieces that are still
        open: the starts from which the vocabulary's trie can go on.
        """
        out, valid, root = {}, self._valid, self.trie
        states: list[tuple] = [((), NOTHING, [])]
        before = ""
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del states[shared + 1 :]
            opened = states[shared][2]
            for end in range(shared, len(word)):
                char, still, state = word[end], [], None
                for start, node in [*opened, (end, root)]:
                    node = node.get(char)
                    if node is None:
                        continue
                    still.append((start, node))
                    if state is None and (piece := node.get("")) is not None:
                        path, last, _ = states[start]
                        fits = valid.get((last, piece))
                        if self.follows(last, piece) if fits is None else fits:
                            state = ((*path, piece), piece, still)
                opened = still
                states.append(state or ((*states[end][0], *self._byte_ids(char)), NOTHING, still))
            out[word] = states[-1][0]
            before = word
        return out

    def _byte_ids(self, char: str) -> list[int]:
        return [self.bytes.get(b, self.unknown) for b in char.encode()]

    def marked(self, text: str) -> list[str]:
        """The marked words of a text; joined they are the text behind one more mark."""
        return self.words.findall(MARK + text.replace(" ", MARK)) if text else []

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; bytes that form no character become replacement characters."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def load_pieces(path: str) -> PieceModel:
    """The vocabulary of a model file; one per Python process."""
    return PieceModel(path)


def by_size(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``BATCH_CHARS`` characters."""
    start = 0
    while start < len(texts):
        end, room = start, BATCH_CHARS
        while end < len(texts) and room > 0:
            room -= len(texts[end])
            end += 1
        yield texts[start:end]
        start = end


def encode_texts(model: PieceModel, texts: list[str]) -> list[np.ndarray]:
    """Piece ids of each text; words of earlier texts are remembered up to a bounded number."""
    words = [model.marked(t) for t in texts]
    if len(model.known) > KNOWN_WORDS:
        model.known.clear()
    model.known |= model.encode_words(set().union(*words).difference(model.known))
    return [np.fromiter(chain.from_iterable(map(model.known.__getitem__, one)), dtype=np.int32) for one in words]


def piece_ids(docs: DataFrame, model_file: str) -> Column:
    """An array column of ``docs``: the piece ids of each whole text, as the library gives them.

    No begin or end pieces are added.  Null and empty texts have no pieces.  ``model_file``
    must exist on every node.
    """

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        model = load_pieces(model_file)
        return pd.Series([ids for part in by_size(texts.tolist()) for ids in encode_texts(model, part)], dtype=object)

    return encode(F.coalesce(docs["text"], F.lit("")))


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The texts of an array column of piece ids; null ids give null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        model = load_pieces(model_file)
        return pa.array([model.decode(one.values.to_numpy().tolist()) if one.is_valid else None for one in lists], pa.string())

    return decode(ids)


def model_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``piece_ids``, their number ``n_pieces`` and whether decoding restores the text.

    ``restored`` is false only for texts that contain the space mark itself, which decodes to a
    space.
    """

    # One function for both steps, so that a task needs a single Python process and vocabulary.
    # Results leave in small batches, as those of a whole input batch are large.
    @F.pandas_udf("piece_ids array<int>, restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_pieces(model_file)
        for texts in batches:
            for part in by_size(texts.tolist()):
                ids = encode_texts(model, part)
                yield pd.DataFrame({"piece_ids": ids, "restored": [model.decode(i.tolist()) == t for i, t in zip(ids, part)]})

    encoded = docs.withColumn("__encoded", encode(F.coalesce(docs["text"], F.lit(""))))
    ids = F.col("__encoded.piece_ids")
    return encoded.select(*docs.columns, ids.alias("piece_ids"), F.size(ids).alias("n_pieces"), F.col("__encoded.restored").alias("restored"))


def encoded_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every whole text of the corpus and check that it decodes back."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return encode_documents(docs, model_path(tokenizer_dir)).drop("text")
