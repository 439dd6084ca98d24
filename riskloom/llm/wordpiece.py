"""WordPiece token counts in linear time (Song et al., "Fast WordPiece Tokenization", 2021).

Greedy longest-match tokenization backtracks whenever a match fails. Here each trie node stores how
many pieces the greedy algorithm would emit on failure and which node it would resume from, so each
character is read once and the pieces are never materialized.
"""

import json
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.llm.arrays import text_to_ragged
from riskloom.llm.sentencepiece_model import SPACE_MARKER, PieceType, SentencePieceModel
from riskloom.llm.tasks import Columns, with_computed_columns
from riskloom.llm.words import WordTable

CONTINUATION_PREFIX = "##"
MAX_PIECES = 1_000_000

# Split on whitespace and treat each punctuation mark or ASCII symbol as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[^\p{{White_Space}}{_PUNCTUATION}]+|[{_PUNCTUATION}]")

_WORD_START, _INSIDE_WORD = 0, 1


class LongestMatchAutomaton:
    """A vocabulary trie with failure links and the number of pieces popped along each."""

    def __init__(self, vocabulary: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self._failure: list[int | None] = [None] * len(self._children)
        self._pops = [0] * len(self._children)

        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for char, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._pops[node] = _INSIDE_WORD, 1
                    continue
                link = self._failure[parent]
                pops = self._pops[parent]
                while link is not None and char not in self._children[link]:
                    link, pops = self._failure[link], pops + self._pops[link]
                if link is not None:
                    self._failure[node], self._pops[node] = (
                        self._children[link][char],
                        pops,
                    )

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        children = self._children
        failure = self._failure
        pops = self._pops
        node, total = _WORD_START, 0
        for char in word:
            while (child := children[node].get(char)) is None:
                total += pops[node]
                if (node := failure[node]) is None:
                    return 0
            node = child
        while node != _INSIDE_WORD:
            total += pops[node]
            if (node := failure[node]) is None:
                return 0
        return total

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for char in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node


def read_vocabulary(path: str) -> list[str]:
    """Word pieces from a `vocab.txt`, a word-piece `tokenizer.json` or a SentencePiece `.model`.

    SentencePiece marks the pieces that start a word instead of those that continue one. Its
    single characters may do either.
    """
    file = Path(path)
    if file.suffix == ".model":
        pieces = SentencePieceModel.parse(file.read_bytes()).texts(PieceType.NORMAL)
        initial_pieces = {
            p.lstrip(SPACE_MARKER)
            for p in pieces
            if p.startswith(SPACE_MARKER) or len(p) == 1
        }
        continuation_pieces = {
            CONTINUATION_PREFIX + p for p in pieces if not p.startswith(SPACE_MARKER)
        }
        return sorted((initial_pieces - {""}) | continuation_pieces)
    if file.suffix == ".json":
        model = json.loads(file.read_bytes())["model"]
        if model["type"] != "WordPiece":
            raise ValueError(f"{path} holds a {model['type']} model, not word pieces")
        return list(model["vocab"])
    return file.read_text(encoding="utf-8").split()


def count_tokens(
    docs: DataFrame, vocabulary: list[str], text_column: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown`, without a shuffle.

    A word that cannot be tokenized counts as one unknown token. Words and texts are not truncated
    or normalized; null and empty texts get counts of 0. Rows are processed independently, so
    duplicates and empty inputs need no special handling. Existing columns are preserved unless
    they share a name with an output column.
    """
    if len(vocabulary) > MAX_PIECES:
        raise ValueError(f"The vocabulary has more than {MAX_PIECES:,} pieces")
    automaton = docs.sparkSession.sparkContext.broadcast(
        LongestMatchAutomaton(vocabulary)
    )

    def count_pieces(texts: pa.Array) -> Columns:
        data, offsets = text_to_ragged(texts)
        table = WordTable.cut(data, offsets, (data == ord(" ")) | (data == ord("\n")))
        count, n_words, n_pieces, n_unknown = automaton.value.count, [], [], []
        for chunk in table.words.to_pylist():
            stripped = chunk.lstrip(" \n")
            counts = (
                [count(stripped)]
                if stripped.isalnum()
                else [count(w) for w in _WORD_PATTERN.findall(stripped)]
            )
            n_words.append(len(counts))
            n_pieces.append(sum(counts))
            n_unknown.append(counts.count(0))
        n_words, n_pieces, n_unknown = (
            table.totals(np.array(n)) for n in (n_words, n_pieces, n_unknown)
        )
        return {
            "n_words": n_words,
            "n_tokens": n_pieces + n_unknown,
            "n_unknown": n_unknown,
        }

    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return with_computed_columns(docs, col(text_column), count_pieces, schema)
