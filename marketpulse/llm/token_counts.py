"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word; a Viterbi
pass over the ends of the matches carries the best score and how many tokens
it takes. Of equal scores the path found first wins, which is the one whose
last piece is longest.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.tables import Memo, read_table

SPACE = "▁"  # stands for the blank before a word
UNKNOWN_PENALTY = 10.0  # below the lowest score of a piece


def unigram_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece vocabulary with log-probabilities.

    The file's pieces are in order of frequency but have no probabilities;
    Zipf's law gives them: the n-th most frequent has a share of 1 / n.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = sum(1 / n for n in range(1, len(pieces) + 1))
    return [(piece, -math.log(n * total)) for n, piece in enumerate(pieces, 1)]


class TokenCounter:
    """Counts tokens as a unigram model does that splits at blanks and writes unknown characters as bytes."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces:
            self.pieces.add_word(piece, (len(piece), score))
        if pieces:
            self.pieces.make_automaton()
        self.longest = max((len(piece) for piece, _ in pieces), default=1)
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.words = Memo(self.count_word, 1_000_000)

    def count_word(self, word: str) -> int:
        word = SPACE + word
        # Matches come in order of their end, the longest of those with the same end first.
        matches = self.pieces.iter(word) if len(self.pieces) else iter(())
        match = next(matches, None)
        # Only as many positions are remembered as a piece is long, whatever the word's length.
        kept = self.longest + 1
        scores, tokens = [0.0] * kept, [0] * kept
        for end, character in enumerate(word):
            best = count = None
            size = 0
            while match is not None and match[0] == end:
                size, score = match[1]
                start = (end + 1 - size) % kept
                score += scores[start]
                if best is None or score > best:
                    best, count = score, tokens[start] + 1
                match = next(matches, None)
            if size != 1:  # no piece for this character alone
                score = self.unknown + scores[end % kept]
                if best is None or score > best:
                    best, count = score, tokens[end % kept] + len(character.encode("utf-8", "replace"))
            scores[(end + 1) % kept], tokens[(end + 1) % kept] = best, count
        return tokens[len(word) % kept]

    def count(self, text: str | None) -> int:
        """Tokens of a text. Null and empty texts have none."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        return sum(map(self.words.__getitem__, text.removeprefix(" ").split(" ")))


def count_tokens(documents: DataFrame, pieces: list[tuple[str, float]], text: str = "text",
                 output: str = "n_tokens") -> DataFrame:
    """``documents`` with the number of tokens of the whole ``text`` in ``output``, 0 for a null text.

    A column that is called ``output`` already is replaced.
    """
    @F.pandas_udf("long")
    def tokens(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(pieces)
        for texts in columns:
            yield pd.Series([counter.count(value) for value in texts], dtype="int64")

    return documents.withColumn(output, tokens(F.col(text)))


def document_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document. The vocabulary is by default that in the folder TOKENIZER_DIR."""
    pieces = unigram_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), pieces).drop("text")
