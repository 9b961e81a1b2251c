"""Count the tokens that a unigram tokenizer makes of each text, without making them.

An Aho-Corasick automaton finds all vocabulary pieces in a word at once. Going from left to
right, each place keeps the best score of the pieces up to it and how many they are. A task
keeps the counts of the words it has met.
"""

from __future__ import annotations

import hashlib
import json
import math
import os

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tablesynth.llm.texts import map_texts

#: What stands for a space, before each word.
SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN = 10.0
KEPT_WORDS = 1_000_000


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The pieces and scores of a SentencePiece model, without control, byte and unused pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model)) if not special(i)]


class Counter:
    def __init__(self, pieces: list[tuple[str, float]]):
        self.found = ahocorasick.Automaton()
        for piece, score in pieces:
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of a word that starts with its space mark.

        As in the tokenizer: of equal scores the one from the earliest start wins; a character
        that is no piece is unknown; unknown characters in a row are one token.
        """
        scores, counts, unknown = [-math.inf] * (len(word) + 1), [0] * (len(word) + 1), [False] * (len(word) + 1)
        scores[0], place, single = 0.0, 0, True
        for end, (size, score) in self.found.iter(word):  # by their ends, the longest first
            end += 1
            if end != place:
                if not single or end != place + 1:
                    self.relax_unknown(place + single, end, scores, counts, unknown)
                place, single = end, False
            total = scores[end - size] + score
            if total > scores[end]:
                scores[end], counts[end] = total, counts[end - size] + 1
            single |= size == 1
        self.relax_unknown(place + single, len(word) + 1, scores, counts, unknown)
        return counts[-1]

    def relax_unknown(self, first: int, end: int, scores: list[float], counts: list[int], unknown: list[bool]) -> None:
        """Let the characters before the places first..end-1, which are no pieces, be unknown if that scores more."""
        for place in range(first, end):
            total = scores[place - 1] + self.unknown
            if total > scores[place]:
                scores[place], counts[place], unknown[place] = total, counts[place - 1] + (not unknown[place - 1]), True

    def count(self, text: str) -> int:
        words = text.replace(SPACE, " ").split(" ")
        if not text:
            return 0
        if not words[0]:
            words = words[1:]  # a leading space is its own mark
        known, total = self.known, 0
        for word in words:
            n = known.get(word)
            if n is None:
                n = known[word] = self.count_word(SPACE + word)
            total += n
        if len(known) > KEPT_WORDS:
            known.clear()
        return total


_loaded: dict[str, Counter] = {}


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, n_tokens and n_chars of every whole text; a null or empty text has none.

    pieces is the vocabulary, whose size doesn't depend on the data. Repeated rows stay;
    other columns are left out.
    """
    spec = json.dumps(pieces)
    key = hashlib.sha256(spec.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def count(rows, data, offsets):
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = Counter([(p, s) for p, s in json.loads(shared.value)])
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
        return {"doc_id": rows.column(0), "n_tokens": np.array([_loaded[key].count(t) for t in texts], np.int64), "n_chars": np.array([len(t) for t in texts], np.int64)}

    return map_texts(docs, text, {"doc_id": doc_id}, count, f"doc_id {dict(docs.dtypes)[doc_id]}, n_tokens long, n_chars long")


def documents_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count by the pieces of the vocabulary in TOKENIZER_DIR, scored as a unigram model."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), pieces)
