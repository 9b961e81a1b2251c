"""Byte-pair encoding and decoding of whole texts in numpy batches.

A task splits its texts into pieces, keeps the ids of the pieces it has met, and encodes
new pieces together: the symbols of all of them lie in one flat array, and each round
merges, in every piece, the pair of lowest rank, found by binary search over the sorted
pair keys. No row is shuffled; a long text costs memory in proportion to its own length.
"""

from __future__ import annotations

import hashlib
import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tablesynth.llm.texts import lists, map_texts, send_package, spread

#: How byte-level tokenizers of this family split a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose ids a task keeps; beyond that it starts anew.
KEPT_PIECES = 400_000
NONE = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files: itself, or the next one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Vocabulary, merges and added tokens of a byte-level BPE tokenizer file, as sorted arrays."""

    def __init__(self, spec: dict):
        letters = byte_letters()
        vocab, merges = spec["model"]["vocab"], [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        spelled = {i: bytes(letters[c] for c in token) for token, i in vocab.items()} | {i: t.encode() for t, i in self.added.items()}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.byte_ids = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges])[order]
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.pieces = regex.compile(PIECES)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merge(self, symbols: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no piece has a known pair; piece: the number of each symbol's piece, rising."""
        done_symbols, done_pieces = [], []
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = (self.keys[at] == key) & (piece[:-1] == piece[1:])
            rank = np.append(np.where(found, self.ranks[at], NONE), NONE)
            first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            size = np.diff(np.append(first, len(piece)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            ended = lowest == NONE
            if ended.any():
                done_symbols.append(symbols[ended])
                done_pieces.append(piece[ended])
            chosen = np.flatnonzero((rank == lowest) & ~ended)
            # Pairs of one symbol repeated overlap; from the left, every other one merges.
            run = np.flatnonzero(np.append(True, np.diff(chosen) != 1)) if len(chosen) else chosen
            chosen = chosen[(np.arange(len(chosen)) - np.repeat(run, np.diff(np.append(run, len(chosen))))) % 2 == 0]
            symbols = symbols.copy()
            symbols[chosen] = self.merged[at[chosen]]
            stays = ~ended
            stays[chosen + 1] = False
            symbols, piece = symbols[stays], piece[stays]
        if not done_symbols:
            return symbols, piece
        symbols, piece = np.concatenate(done_symbols), np.concatenate(done_pieces)
        order = np.argsort(piece, kind="stable")
        return symbols[order], piece[order]

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces not met before and keep their ids."""
        raw = [p.encode() for p in pieces]
        sizes = np.array([len(r) for r in raw])
        ids, piece = self.merge(self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)], np.repeat(np.arange(len(raw)), sizes))
        sizes = np.bincount(piece, minlength=len(raw))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, ids)
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))

    def split(self, text: str) -> list[str]:
        if not self.added or not any(t in text for t in self.added):
            return self.pieces.findall(text)
        return [p for part in self.split_added.split(text) for p in ([part] if part in self.added else self.pieces.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's ids begin."""
        if len(self.known) > KEPT_PIECES:
            self.forget()
        if not self.known and self.added:
            self.known = {t: k for k, t in enumerate(self.added)}
            self.ids = np.array(list(self.added.values()))
            self.starts, self.sizes = np.arange(len(self.ids)), np.ones(len(self.ids), np.int64)
        split = [self.split(t) for t in texts]
        new = set().union(*split).difference(self.known)
        if new:
            self.learn(sorted(new))
        counts = np.array([len(p) for p in split])
        slots = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        ids = self.ids[spread(self.starts[slots], self.sizes[slots])]
        ends = np.append(0, np.cumsum(self.sizes[slots]))
        return ids, ends[np.append(0, np.cumsum(counts))]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[bytes]:
        """The text of each run of ids ids[at[i]:at[i + 1]], as UTF-8."""
        sizes = self.token_sizes[ids]
        data = self.token_bytes[spread(self.token_starts[ids], sizes)]
        ends = np.append(0, np.cumsum(sizes))[at]
        return [data[a:b].tobytes().decode("utf-8", "replace").encode() for a, b in zip(ends[:-1], ends[1:])]


_loaded: dict[str, BytePairs] = {}


def _tokenizer(key: str, spec: str) -> BytePairs:
    """One tokenizer for each worker process and file."""
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = BytePairs(json.loads(spec))
    return _loaded[key]


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", doc_id: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Token ids of every text, with digests of the ids and of the text decoded from them.

    Returns doc_id, n_tokens, ids_sha256 (of little-endian unsigned 32-bit ids),
    decoded_sha256 (of the decoded UTF-8 text) and, if asked for, ids. A null or empty text
    has no ids. Repeated rows stay; other columns are left out. The tokenizer file is read
    where this is called and sent to the tasks; its size doesn't depend on the data.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    key = hashlib.sha256(spec.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encode(rows, data, offsets):
        tokenizer = _tokenizer(key, shared.value)
        raw = data.tobytes()
        ids, at = tokenizer.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])])
        ids32 = ids.astype("<u4")
        out = {
            "doc_id": rows.column(0),
            "n_tokens": np.diff(at),
            "ids_sha256": [hashlib.sha256(ids32[a:b].tobytes()).hexdigest() for a, b in zip(at[:-1], at[1:])],
            "decoded_sha256": [hashlib.sha256(t).hexdigest() for t in tokenizer.decode(ids, at)],
        }
        return out | ({"ids": lists(ids.astype(np.int32), at)} if with_ids else {})

    kind = dict(docs.dtypes)[doc_id]
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return map_texts(docs, text, {"doc_id": doc_id}, encode, schema)


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", doc_id: str = "doc_id") -> DataFrame:
    """doc_id and the text that each row's ids stand for; a null or empty list gives an empty text."""
    send_package(encoded.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    key = hashlib.sha256(spec.encode()).hexdigest()
    shared = encoded.sparkSession.sparkContext.broadcast(spec)

    def run(batches):
        for batch in batches:
            tokenizer = _tokenizer(key, shared.value)
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                rows = [np.array(x or [], np.int64) for x in part.column(1).to_pylist()]
                at = np.append(0, np.cumsum([len(x) for x in rows]))
                texts = tokenizer.decode(np.concatenate(rows), at)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([t.decode() for t in texts])], ["doc_id", "text"])

    return encoded.select(doc_id, ids).mapInArrow(run, f"doc_id {dict(encoded.dtypes)[doc_id]}, text string")


def documents_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count and digests, by the byte-level vocabulary in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=False)
