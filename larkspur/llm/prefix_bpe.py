"""Byte-level BPE by prefixes, from a file of ranks.

For every prefix of a word exactly one token can stand last in the encoding.
It is the one token that ends the prefix and stays unmerged beside the last
token of the prefix before it.  Storing that token for each byte gives the
encoding of every prefix, so text can be appended without encoding anything
again, and an edit only touches the words around it.

Words are the matches of the tokenizer's split pattern; each is encoded on its
own.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.arrays import gather_spans, text_chunks
from larkspur.llm.bpe import split_points, tokenizer_path
from larkspur.llm.tables import read_table
from larkspur.llm.winnowing import code_points

NO_TOKEN = np.int64(1 << 40)
CHUNK = 4 << 20
# The split of a text up to some byte depends on at most two more characters.
AHEAD = 8


class IntTable:
    """A fixed mapping between non-negative integers that answers whole arrays."""

    def __init__(self, entries: dict[int, int], missing: int):
        keys = np.fromiter(entries, np.int64, len(entries))
        values = np.fromiter(entries.values(), np.int64, len(entries))
        self.shift = np.uint64(62 - len(keys).bit_length())  # at most half of the slots are taken
        self.keys = np.full((1 << (64 - int(self.shift))) + len(keys), -1, dtype=np.int64)
        self.values, self.missing = np.full(len(self.keys), missing, dtype=np.int64), missing
        slots = self._slots(keys)
        while len(keys):  # each key takes the first free slot from its own on
            free = self.keys[slots] < 0
            self.keys[slots[free]], self.values[slots[free]] = keys[free], values[free]
            left = self.keys[slots] != keys
            keys, values, slots = keys[left], values[left], slots[left] + 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def get(self, wanted: np.ndarray) -> np.ndarray:
        slots = self._slots(wanted)
        there, out = self.keys[slots], self.values[slots]
        rows = np.flatnonzero(there != wanted)
        out[rows] = self.missing
        rows = rows[there[rows] >= 0]
        while len(rows):
            slots[rows] += 1
            there = self.keys[slots[rows]]
            hit = there == wanted[rows]
            out[rows[hit]] = self.values[slots[rows[hit]]]
            rows = rows[~hit & (there >= 0)]
        return out


def _halves(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """The two tokens whose merge, the last one, makes ``piece``."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, NO_TOKEN) for a, b in zip(parts, parts[1:])]
        at = joined.index(min(joined))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return ranks[parts[0]], ranks[parts[1]]


@dataclass
class RankedVocabulary:
    """Tokens and their ranks, which are also their ids.

    ``pieces`` holds the bytes of all tokens end to end.  A trie of all tokens
    has the ``edges`` state << 8 | byte, and ``token_at`` names the token that
    ends in a state.  ``pairs`` maps left << 32 | right to the token that the two
    merge into.  ``halves`` are the two tokens that a token was merged from last.
    """

    pieces: np.ndarray
    piece_bounds: np.ndarray
    edges: IntTable
    token_at: np.ndarray
    pairs: IntTable
    halves: np.ndarray

    @classmethod
    def read(cls, path: str) -> RankedVocabulary:
        """Read a file of lines "base64 of the bytes, blank, rank".  Every byte
        must be a token that ranks before all longer ones."""
        with open(path, "rb") as file:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
        if sorted(ranks[bytes([b])] for b in range(256)) != list(range(256)):
            raise ValueError("the first 256 ranks must be the single bytes")
        states, edges, pairs = {b"": 0}, {}, {}
        by_rank = [b""] * (max(ranks.values()) + 1)
        halves = np.zeros((len(by_rank), 2), dtype=np.int64)
        for piece, rank in ranks.items():
            by_rank[rank] = piece
            for i in range(1, len(piece) + 1):
                if piece[:i] not in states:
                    states[piece[:i]] = len(states)
                    edges[states[piece[:i - 1]] << 8 | piece[i - 1]] = states[piece[:i]]
                if piece[:i] in ranks and piece[i:] in ranks:
                    pairs[ranks[piece[:i]] << 32 | ranks[piece[i:]]] = rank
            if len(piece) > 1:
                halves[rank] = _halves(piece, ranks)
        token_at = np.full(len(states), -1, dtype=np.int64)
        for piece, rank in ranks.items():
            token_at[states[piece]] = rank
        return cls(np.frombuffer(b"".join(by_rank), dtype=np.uint8),
                   np.append(0, np.cumsum([len(piece) for piece in by_rank])),
                   IntTable(edges, -1), token_at, IntTable(pairs, NO_TOKEN), halves)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.piece_bounds)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two neighbouring tokens remain as they are.

        Going back in time, the later of the two merges is undone again and
        again; the tokens would have joined if the pieces that then touch have
        a merge that ranks before the one undone.  Equal merges go from left to
        right.
        """
        apart = np.ones(len(left), dtype=bool)
        rows, before = np.arange(len(left)), np.full(len(left), NO_TOKEN)
        while len(rows):
            joins = self.pairs.get(left << 32 | right) < before
            apart[rows[joins]] = False
            more = ~joins & (np.maximum(left, right) >= 256)
            rows, left, right = rows[more], left[more], right[more]
            undo_left = left > right
            before = np.where(undo_left, left, right + 1)
            left, right = (np.where(undo_left, self.halves[left, 1], left),
                           np.where(undo_left, right, self.halves[right, 0]))
        return apart

    def last_tokens(self, data: np.ndarray, bounds: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
        """For every byte of the words ``data[bounds[i]:bounds[i + 1]]`` the last
        token of the encoding of the word up to and with that byte.

        ``known`` may hold tokens found before, and -1 from the first byte of a
        word on whose token is to be found.
        """
        sizes = np.diff(bounds)
        last = np.full(len(data), -1, dtype=np.int64) if known is None else known.astype(np.int64)
        first, end = np.repeat(bounds[:-1], sizes), np.repeat(bounds[1:], sizes)
        start = np.arange(len(data))
        # Tokens from a place on matter only if one of them can end where none is known.
        start = at = start[last[np.minimum(start + int(self.lengths.max()), end) - 1] < 0]
        state, found = np.zeros(len(start), dtype=np.int64), []
        while len(start):
            state = self.edges.get(state << 8 | data[at])
            token = self.token_at[state]
            hit = (state >= 0) & (token >= 0) & (last[at] < 0)
            found.append(np.stack([start[hit], at[hit], token[hit]]))
            more = (state >= 0) & (at + 1 < end[start])
            start, at, state = start[more], at[more] + 1, state[more]
        # By length of the prefix, then the longest token first: it mostly fits.
        nth = np.repeat(np.arange(len(found)), [part.shape[1] for part in found])[::-1]
        start, at, token = np.concatenate(found, axis=1)[:, ::-1] if found else np.zeros((3, 0), np.int64)
        group = (at - first[at]) * len(found) - nth
        order = np.argsort(group, kind="stable")
        start, at, token, group = start[order], at[order], token[order], group[order]
        steps = np.flatnonzero(np.diff(group, prepend=-NO_TOKEN, append=NO_TOKEN))
        for a, b in zip(steps[:-1], steps[1:]):
            open_ = np.flatnonzero(last[at[a:b]] < 0) + a
            inner = start[open_] > first[at[open_]]
            fits = ~inner
            fits[inner] = self.stay_apart(last[start[open_[inner]] - 1], token[open_[inner]])
            last[at[open_[fits]]] = token[open_[fits]]
        return last

    def tokens(self, last: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each word, read backwards from its end, and their bounds."""
        rows, at, lengths = np.arange(len(bounds) - 1), bounds[1:] - 1, self.lengths
        taken = []
        while len(rows):
            more = at >= bounds[rows]
            rows, at = rows[more], at[more]
            taken.append((rows, last[at]))
            at = at - lengths[last[at]]
        rows, tokens = (np.concatenate(part) for part in zip(*taken)) if taken else np.zeros((2, 0), np.int64)
        order = np.lexsort((-np.arange(len(rows)), rows))
        return tokens[order], np.searchsorted(rows[order], np.arange(len(bounds)))

    def decode(self, tokens: np.ndarray) -> bytes:
        spans, _ = gather_spans(self.piece_bounds[tokens], self.lengths[tokens])
        return self.pieces[spans].tobytes()


def _split(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bytes at which the words of the texts ``data[bounds[i]:bounds[i + 1]]``
    start, and the end of the last one."""
    points, at = code_points(data, bounds)
    leads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    return leads[np.append(split_points(points, at), len(points))]


@dataclass
class EncodedTexts:
    """Tokens of some texts: text i has bounds[i] to bounds[i + 1].  ``last``
    holds, for each byte of the texts, the last token of its word up to there,
    and the token's complement (a negative number) where the word ends."""

    tokens: np.ndarray
    bounds: np.ndarray
    last: np.ndarray | None


def encode_texts(data: np.ndarray, bounds: np.ndarray, vocabulary: RankedVocabulary,
                 prefixes: bool = False) -> EncodedTexts:
    """Encode the texts ``data[bounds[i]:bounds[i + 1]]``, each different word once."""
    cuts = _split(data, bounds)
    words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)),
                                                                     pa.py_buffer(np.ascontiguousarray(data))])
    words = words.dictionary_encode()
    number, distinct = words.indices.to_numpy(), words.dictionary
    ends = np.frombuffer(distinct.buffers()[1], np.int64, len(distinct) + 1) if len(distinct) else np.zeros(1, np.int64)
    letters = np.frombuffer(distinct.buffers()[2], np.uint8, int(ends[-1])) if ends[-1] else np.zeros(0, np.uint8)
    last = vocabulary.last_tokens(letters, ends)
    tokens, token_ends = vocabulary.tokens(last, ends)
    spans, offsets = gather_spans(token_ends[number], np.diff(token_ends)[number])
    out = EncodedTexts(tokens[spans], np.append(offsets, len(spans))[np.searchsorted(cuts[:-1], bounds)], None)
    if prefixes:
        last[ends[1:] - 1] ^= -1
        out.last = last[gather_spans(ends[number], np.diff(ends)[number])[0]]
    return out


def edit_text(data: bytes, last: np.ndarray, start: int, stop: int, added: bytes,
              vocabulary: RankedVocabulary) -> tuple[bytes, np.ndarray]:
    """Replace bytes start:stop of a text and bring its ``last`` tokens up to date.

    Only words near the edit are split and encoded again: from the last one
    that the edit can't change to the first one that starts where an old word
    started.  Prefixes of those words that the edit leaves alone are kept.
    """
    text = data[:start] + added + data[stop:]
    moved, fresh = len(text) - len(data), start + len(added)
    old = np.append(0, np.flatnonzero(last < 0) + 1)
    begin = int(old[max(np.searchsorted(old, start - AHEAD, side="right") - 1, 0)])
    window = 64
    while True:
        end = min(fresh + window, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        part = np.frombuffer(text[begin:end], np.uint8)
        cuts = begin + _split(part, np.array([0, len(part)]))
        sure = (cuts >= fresh) & ((cuts <= end - AHEAD) | (end == len(text))) & np.isin(cuts - moved, old)
        if sure.any():
            break
        window *= 4
    cuts = cuts[:int(sure.argmax()) + 1]
    close = int(cuts[-1])
    known = np.full(close - begin, -1, dtype=np.int64)
    for word, word_end in zip(cuts[:-1], cuts[1:]):
        if word >= start:
            break
        at = int(np.searchsorted(old, word))
        if old[at] == word:
            same = slice(int(word), int(min(start, word_end, old[at + 1])))
            known[same.start - begin:same.stop - begin] = np.where(last[same] < 0, ~last[same], last[same])
    found = vocabulary.last_tokens(np.frombuffer(text[begin:close], np.uint8), cuts - begin, known)
    found[cuts[1:] - begin - 1] ^= -1
    return text, np.concatenate([last[:begin], found, last[close - moved:]])


def _pairs(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def encode_by_prefixes(documents: DataFrame, vocabulary: RankedVocabulary) -> DataFrame:
    """doc_id, text, n_tokens, ids array<int> and last_tokens array<int> for every row.

    The ids are those of the tiktoken library without special tokens.
    ``last_tokens`` holds one number for each UTF-8 byte of the text (see
    ``EncodedTexts``); ``edit_documents`` goes on from there.  Null texts count as
    empty ones, without tokens.  Repeated rows are encoded alike, rows without
    an id are kept, and columns other than doc_id and text are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column(1)):
                got = encode_texts(data, bounds, shared.value, prefixes=True)
                lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, pa.int32()))
                         for cuts, values in ((got.bounds, got.tokens), (bounds, got.last))]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, len(bounds) - 1) for c in batch.columns),
                     pa.array(np.diff(got.bounds), pa.int64()), *lists],
                    ["doc_id", "text", "n_tokens", "ids", "last_tokens"])

    return _pairs(documents).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, text string, n_tokens long, ids array<int>, last_tokens array<int>")


def edit_documents(edits: DataFrame, vocabulary: RankedVocabulary) -> DataFrame:
    """Apply an edit to every row and return the columns of ``encode_by_prefixes``.

    A row holds doc_id, text and last_tokens as encoded, and the edit: from
    character ``start`` (0 is the first) ``removed`` characters give way to the
    text ``added``.  Places beyond the text mean its end, and nulls mean the end,
    0 and no text, so a row with ``added`` alone appends.
    """
    shared = edits.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(len(batch)):
                doc, text, last, start, removed, added = (column[row] for column in batch.columns)
                text, last = text.as_py(), last.values.to_numpy().astype(np.int64)
                start = max(start.as_py(), 0) if start.is_valid else len(text)
                before = len(text[:start].encode())
                gone = len(text[start:start + max(removed.as_py(), 0)].encode())
                data, last = edit_text(text.encode(), last, before, before + gone, added.as_py().encode(), shared.value)
                ends = np.append(0, np.flatnonzero(last < 0) + 1)
                tokens, _ = shared.value.tokens(np.where(last < 0, ~last, last), ends)
                out.append((doc.as_py(), data.decode(), len(tokens), tokens.astype(np.int32), last.astype(np.int32)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out), kinds)],
                                             ["doc_id", "text", "n_tokens", "ids", "last_tokens"])

    none = F.lit("")
    return edits.select(
        F.col("doc_id").cast("long"), F.coalesce("text", none).alias("text"),
        F.coalesce(F.col("last_tokens").cast("array<int>"), F.array().cast("array<int>")).alias("last_tokens"),
        F.col("start").cast("int"), F.coalesce(F.col("removed").cast("int"), F.lit(0)).alias("removed"),
        F.coalesce("added", none).alias("added")).mapInArrow(
        run, "doc_id long, text string, n_tokens long, ids array<int>, last_tokens array<int>")


def token_digests(documents: DataFrame, vocabulary: RankedVocabulary) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the ids (decimal, joined by commas)
    and of the bytes decoded from them, for every row; texts as in
    ``encode_by_prefixes``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shown = [str(i) for i in range(len(shared.value.lengths))]
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column(1), CHUNK):
                got = encode_texts(data, bounds, shared.value)
                texts = [got.tokens[a:b] for a, b in zip(got.bounds[:-1], got.bounds[1:])]
                lists = (",".join([shown[i] for i in tokens.tolist()]) for tokens in texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(np.diff(got.bounds), pa.int64()),
                     pa.array([hashlib.sha256(ids.encode()).hexdigest() for ids in lists], pa.string()),
                     pa.array([hashlib.sha256(shared.value.decode(tokens)).hexdigest() for tokens in texts],
                              pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _pairs(documents).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document under the
    multilingual vocabulary."""
    vocabulary = RankedVocabulary.read(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return token_digests(read_table(spark, base_dir, "documents"), vocabulary)
