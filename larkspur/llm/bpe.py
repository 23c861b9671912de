"""Byte-level BPE over a whole corpus through a table of distinct words.

Words here are the tokenizer's own pre-tokens.  Texts are split in blocks of
documents; a block sends each of its distinct words once to the encoder,
where equal words from all blocks meet and are encoded once, and keeps for
every position the number of its word.  Joining the ids back by block and
position gives the ids of each text.  The texts themselves are never shuffled,
and what moves grows with the distinct words of each block.

Decoding joins ids to the byte pieces of the vocabulary, a table bounded by
the vocabulary's size.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larkspur.llm.arrays import gather_spans, mix64, powers, text_chunks
from larkspur.llm.tables import read_table
from larkspur.llm.winnowing import code_points

BLOCK_BYTES = 14 << 20
OTHER, LETTER, NUMBER, SPACE = range(4)
# Code points with the White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
               0x202F, 0x205F, 0x3000]
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    first = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)),
                        dtype=np.uint8, count=0x110000)
    kinds[WHITE_SPACE] = SPACE
    return kinds


@lru_cache(1)
def _codes() -> np.ndarray:
    return mix64(np.arange(1, 0x110001, dtype=np.uint64))


def split_points(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of each segment ``points[bounds[i]:bounds[i+1]]``
    start.  Together they cover every code point: contractions, letters,
    numbers or other signs with one leading space, and white space."""
    n = len(points)
    if not n:
        return np.zeros(0, dtype=np.int64)
    kinds = _kinds()[points]
    edge = np.zeros(n + 1, dtype=bool)
    edge[bounds] = True
    before = np.empty(n, dtype=np.uint8)
    before[0], before[1:] = 255, kinds[:-1]
    before[edge[:-1]] = 255
    after_blank = np.zeros(n, dtype=bool)
    after_blank[1:] = points[:-1] == 0x20
    after_blank &= ~edge[:-1]
    space = kinds == SPACE
    starts = (before != kinds) & ~(after_blank & ~space)
    # White space before a word: its last character stands alone or joins the word.
    last_space = space.copy()
    last_space[:-1] &= ~space[1:]
    last_space[-1] = False
    starts |= last_space & ~edge[1:]
    quotes = np.flatnonzero((points == 0x27) & starts)
    if len(quotes):
        ends = bounds[np.searchsorted(bounds, quotes, side="right")]
        for tail in CONTRACTIONS:
            at = quotes[quotes + len(tail) < ends]
            for step, letter in enumerate(tail, 1):
                at = at[points[at + step] == ord(letter)]
            starts[at + 1] = False
            follow = at + len(tail) + 1
            follow = follow[follow < n]
            starts[follow] |= kinds[follow] == LETTER
    return np.flatnonzero(starts)


@dataclass
class Vocabulary:
    """A byte-level BPE tokenizer: its JSON, special tokens and the bytes of
    every id, end to end (id i has piece_bounds[i] to piece_bounds[i + 1])."""

    definition: str
    specials: dict[str, int]
    pieces: np.ndarray
    piece_bounds: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        definition["truncation"] = definition["padding"] = None
        specials = {t["content"]: t["id"] for t in definition["added_tokens"]}
        # Byte-level vocabularies write bytes that aren't printable Latin-1 as U+0100 and up.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {chr(b): b for b in plain}
        letters |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        by_id = {i: bytes(letters[c] for c in piece) for piece, i in definition["model"]["vocab"].items()
                 if piece not in specials} | {i: s.encode() for s, i in specials.items()}
        pieces = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        return cls(json.dumps(definition), specials, np.frombuffer(b"".join(pieces), dtype=np.uint8),
                   np.concatenate([[0], np.cumsum([len(p) for p in pieces])]))

    @property
    def width(self) -> str:
        """The narrowest type that holds every id."""
        return "<u2" if len(self.piece_bounds) <= 1 << 16 else "<u4"

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """UTF-8 text of each list ids[bounds[i]:bounds[i + 1]]."""
        lengths = np.diff(self.piece_bounds)[ids]
        spans, _ = gather_spans(self.piece_bounds[ids], lengths)
        text = self.pieces[spans]
        ends = np.concatenate([[0], np.cumsum(lengths)])[bounds]
        whole = [text[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        return [t.decode("utf-8", "replace").encode() for t in whole]

    def round_trip(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[list[str], list[str], list[bytes]]:
        """SHA-256 of each list of ids (unsigned 32-bit, little-endian) and of
        its decoded text, and the text."""
        texts = self.decode(ids, bounds)
        packed = [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        return ([hashlib.sha256(p).hexdigest() for p in packed],
                [hashlib.sha256(t).hexdigest() for t in texts], texts)


@dataclass
class Block:
    """Some documents split into words: the distinct words (most frequent
    first) and, for every position, its word's number."""

    doc_ids: pa.Array
    words: pa.Array
    slots: np.ndarray
    counts: np.ndarray


def _special_bounds(data: np.ndarray, bounds: np.ndarray, specials: list[str]) -> np.ndarray:
    """Byte bounds of the texts and of the special tokens within them."""
    raw, cuts = data.tobytes(), [bounds]
    for token in specials:
        token, at = token.encode(), -1
        while (at := raw.find(token, at + 1)) >= 0:
            if bounds[np.searchsorted(bounds, at, side="right")] >= at + len(token):
                cuts.append([at, at + len(token)])
    return np.unique(np.concatenate(cuts))


def split_block(doc_ids: pa.Array, texts: pa.Array, specials: list[str]) -> Block:
    """Split a block of documents into distinct words and positions."""
    slots, counts, new_words = [], [], []
    # Hashes seen so far, ascending, and the order in which their words came.
    seen, numbers = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint32)
    for _, data, bounds in text_chunks(texts):
        cuts = _special_bounds(data, bounds, specials)
        points, at = code_points(data, np.concatenate([bounds, cuts]))
        at, segments = at[:len(bounds)], at[len(bounds):]
        starts = split_points(points, segments)
        if len(cuts) > len(np.unique(bounds)):  # a special token is one word
            raw = data.tobytes()
            for a, b, x, y in zip(cuts[:-1], cuts[1:], segments[:-1], segments[1:]):
                if raw[a:b].decode() in specials:
                    starts = starts[(starts <= x) | (starts >= y)]
        if len(starts):
            lengths = np.diff(starts, append=len(points))
            within = np.arange(len(points)) - np.repeat(starts, lengths)
            own = mix64(np.add.reduceat(_codes()[points] * powers(int(lengths.max()))[within], starts))
            found, first = np.unique(own, return_index=True)
            if len(seen):
                fresh = seen[np.minimum(np.searchsorted(seen, found), len(seen) - 1)] != found
                found, first = found[fresh], first[fresh]
            spans, offsets = gather_spans(starts[first], lengths[first])
            joined = points[spans].astype("<u4").tobytes().decode("utf-32-le")
            new_words.extend(joined[a:a + k] for a, k in zip(offsets.tolist(), lengths[first].tolist()))
            numbers = np.append(numbers, np.arange(len(seen), len(seen) + len(found), dtype=np.uint32))
            seen = np.append(seen, found)
            order = np.argsort(seen, kind="stable")
            seen, numbers = seen[order], numbers[order]
            slots.append(numbers[np.searchsorted(seen, own)])
        counts.append(np.diff(np.searchsorted(starts, at)))
    if not slots:
        return Block(doc_ids, pa.array([], pa.string()), np.zeros(0, np.uint32),
                     np.zeros(len(doc_ids), np.int64))
    often = np.argsort(-sum(np.bincount(part, minlength=len(seen)) for part in slots), kind="stable")
    rank = np.empty(len(seen), dtype=np.uint32)
    rank[often] = np.arange(len(seen))
    return Block(doc_ids, pa.array(new_words, pa.string()).take(pa.array(often)),
                 np.concatenate([rank[part] for part in slots]), np.concatenate(counts))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches of (doc_id, text) into blocks of at most BLOCK_BYTES or one text."""
    for batch in batches:
        for first, _, bounds in text_chunks(batch.column(1), BLOCK_BYTES):
            yield batch.slice(first, len(bounds) - 1)
            pa.default_memory_pool().release_unused()


def _block_key(partition: int, nth: int) -> int:
    """A number for the block; with 24 more bits for a word it fits into 63 for
    16 million partitions of 32,768 blocks each."""
    return (partition << 15) + nth


def _pack(slots: np.ndarray) -> bytes:
    """Numbers below 2^32, most of them small, as four compressed byte planes."""
    return zlib.compress(slots.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def encode_documents(documents: DataFrame, vocabulary: Vocabulary, digests: bool = False) -> DataFrame:
    """doc_id, n_tokens and ids array<int> for every row; with ``digests``, also
    ids_sha256 and decoded_sha256, of the ids and of the text decoded from them.

    The ids are those of the tokenizers library without added special tokens;
    special tokens written in a text are recognised.  Null and empty texts
    have no ids, repeated rows are encoded alike, and columns other than
    doc_id and text are not read.

    ``documents`` is read twice and must give the same partitions each time,
    as a scan of files does; a block whose two readings differ is an error.
    """
    from pyspark import TaskContext

    spark, specials = documents.sparkSession, list(vocabulary.specials)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shared = spark.sparkContext.broadcast(vocabulary)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
        for nth, block in enumerate(_blocks(batches)):
            yield (_block_key(TaskContext.get().partitionId(), nth),
                   split_block(block.column(0), block.column(1), specials))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, block in split(batches):
            place = (np.int64(key) << 24) + np.arange(len(block.words))
            for a in range(0, len(place), 1 << 16):
                yield pa.RecordBatch.from_arrays(
                    [block.words.slice(a, 1 << 16), pa.array(place[a:a + (1 << 16)])], ["word", "place"])

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, block in split(batches):
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([key], pa.int64()), "words": pa.array([len(block.words)], pa.int32()),
                "doc_ids": pa.array([block.doc_ids.to_pylist()], pa.list_(pa.int64())),
                "counts": pa.array([block.counts], pa.list_(pa.int32())),
                "slots": pa.array([_pack(block.slots)], pa.binary())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words arrive sorted, so equal ones stand together and are encoded once.
        # A task has one core; the library's own threads would only hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, last_word, last_ids = Tokenizer.from_str(shared.value.definition), None, None
        for batch in batches:
            column = batch.column(0).dictionary_encode()
            distinct = column.dictionary.to_pylist()
            known = distinct[:1] == [last_word]
            ids = [e.ids for e in tokenizer.encode_batch(distinct[known:], add_special_tokens=False)]
            ids = [last_ids, *ids] if known else ids
            last_word, last_ids = distinct[-1], ids[-1]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for own in ids for i in own), np.int32, int(lengths.sum()))
            word, place = column.indices.to_numpy(), batch.column(1).to_numpy()
            order = np.argsort(place, kind="stable")
            word, place = word[order], place[order]
            spans, offsets = gather_spans((np.cumsum(lengths) - lengths)[word], lengths[word])
            blocks, first = np.unique(place >> 24, return_index=True)
            cuts = np.append(first, len(place))
            token_cuts = np.append(offsets, len(spans))[cuts]
            tokens = flat[spans].astype(shared.value.width)
            slots, sizes, ends = place & 0xFFFFFF, lengths[word], list(zip(cuts[:-1], cuts[1:]))
            yield pa.RecordBatch.from_arrays([
                pa.array(blocks),
                # Slots ascend within a block, so their steps are small numbers.
                pa.array([_pack(np.diff(slots[a:b], prepend=0)) for a, b in ends], pa.binary()),
                pa.array([_pack(sizes[a:b]) for a, b in ends], pa.binary()),
                pa.array([tokens[a:b].tobytes() for a, b in zip(token_cuts[:-1], token_cuts[1:])], pa.binary())],
                ["block", "slots", "lengths", "ids"])

    def assemble(blocks: pa.Table, encoded: pa.Table) -> pa.Table:
        out = []
        none = np.zeros(0, np.int64)
        slots = np.concatenate([none, *(np.cumsum(_unpack(p.as_py()), dtype=np.int64) for p in encoded["slots"])])
        lengths = np.concatenate([none, *(_unpack(p.as_py()) for p in encoded["lengths"])])
        ids = np.frombuffer(b"".join(encoded.column("ids").to_pylist()), shared.value.width).astype(np.int32)
        for row in blocks.to_pylist():
            if not np.array_equal(np.sort(slots), np.arange(row["words"])):
                raise RuntimeError("the documents changed between two readings; write them to a table first")
            begin, size = np.empty(row["words"], np.int64), np.empty(row["words"], np.int64)
            begin[slots], size[slots] = np.cumsum(lengths) - lengths, lengths
            used, ids_of = _unpack(row["slots"]), pa.array(row["doc_ids"], pa.int64())
            ends = np.concatenate([[0], np.cumsum(row["counts"])]).astype(np.int64)
            first = 0
            while first < len(ids_of):  # some 260,000 words at a time
                last = int(np.searchsorted(ends, ends[first] + (1 << 18), side="right")) - 1
                last = min(max(last, first + 1), len(ids_of))
                part = used[ends[first]:ends[last]]
                spans, offsets = gather_spans(begin[part], size[part])
                cuts = np.append(offsets, len(spans))[ends[first:last + 1] - ends[first]].astype(np.int32)
                tokens = ids[spans]
                columns = [ids_of.slice(first, last - first), pa.array(np.diff(cuts), pa.int64()),
                           pa.ListArray.from_arrays(pa.array(cuts), pa.array(tokens))]
                if digests:
                    columns += [pa.array(c, pa.string()) for c in shared.value.round_trip(tokens, cuts)[:2]]
                out.append(pa.table(columns, names))
                first = last
        return pa.concat_tables(out) if out else pa.table(
            [pa.array([], kind) for kind in [pa.int64(), pa.int64(), pa.list_(pa.int32()), *[pa.string()] * 2]
             ][:len(names)], names)

    names = ["doc_id", "n_tokens", "ids", *["ids_sha256", "decoded_sha256"] * digests]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = (rows.mapInArrow(words, "word string, place long")
             .repartition(parts, "word").sortWithinPartitions("word")
             .mapInArrow(encode, "block long, slots binary, lengths binary, ids binary"))
    kept = rows.mapInArrow(positions, "block long, words int, doc_ids array<long>, counts array<int>, "
                                      "slots binary")
    return kept.groupBy("block").cogroup(table.groupBy("block")).applyInArrow(
        assemble, "doc_id long, n_tokens long, ids array<int>"
                  + ", ids_sha256 string, decoded_sha256 string" * digests)


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the decoded ``text`` and SHA-256 digests of the ids (unsigned 32-bit,
    little-endian) and of the text to rows of doc_id, n_tokens and ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            bounds = column.offsets.to_numpy().astype(np.int64)
            ids, bounds = column.flatten().to_numpy(), bounds - bounds[0]
            for a in range(0, len(column), 256):
                cuts = bounds[a:a + 257]
                of_ids, of_texts, texts = shared.value.round_trip(ids[cuts[0]:cuts[-1]], cuts - cuts[0])
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(a, 256) for c in batch.columns),
                     pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string()),
                     pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256", "text"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        decode, "doc_id long, n_tokens long, ids array<int>, ids_sha256 string, decoded_sha256 string, "
                "text string")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    vocabulary = Vocabulary.read(tokenizer_path())
    return encode_documents(read_table(spark, base_dir, "documents"), vocabulary, digests=True).drop("ids")
