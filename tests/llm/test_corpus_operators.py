"""Each corpus operator against a plain version on small made-up rows that
include nulls, empty texts, copies and clashing extra columns."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larkspur.llm import bpe, mixing, quality, sharding, toxicity, vectors, winnowing
from larkspur.llm.arrays import text_chunks, words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, score double, copies int, part int, n_tokens int"


def made_up_texts(seed: int = 1, count: int = 60) -> list[tuple[int, str | None, str | None]]:
    """Invented documents: random words, near copies, exact copies, odd ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgéß漢", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([2, 4, 5, 40, 120]))) for _ in range(count)]
    for base in range(0, 20, 4):
        words = texts[base].split(" ")
        for _ in range(4):
            edited = list(words)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append(" ".join(edited).upper() if base == 8 else "  ".join(edited))
    texts += ["", None, " \n\t ", "one", "one", "It's we'll 'quoted' <|endoftext|>x\r\n\n  12三 ", "word " * 3000,
              "x" * 5000]
    return [(i * 7, text, [None, "b", "a", "c"][i % 4]) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents") / "documents.parquet")
    spark.createDataFrame([(*row, 0.5, 3, 1, 9) for row in rows], SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_match_a_regular_expression(rows):
    column = pa.array([text for _, text, _ in rows])
    for first, data, bounds in text_chunks(column, 2000):
        words = words_of(data, bounds)
        for i in range(len(bounds) - 1):
            spans = slice(words.bounds[i], words.bounds[i + 1])
            found = [bytes(data[s:s + n]).decode() for s, n in zip(words.starts[spans], words.lengths[spans])]
            assert found == WORD.findall(rows[first + i][1] or "")


def shingles(text: str | None) -> frozenset:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)] or [tuple(words)] * bool(words)
    return frozenset(grams)


def test_tokens_equal_the_tokenizers_library(documents, rows):
    tokenizer = Tokenizer.from_file(bpe.tokenizer_path())
    vocabulary = bpe.Vocabulary.read(bpe.tokenizer_path())
    got = {r["doc_id"]: r for r in bpe.decode_tokens(bpe.encode_documents(documents, vocabulary),
                                                     vocabulary).collect()}
    assert len(got) == len(rows)
    for doc, text, _ in rows:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[doc]["ids"] == expected and got[doc]["n_tokens"] == len(expected)
        assert got[doc]["text"] == (text or "")
        assert got[doc]["ids_sha256"] == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()


def test_block_numbers_fit_for_very_many_partitions():
    last = bpe._block_key((1 << 24) - 1, (1 << 15) - 1)
    assert (last << 24) + (1 << 24) - 1 == (1 << 63) - 1
    assert bpe._block_key(40_000, 0) > bpe._block_key(39_999, (1 << 15) - 1)


def test_documents_without_an_id_come_last_among_fingerprints(spark):
    rows = [(2, "second text"), (1, "first text"), (None, "b no id"), (None, "a no id"), (2, "another second")]
    got = winnowing.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    order = ["another second", "second text", "first text", "a no id", "b no id"]
    edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(order, order[1:] + order[:1])]
    assert sorted(r["edited_sha256"] for r in got) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in edited)
    assert sum(r["doc_id"] is None for r in got) == 2


def test_words_split_as_the_tokenizers_library_splits():
    splitter = Tokenizer.from_file(bpe.tokenizer_path()).pre_tokenizer
    rng = random.Random(3)
    signs = list("'''sstdmreell  \n\t ab1é!?  ²x\x1c\x85漢́")
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 14)))
        starts = bpe.split_points(np.array([ord(c) for c in text], dtype=np.uint32), np.array([0, len(text)]))
        assert starts.tolist() == [a for _, (a, _) in splitter.pre_tokenize_str(text)]


def test_winnowing_keeps_the_rightmost_minimum_of_every_window():
    rng = np.random.default_rng(2)
    text = rng.integers(0, 3, 400).astype(np.uint32)
    prints = winnowing.winnow(text, np.array([0, 400]))
    every = {i: winnowing.winnow(text[i:i + winnowing.GRAM], np.array([0, winnowing.GRAM])).hashes[0]
             for i in range(400 - winnowing.GRAM + 1)}
    expected = set()
    for first in range(len(every) - winnowing.WINDOW + 1):
        window = range(first, first + winnowing.WINDOW)
        expected.add(min(window, key=lambda i: (every[i], -i)))
    assert prints.positions.tolist() == sorted(expected)
    assert prints.hashes.tolist() == [every[i] for i in sorted(expected)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_edited_texts_use_the_next_document(documents, rows, partitions):
    got = {r["doc_id"]: r for r in winnowing.edited_fingerprints(documents, partitions).collect()}
    ordered = sorted(rows, reverse=True, key=lambda row: row[0])
    assert len(got) == len(rows)
    for i, (doc, text, _) in enumerate(ordered):
        text, after = text or "", ordered[(i + 1) % len(ordered)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[doc]["n_chars"] == len(text)
        assert got[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[doc]["near_edited"] <= 1


def test_mix_meets_the_targets_and_repeats_itself(documents, rows):
    # Whole documents can't come near a target that one of them dwarfs.
    documents = documents.where("coalesce(length(text), 0) < 10000")
    rows = [row for row in rows if len(row[1] or "") < 10000]
    got = mixing.mix(documents).collect()
    again = mixing.mix(documents.repartition(5)).collect()
    assert sorted(got) == sorted(again) and len(got) == len(rows)
    source = {doc: name for doc, _, name in rows}
    for name in (None, "a", "b", "c"):
        own = [r for r in got if source[r["doc_id"]] == name]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.05)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)


def test_gaps_close_as_near_as_an_exhaustive_search_gets():
    rng = random.Random(5)
    for _ in range(200):
        sizes = [(rng.randint(1, 60), row) for row in range(8)]
        gap, changes = rng.randint(0, 60), None
        changes = mixing.close_gap(gap, sizes[:4], sizes[4:])
        assert all((change == 1) == (row < 4) for row, change in changes.items())
        left = abs(gap - sum(sizes[row][0] * change for row, change in changes.items()))
        near = min(abs(gap - a + b) for a in [0, *(s for s, _ in sizes[:4])] for b in [0, *(s for s, _ in sizes[4:])])
        best = min(abs(gap - sum(s for s, r in sizes[:4] if bits >> r & 1) + sum(s for s, r in sizes[4:] if bits >> r & 1))
                   for bits in range(256))
        assert best <= left <= near


def test_mix_tells_documents_with_missing_and_shared_ids_apart(spark):
    rows = [(i % 3 or None, " ".join(["w"] * (i % 11 + 1)) + f" {i}", "ab"[i % 2]) for i in range(600)]
    rows += [rows[0]] * 5
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in got)
    for size in {r["source_size"] for r in got}:
        own = [r for r in got if r["source_size"] == size]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)


def test_cheapest_flow_prefers_first_copies_in_overlapping_sources():
    flow = mixing.cheapest_flow({"a": 100, "ab": 100, "b": 10}, {"a": "a", "ab": "ab", "b": "b"},
                                {"a": 120, "b": 90})
    assert flow == {("a", "a"): 100, ("ab", "a"): 20, ("ab", "b"): 80, ("b", "b"): 10}


def test_targets_stop_at_twice_the_source():
    assert mixing.target_words({"a": 10, "b": 100}, {"a": 3, "b": 1}, 165) == {"a": 20, "b": 145}


def test_shards_are_stable_weighted_and_gapless(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    got = sharding.shard_documents(docs, [1.0, 1.0, 2.0]).collect()
    counts = np.bincount([r["shard"] for r in got])
    assert np.allclose(counts / 6000, [0.25, 0.25, 0.5], atol=0.03)
    for shard in range(3):
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(counts[shard]))
    assert all(r["grown_shard"] in (r["shard"], 3) for r in got) and {r["size"] for r in got} == {18}


@pytest.mark.parametrize("part_rows", [vectors.PART_ROWS, 8])
def test_neighbours_are_nearly_those_of_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vectors, "PART_ROWS", part_rows)  # 8 deals every list out in several parts
    rng = np.random.default_rng(4)
    made = rng.normal(size=(1500, 16))
    made[700:1000] = made[700]  # a vector that repeats very often
    data = [(i, v.tolist()) for i, v in enumerate(made)]
    data += [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [None] * 16), (2400, [1.0])]
    got = vectors.nearest_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()
    hits = 0
    for query in range(0, 1500, 100):
        far = np.sqrt(((made - made[query]) ** 2).sum(axis=1))
        near = [i for i in np.lexsort((np.arange(1500), far)) if i != query][:10]
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query)
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert np.allclose([s for _, _, s in found], far[[v for _, v, _ in found]])
        hits += len({v for _, v, _ in found} & set(near))
    assert hits >= 0.9 * 150 and len(got) == 150


def test_repeated_vectors_count_once_and_shared_ids_stay_apart(spark):
    rng = np.random.default_rng(6)
    made = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(30, 40)))]
    made.append((0, rng.normal(size=40).tolist()))  # another vector with the id of the query
    table = spark.createDataFrame(made * 3 + made[:1] * 500, "vec_id long, embedding array<double>").repartition(7)
    got = vectors.nearest_vectors(table).collect()
    wanted = []
    for query, vector in (made[0], made[-1]):
        far = sorted((float(np.linalg.norm(np.subtract(v, vector))), i) for i, v in made if i != query)
        wanted += [(query, rank, i, pytest.approx(score)) for rank, (score, i) in enumerate(far[:10], 1)]
    order = lambda rows: sorted(rows, key=lambda row: (row[1], row[2]))
    assert order(map(tuple, got)) == order(wanted)


def labelled(seed: int, count: int, bad: str) -> list[tuple[str, int]]:
    """Invented texts; those of class 1 hold an inflected form of ``bad``."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(200)]
    out = []
    for i in range(count):
        words = rng.choices(vocabulary, k=rng.randint(5, 150))
        if i % 3 == 0:
            words[rng.randrange(len(words))] = bad + rng.choice(["", "s", "ish", "er"])
        out.append((" ".join(words), int(i % 3 == 0)))
    return out


def test_toxicity_finds_one_bad_word_in_long_texts():
    model = toxicity.fit_toxicity(labelled(1, 400, "zounds"))
    held = labelled(1, 900, "zounds")[400:]
    scores = model.score(pa.array([text for text, _ in held]))
    assert np.mean((scores >= 0.3) == np.array([label for _, label in held])) > 0.95


def test_quality_tells_prose_from_shouting():
    made = [(text.upper().replace(" ", "!! ") if i % 4 == 0 else text, int(i % 4 > 0))
            for i, (text, _) in enumerate(labelled(2, 600, "x"))]
    model = quality.fit_quality(made[:300])
    scores = model.score(pa.array([text for text, _ in made[300:]]))
    assert np.mean((scores >= 0.7) == np.array([label for _, label in made[300:]])) > 0.95


def test_pairwise_terms_equal_the_double_sum():
    model = quality.fit_quality(labelled(3, 60, "x"), passes=2)
    _, data, bounds = next(text_chunks(pa.array(["one two two three!"])))
    features = quality.features_of(data, bounds)
    logit, _, dense = model.parts(features)
    x = np.append(features.values, dense[0])
    rows = np.append(features.rows, quality.WORD_ROWS + np.arange(len(quality.STATISTICS)))
    pairs = sum(model.factors[rows[i]] @ model.factors[rows[j]] * x[i] * x[j]
                for i in range(len(x)) for j in range(i))
    assert logit[0] == pytest.approx(model.bias + model.linear[rows] @ x + pairs, abs=1e-3)


def test_classifiers_score_empty_and_null_texts_and_fit_without_examples(documents):
    for fit, score in ((toxicity.fit_toxicity, toxicity.score_toxicity), (quality.fit_quality, quality.score_quality)):
        assert all(r["score"] == 0.5 for r in score(documents, fit([])).collect())
        got = score(documents, fit(labelled(5, 60, "zounds"))).collect()
        assert len(got) == documents.count() and all(0 <= r["score"] <= 1 for r in got)


def test_pipeline_keeps_different_texts_without_an_id_or_with_a_shared_one(spark):
    import corpus_pipeline

    text = lambda seed: " ".join(random.Random(seed).choices("abcdefghijklmnop", k=40))
    different = [(None, text(1)), (None, text(2)), (5, text(3)), (5, text(4)), (6, text(5)), (None, ""), (7, None)]
    copies = [(None, text(5)), (9, text(5) + " z"), (6, text(5)), (None, text(1))]
    docs = spark.createDataFrame([(*row, "web") for row in different + copies],
                                 "doc_id long, text string, source string")
    order = lambda rows: sorted(((r[0], r[1]) for r in rows), key=str)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert order(kept) == order(different)
    # A single source is mixed to half again its size, so each text is there once or twice.
    mixed = order(corpus_pipeline.mix_sources(spark, spark.createDataFrame(kept, docs.schema), "").collect())
    assert all(mixed.count(row) in (1, 2) for row in different if row[1])


def test_pipeline_stages_keep_the_columns_of_documents(spark):
    import corpus_pipeline

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns and kept.count() > 0, name
    assert corpus_pipeline.run(spark, base).where("n_tokens > 0").count() > 0


def test_mix_starts_no_python_workers_for_its_small_tables(documents):
    plan = mixing.mix(documents)._jdf.queryExecution().toString()
    assert "LogicalRDD" not in plan and "ExistingRDD" not in plan
