"""Mixing overlapping sources to target weights with a minimum-cost flow.

Documents are first aggregated by membership pattern, the set of sources that
hold them.  Each pattern can give its words once for free and again at a
growing cost per repetition.  The cheapest flow of words from patterns to
source quotas says how many words each pattern gives; then seeded documents
are selected so that each pattern gives just that many.

The driver sees one row per source and per pattern, never documents, except
for a few of each pattern that close its last gap.
"""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.tables import read_table, small_table
from larkspur.session import fresh_path

WEIGHTS = (3, 1, 2)
SHARE_OF_ALL = 1.5
MOST_COPIES = 2
BUCKETS = 4096
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"
PATTERN = pa.field("pattern", pa.list_(pa.string()))


def target_words(sizes: dict, weights: dict, total: float, most: float = MOST_COPIES) -> dict:
    """Share ``total`` words among sources by weight, none above ``most``
    times its size; what that cuts off is shared again among the others."""
    targets, open_sources = {}, set(sizes)
    while open_sources:
        rest = total - sum(targets.values())
        weight = sum(weights[s] for s in open_sources)
        share = {s: rest * weights[s] / weight for s in open_sources}
        full = {s for s in open_sources if share[s] > most * sizes[s]}
        if not full:
            return targets | share
        targets |= {s: most * sizes[s] for s in full}
        open_sources -= full
    return targets


def cheapest_flow(capacity: dict, members: dict, quotas: dict, copies: int = MOST_COPIES) -> dict:
    """Words that each pattern sends to each of its sources.

    ``capacity`` has the words of a pattern, which it can give ``copies``
    times; the n-th time costs n - 1 a word.  Meets all quotas it can, as
    cheaply as it can, by successive shortest paths.
    """
    edges: list[list] = []  # from, to, words left, cost; the reverse edge follows
    leaving = defaultdict(list)

    def link(a, b, words: int, cost: int) -> None:
        for edge in ([a, b, words, cost], [b, a, 0, -cost]):
            leaving[edge[0]].append(len(edges))
            edges.append(edge)

    for pattern, words in capacity.items():
        for nth in range(copies):
            link("start", ("from", pattern), words, nth)
        for source in members[pattern]:
            link(("from", pattern), ("to", source), copies * words, 0)
    for source, words in quotas.items():
        link(("to", source), "end", words, 0)
    while True:
        cost, via, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            node = queue.popleft()
            for e in leaving[node]:
                _, to, left, price = edges[e]
                if left > 0 and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + price, e
                    queue.append(to)
        if "end" not in via:
            break
        path, node = [], "end"
        while node != "start":
            path.append(via[node])
            node = edges[via[node]][0]
        words = min(edges[e][2] for e in path)
        for e in path:
            edges[e][2] -= words
            edges[e ^ 1][2] += words
    return {(a[1], b[1]): edges[e ^ 1][2] for e, (a, b, _, _) in enumerate(edges)
            if e % 2 == 0 and a != "start" and b != "end"}


def _class_of(size: Column) -> Column:
    return F.floor(F.log2(size)).cast("int")


def close_gap(gap: int, more: list[tuple[int, int]], fewer: list[tuple[int, int]]) -> dict[int, int]:
    """Rows (size, row) to take once more (1) or once less (-1) so that the sizes
    come near ``gap``: the best single row or exchange of two, again and again."""
    changes: dict[int, int] = {}
    while gap:
        add = [(0, None)] + [r for r in more if r[1] not in changes]
        drop = [(0, None)] + [r for r in fewer if r[1] not in changes]
        left = np.abs(gap - np.array([r[0] for r in add])[:, None] + np.array([r[0] for r in drop])[None])
        i, j = np.unravel_index(left.argmin(), left.shape)
        if left[i, j] >= abs(gap):
            break
        gap += drop[j][0] - add[i][0]
        changes |= {row: change for row, change in ((add[i][1], 1), (drop[j][1], -1)) if row is not None}
    return changes


def select_documents(sized: DataFrame, wanted: dict) -> DataFrame:
    """Add ``taken``: the words each document gives so that each pattern gives
    about ``wanted[pattern]`` words.

    ``sized`` is a stored table of row (a key of its own for every row), drawn (a
    seeded hash of the document), size and pattern.  Every document gives the
    whole copies that all can give; hash buckets give one copy more, and a few
    documents of every size class, taken once more or once less, close the gap
    that the last bucket leaves.
    """
    spark = sized.sparkSession
    rows = sized.withColumn("_bucket", F.pmod("drawn", F.lit(BUCKETS)).cast("int"))
    plan = small_table(spark, [(list(p), words) for p, words in wanted.items()],
                       pa.schema([PATTERN, ("wanted", pa.int64())]))
    sums = rows.groupBy("pattern", "_bucket").agg(F.sum("size").alias("words"))
    # A pattern has at most BUCKETS rows here.
    own = Window.partitionBy("pattern")
    sums = sums.join(F.broadcast(plan), "pattern").withColumn("_all", F.greatest(F.sum("words").over(own), F.lit(1)))
    rest, running = F.col("wanted") % F.col("_all"), F.sum("words").over(own.orderBy("_bucket"))
    edges = sums.withColumn("_fits", running <= rest).groupBy("pattern").agg(
        F.first(F.floor(F.col("wanted") / F.col("_all")).cast("int")).alias("copies"),
        F.coalesce(F.min(F.when(~F.col("_fits"), F.col("_bucket"))), F.lit(BUCKETS)).alias("edge"),
        (F.first(rest) - F.coalesce(F.sum(F.when(F.col("_fits"), F.col("words"))), F.lit(0))).alias("gap"))
    edges = [tuple(r) for r in edges.collect()]  # one row for each pattern
    planned = rows.join(F.broadcast(small_table(spark, edges, pa.schema(
        [PATTERN, ("copies", pa.int32()), ("edge", pa.int32()), ("gap", pa.int64())]))), "pattern").withColumn(
        "_more", (F.col("_bucket") < F.col("edge")).cast("int"))
    few = (planned.where("size > 0").groupBy(
        "pattern", "_more", _class_of(F.col("size")), F.pmod(F.shiftright("drawn", 16), F.lit(8)))
        .agg(F.min(F.struct("drawn", "size", "row")).alias("one"))
        .select("pattern", "_more", "one.size", "one.row", "one.drawn").collect())
    candidates = defaultdict(list)
    for r in sorted(few, key=lambda r: (r["size"], r["drawn"])):
        candidates[tuple(r["pattern"]), r["_more"]].append((r["size"], r["row"]))
    changes = [change for pattern, _, _, gap in edges
               for change in close_gap(gap, candidates[tuple(pattern), 0], candidates[tuple(pattern), 1]).items()]
    changed = F.broadcast(small_table(spark, changes, pa.schema([("row", pa.int64()), ("_change", pa.int32())])))
    copies = F.col("copies") + F.col("_more") + F.coalesce("_change", F.lit(0))
    return (planned.join(changed, "row", "left").withColumn("copies", copies)
            .withColumn("taken", (F.col("size") * F.col("copies")).cast("long"))
            .drop("row", "drawn", "_bucket", "_more", "_change", "edge", "gap"))


def mix(documents: DataFrame) -> DataFrame:
    """Mix documents of the column ``source``: doc_id, size, source_size,
    target, taken and copies for every row.

    Sources in order of their names (by code point, null last) weigh 3, 1, 2,
    3, ... and share half again as many words as there are.  Null texts have
    no words.  Documents without an id, or with one that others share, are told
    apart by their texts; repeated rows count as often as they are there.  A
    document belongs to its one source; :func:`cheapest_flow` and
    :func:`select_documents` take documents of several.
    """
    spark = documents.sparkSession
    path = fresh_path(spark, "sizes")
    # A name can't hold the null source, so patterns mark names with "=".
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
        F.xxhash64("doc_id", "text", F.lit(SEED)).alias("drawn"), F.array(source).alias("pattern"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).write.parquet(path)
    sized = spark.read.parquet(path)
    capacity = {tuple(r["pattern"]): r["words"]
                for r in sized.groupBy("pattern").agg(F.sum("size").alias("words")).collect()}
    sizes = {p[0]: words for p, words in capacity.items()}
    names = sorted(sizes, key=lambda s: (s == "null", s))
    targets = target_words(sizes, {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)},
                           SHARE_OF_ALL * sum(sizes.values()))
    flow = cheapest_flow(capacity, {p: p for p in capacity}, {s: round(t) for s, t in targets.items()})
    wanted = defaultdict(int)
    for (pattern, _), words in flow.items():
        wanted[pattern] += words
    by_source = small_table(spark, [([s], sizes[s], float(targets[s])) for s in names], pa.schema(
        [PATTERN, ("source_size", pa.int64()), ("target", pa.float64())]))
    return select_documents(sized, wanted).join(F.broadcast(by_source), "pattern").select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix(read_table(spark, base_dir, "documents"))
