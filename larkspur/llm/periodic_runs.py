"""Periodic runs of words: stretches that repeat one passage several times over.

Boilerplate, stuck generators and scraped tables leave texts such as
"a b c a b c a b c a b c".  A run is a stretch of words with a smallest period
``q`` (words ``q`` apart are equal) that holds at least ``REPEATS`` periods and
``LEAST_WORDS`` words and can't be extended on either side.

Runs are found through string synchronising sets.  For every scale t = 8, 16,
32, ... each run of t words gets a hash, and a position is selected when the
smallest hash of the t + 1 positions from it on stands at either end.  Equal
surroundings are thus selected alike, and every t positions hold a selected one.
Inside a run with a period from t to 2t - 1, each selected position is followed
by its next copy, with the same 2t words, exactly one period later; such pairs
propose the periods.  Stretches with a period of at most ``SMALL_PERIOD``
would make all hashes equal, so they are found by direct comparison and take no
part in the selection.  Work grows with n log n for a text of n words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.arrays import IS_SPACE, mix64, text_chunks

REPEATS, LEAST_WORDS = 4, 6
SMALL_PERIOD, FIRST_SCALE = 7, 8
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches of true values start and end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).view(np.int8)))
    return edges[::2], edges[1::2]


def _select(names: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose window of ``scale + 1`` names has its minimum at an end."""
    lows, span = names, 1
    while span < scale:
        lows, span = np.minimum(lows[:-span], lows[span:]), 2 * span
    first, last = names[:-scale], names[scale:]
    lows = np.minimum(lows[:len(last)], last)
    return np.flatnonzero((lows != _NEVER) & ((lows == first) | (lows == last)))


def _extend(words: np.ndarray, at: np.ndarray, period: np.ndarray, most: int, step: int) -> np.ndarray:
    """How many words from ``at`` on, going by ``step``, equal those one
    period later; at most ``most``."""
    reach = np.empty(len(at), dtype=np.int64)
    rows = max(1, (1 << 20) // most)
    for a in range(0, len(at), rows):
        own = period[a:a + rows, None]
        places = at[a:a + rows, None] + step * np.arange(most + 1)
        # The first and last word of the array are unlike all others and stop every stretch.
        places = np.clip(places, 0, len(words) - 1 - own)
        same = words[places] == words[places + own]
        same[:, most] = False
        reach[a:a + rows] = same.argmin(axis=1)
    return reach


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Runs of the texts ``words[bounds[i]:bounds[i + 1]]`` of word numbers (0 and
    up): rows of (start, length, period) by start, then period.  Starts count
    from the beginning of ``words``."""
    sizes = np.diff(bounds)
    # A mark unlike any word stands before the first text and after each one.
    marked = np.full(len(words) + len(sizes) + 1, -1, dtype=np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    marked[np.arange(len(words)) + text + 1] = words
    marks = np.flatnonzero(marked < 0)
    marked[marks] = -1 - np.arange(len(marks))
    found, regular = [], []
    for period in range(1, SMALL_PERIOD + 1):
        first, last = _stretches(marked[:-period] == marked[period:])
        long = last - first >= FIRST_SCALE - period
        regular.append((first[long], last[long]))
        long = last - first + period >= max(LEAST_WORDS, REPEATS * period)
        found.append(np.stack([first, last - first + period, np.full(len(first), period)], axis=1)[long])

    names, places, scale = mix64(marked.astype(np.uint64) * _ODD), np.arange(len(marked)), 1
    room = np.append(0, np.repeat(sizes, sizes + 1))  # words of the text that each place belongs to
    while True:
        if scale >= FIRST_SCALE:
            keep = room >= REPEATS * scale
            names, places, room = names[keep], places[keep], room[keep]
        if len(names) <= 2 * scale:
            break
        # Names of twice as many words; mixing keeps them apart for structured texts too.
        longer = mix64(names[:-scale] * _ODD + names[scale:])
        if scale >= FIRST_SCALE:
            periodic = np.zeros(len(marked) + 1, dtype=np.int64)
            for period, (first, last) in enumerate(regular[:scale // 3], 1):
                whole = last - first >= scale - period
                np.add.at(periodic, first[whole], 1)
                np.add.at(periodic, last[whole] - (scale - period) + 1, -1)
            names = np.where(np.cumsum(periodic)[places] > 0, _NEVER, names)
            chosen = _select(names, scale)
            chosen = chosen[chosen < len(longer)]
            chosen = chosen[np.argsort(longer[chosen], kind="stable")]
            step = np.diff(chosen)
            pairs = (longer[chosen[1:]] == longer[chosen[:-1]]) & (step >= scale) & (step < 2 * scale)
            found.append(_runs_of(marked, places[chosen[:-1][pairs]], step[pairs], scale))
        names, places, room, scale = longer, places[:len(longer)], room[:len(longer)], 2 * scale

    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch that also has a smaller period was found with both.
    fresh = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[fresh]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs[:, 0] -= 1 + np.searchsorted(marks[1:], runs[:, 0])
    return runs


def _runs_of(words: np.ndarray, at: np.ndarray, period: np.ndarray, scale: int) -> np.ndarray:
    """Runs with the proposed periods: at each place ``2 * scale`` words are known
    to return one period later."""
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    opens = np.append(True, (period[1:] != period[:-1]) | (at[1:] > at[:-1] + 2 * scale))[:len(at)]
    first, last = at[opens], at[np.append(opens[1:], True)[:len(at)]] + 2 * scale
    period = period[opens]
    # Selected places are at most ``scale`` apart, so a whole run ends within that many words.
    first = first - _extend(words, first - 1, period, scale, -1)
    last = last + _extend(words, last, period, scale, 1)
    length = last - first + period
    return np.stack([first, length, period], axis=1)[length >= REPEATS * period]


def _collapse(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Number of words, runs (starts within the text) and their bounds for each
    text, and the texts without the words that only repeat."""
    inside = ~IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.diff(bounds) > 0
    begins[bounds[:-1][filled]] = inside[bounds[:-1][filled]]
    ends[bounds[1:][filled] - 1] = inside[bounds[1:][filled] - 1]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    letters, offsets = data[inside], np.append(0, np.cumsum(lengths))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
    numbers = words.dictionary_encode().indices.to_numpy()
    cuts = np.searchsorted(starts, bounds)
    runs = find_runs(numbers, cuts)

    repeated = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeated)[:-1] == 0
    # Kept words, each with a blank after it unless it is the last of its text.
    spaced = np.full(len(letters) + len(starts), 0x20, dtype=np.uint8)
    spaced[np.arange(len(letters)) + np.repeat(np.arange(len(starts)), lengths)] = letters
    shown = np.repeat(kept, lengths + 1)
    places = np.flatnonzero(kept)
    last = np.searchsorted(places, cuts[1:]) - 1
    last = places[last[last >= np.searchsorted(places, cuts[:-1])]]
    shown[offsets[last + 1] + last] = False
    sizes = np.append(0, np.cumsum(shown))[offsets[cuts] + cuts]
    texts = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                  [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(spaced[shown])])
    run_cuts = np.searchsorted(runs[:, 0], cuts)
    runs[:, 0] -= np.repeat(cuts[:-1], np.diff(run_cuts))
    return np.diff(cuts), runs, run_cuts, texts


def collapse_runs(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, runs array<struct<start, length, period>> and the
    collapsed text for every row.

    Words are numbered from 0; runs come by start, then period, and may overlap.
    The collapsed text keeps the words, joined by one space, that no run
    repeats: of each run its first period stays.  Null and empty texts have no
    words, no runs and an empty text.  Repeated rows give equal results, rows
    without an id are kept, and columns other than doc_id and text are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column(1)):
                counts, runs, cuts, texts = _collapse(data, bounds)
                fields = [pa.array(runs[:, i]) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1), pa.array(counts, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()),
                                              pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                     texts.cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
             "collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """For every document the number of runs, its longest run (the earliest, then
    the one with the smallest period, on ties) with the number of periods in
    thousandths, and SHA-256 digests of the list of runs, one
    ``start,length,period`` line each, and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.format_string(
        "%d,%d,%d\n", run["start"], run["length"], run["period"]))
    top = collapse_runs(documents).withColumn("top", longest)
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
