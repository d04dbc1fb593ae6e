"""Stretches of text that repeat themselves, such as the loops of a stuck generator.

A run is a maximal stretch of words that repeats with a smallest period q at
least four times. Short periods are found by comparing the words with themselves
at each lag. Longer ones are searched at growing scales. At scale s, every window
of s positions names the one whose s words hash lowest. Inside a run the windows
name the same words again and again, one period apart. So two neighbouring
occurrences of the same named words, at most s apart, are a seed, which is then
extended in both directions for as long as the words agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4
SHORTEST = 6
DIRECT_LAGS = 8
# Texts are searched together up to this many words. A longer text is searched alone.
WORDS_AT_ONCE = 1 << 17
RUN_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"

Run = tuple[int, int, int]


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of hashes."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: values.size - rest], values[rest:]) if rest else values


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of ``a`` and ``b`` agree."""
    at, step, end = 0, 64, min(a.size, b.size)
    while at < end:
        differ = a[at : at + step][: end - at] != b[at : at + step][: end - at]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return end


def _lag_matches(words: np.ndarray, lag: int, shortest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of every maximal stretch of ``shortest`` or more words that repeats at ``lag``."""
    differ = np.flatnonzero(words[:-lag] != words[lag:])
    bounds = np.concatenate([[-1], differ, [words.size - lag]])
    lengths = np.diff(bounds) - 1 + lag
    for i in np.flatnonzero(lengths >= shortest):
        yield int(bounds[i]) + 1, int(lengths[i])


def _seeds(grams: np.ndarray, scale: int, above: int) -> Iterator[tuple[int, int]]:
    """(lag, position) of equal neighbouring minimizers with ``above < lag <= scale``, in order."""
    # Positions fill the low bits, so that of equal grams in a window the leftmost is named.
    places = np.uint64((1 << grams.size.bit_length()) - 1)
    named = _window_minima((grams & ~places) | np.arange(grams.size, dtype=np.uint64), scale)
    named = named[np.concatenate([[True], named[1:] != named[:-1]])] & places
    named = named.astype(np.int64)
    order = np.argsort(grams[named], kind="stable")
    at, value = named[order], grams[named[order]]
    lags = np.diff(at)
    seed = np.flatnonzero((value[1:] == value[:-1]) & (lags > above) & (lags <= scale))
    seed = seed[np.lexsort((at[seed], lags[seed]))]
    yield from zip(lags[seed].tolist(), at[seed].tolist())


def find_runs(words: np.ndarray, longest: int | None = None) -> list[Run]:
    """(start, length, period) of every run in a sequence of word numbers, by start and period.

    ``longest`` may bound the length of runs, if the sequence is known to have no longer ones.
    """
    longest = words.size if longest is None else longest
    periods: dict[tuple[int, int], int] = {}

    def note(start: int, length: int, period: int) -> None:
        # A stretch with period q also repeats at 2q, 3q and so on. Its smallest period counts.
        if length >= max(SHORTEST, REPEATS * period):
            periods[start, length] = min(period, periods.get((start, length), period))

    for lag in range(1, min(DIRECT_LAGS, longest // REPEATS) + 1):
        for start, length in _lag_matches(words, lag, max(SHORTEST, REPEATS * lag)):
            note(start, length, lag)

    covered, width = DIRECT_LAGS, 1
    hashes = _mixed(words.astype(np.uint64), np.full(words.size, 0x2545F491, np.uint64))
    while covered < longest // REPEATS:
        # Windows of s positions over s words name two places a period q apart if 2s <= 3q + 1.
        scale = (3 * (covered + 1) + 1) // 2
        while 2 * width <= scale:
            hashes, width = _mixed(hashes[:-width], hashes[width:]), 2 * width
        grams = _mixed(hashes[: words.size - scale + 1], hashes[scale - width :])
        last_lag, matched = 0, 0
        for lag, at in _seeds(grams, scale, covered):
            if lag == last_lag and at < matched:
                continue
            start = at - _agreeing(words[:at][::-1], words[: at + lag][::-1])
            last_lag, matched = lag, at + _agreeing(words[at:], words[at + lag :])
            note(start, matched - start + lag, lag)
        covered = scale
    return sorted((start, length, period) for (start, length), period in periods.items())


def kept_words(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that repeat an earlier period of a run."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def _searched_together(texts: list[bytes]) -> Iterator[tuple[list[bytes], list[Run]]]:
    """Each text's words and runs, all texts searched as one sequence with a number of its own between them."""
    numbers = defaultdict(count().__next__)
    split = [text.split() for text in texts]
    sequence = []
    for i, words in enumerate(split):
        sequence += map(numbers.__getitem__, words)
        sequence.append(numbers[i])
    starts = np.cumsum([0, *(len(words) + 1 for words in split)])
    found: list[list[Run]] = [[] for _ in texts]
    for start, length, period in find_runs(np.array(sequence, np.int64), max(map(len, split))):
        text = int(np.searchsorted(starts, start, "right")) - 1
        found[text].append((start - int(starts[text]), length, period))
    return zip(split, found)


def _in_groups(sizes: list[int]) -> Iterator[list[int]]:
    """Row numbers in groups of similar text size, each of about ``WORDS_AT_ONCE`` words at most."""
    group, total = [], 0
    for row in sorted(range(len(sizes)), key=sizes.__getitem__):
        # A word and the space behind it take two bytes or more.
        most = sizes[row] // 2 + 1
        if group and total + most > 2 * WORDS_AT_ONCE:
            yield group
            group, total = [], 0
        group.append(row)
        total += most
    if group:
        yield group


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, runs, collapsed)`` per row: the runs in its text, and the text with one period of each.

    Words are what stands between ASCII white space, and are numbered from 0. A run
    has a start, a length and a period in words; it is at least six words long and
    four periods. ``runs`` is sorted by start and period. ``collapsed`` holds the kept
    words, joined by single spaces. A NULL text counts as empty and has no runs.
    Repeated rows and rows with a NULL id each get their result.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            texts = batch.column(1)
            runs, kept = [None] * len(texts), [b""] * len(texts)
            for group in _in_groups([len(text.as_buffer()) for text in texts]):
                for row, (words, found) in zip(group, _searched_together([texts[i].as_py() for i in group])):
                    runs[row] = [dict(zip(("start", "length", "period"), run)) for run in found]
                    kept[row] = b" ".join(kept_words(words, found))
            columns = [batch.column(0), pa.array(runs, run_type), pa.array(kept, pa.binary())]
            yield pa.record_batch(columns, names=["id", "runs", "collapsed"])

    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(collapsed, f"id {id_type}, runs {RUN_TYPE}, collapsed binary")
    return found.select(F.col("id").alias(id_column), "runs", F.col("collapsed").cast("string").alias("collapsed"))


def run_digests(found: DataFrame) -> DataFrame:
    """Replace the results of :func:`collapse_runs` by the most repeated run and digests of the rest.

    That is the run with the largest length / period, of equal ones the first. Its
    columns are NULL without any run.
    """
    # Fractions are compared exactly, by cross-multiplication.
    best = F.aggregate(
        "runs",
        F.element_at("runs", 1),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a),
    )
    spelled = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    lines = F.array_join(F.transform(spelled, lambda line: F.concat(line, F.lit("\n"))), "")
    runs = found.withColumn("_best", F.when(F.size("runs") > 0, best))
    return runs.select(
        *(column for column in found.columns if column not in ("runs", "collapsed")),
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_best.start").alias("start"),
        F.col("_best.length").alias("length"),
        F.col("_best.period").alias("period"),
        F.floor(F.expr("1000 * _best.length div _best.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
