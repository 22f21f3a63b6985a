"""Periodic runs in texts: passages that repeat themselves back to back.

A run is a stretch of words in which every word equals the one a period before,
over two periods at least, and which no neighbouring word extends.  Periods up
to ``SHORT`` words are found by comparing a text with itself at every lag.
Longer ones are sought scale by scale.  Inside a run the text recurs a period
later, and so do the smallest hashes of its windows.  Equal minima a matching
distance apart are therefore compared word by word in both directions.

Minima inside stretches of a much shorter period would recur too often, so such
places don't count.  The only runs without any other place are those made of two
touching stretches of one shorter period, and these are derived from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdpulse.llm.common import by_size

SHORT = 23
ODD = np.uint64(0x9E3779B97F4A7C15)
NO_RUNS = np.empty((0, 3), np.int64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _at_lag(words: np.ndarray, lag: int, least: int) -> np.ndarray:
    """Runs ``start, end, period`` with this period, possibly not the smallest."""
    same = np.flatnonzero(words[lag:] == words[:-lag])
    if not len(same):
        return NO_RUNS
    breaks = np.flatnonzero(np.diff(same) > 1)
    start = same[np.append(0, breaks + 1)]
    end = same[np.append(breaks, len(same) - 1)] + 1 + lag
    long = end - start >= max(least, 2 * lag)
    return np.column_stack([start[long], end[long], np.full(long.sum(), lag)])


def _matching(words: np.ndarray, place: int, lag: int) -> tuple[int, int]:
    """The stretch around ``place`` where words equal those ``lag`` later."""
    low, high, step = place, place, 64
    while high < len(words) - lag:
        one, other = words[high:high + step], words[high + lag:high + lag + step]
        differ = one[:len(other)] != other
        if differ.any():
            high += int(differ.argmax())
            break
        high, step = high + len(other), step * 2
    step = 64
    while low > 0:
        first = max(0, low - step)
        differ = (words[first:low] != words[first + lag:low + lag])[::-1]
        if differ.any():
            low -= int(differ.argmax())
            break
        low, step = first, step * 2
    return low, high


def _extended(words: np.ndarray, places: np.ndarray, lags: np.ndarray, least: int) -> np.ndarray:
    """The runs that contain pairs of equal places, each compared once."""
    found, lag, reach = [], 0, 0
    order = np.lexsort((places, lags))
    for place, pair_lag in zip(places[order].tolist(), lags[order].tolist(), strict=True):
        if pair_lag == lag and place < reach:
            continue
        lag = pair_lag
        low, reach = _matching(words, place, lag)
        if reach + lag - low >= max(least, 2 * lag):
            found.append((low, reach + lag, lag))
    return np.array(found, np.int64).reshape(-1, 3)


def _touching(words: np.ndarray, runs: np.ndarray, above: int, least: int) -> np.ndarray:
    """Runs with periods over ``above`` made of two runs of one shorter period."""
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    one, two = runs[:-1], runs[1:]
    pairs = np.flatnonzero((one[:, 2] == two[:, 2]) & (one[:, 1] >= two[:, 0])
                           & (two[:, 1] - one[:, 0] > 2 * above))
    found, places, lags = [NO_RUNS], [], []
    for (start, end, period), (next_start, next_end, _) in zip(one[pairs], two[pairs], strict=True):
        # Where the second run is in step with the start of the first.
        width = words.itemsize
        both = words[next_start:next_start + 2 * period - 1].tobytes()
        shift = both.find(words[start:start + period].tobytes())
        while shift % width and shift > 0:
            shift = both.find(words[start:start + period].tobytes(), shift + 1)
        if shift < 0:
            continue
        first = next_start + shift // width - start
        first += max(0, -(-(above + 1 - first) // period)) * period
        first -= max(0, (first - above - 1) // period) * period
        lag = np.arange(first, (next_end - start) // 2 + 1, period)
        low, high = np.maximum(start, next_start - lag), np.minimum(end + lag, next_end)
        # If both runs start or end together, the match may go on beyond them.
        level = (next_start - start == lag) | (next_end - end == lag)
        places += low[level].tolist()
        lags += lag[level].tolist()
        long = ~level & (high - low >= np.maximum(least, 2 * lag))
        found.append(np.column_stack([low[long], high[long], lag[long]]))
    return np.concatenate([*found, _extended(words, np.array(places, np.int64),
                                             np.array(lags, np.int64), least)])


def _minima(words: np.ndarray, size: int, windows: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the smallest gram of every window.

    Grams have ``size`` words.  Those with a period of up to half their size,
    which lie inside one of the ``runs``, don't take part.
    """
    grams, width = _mixed(words.astype(np.uint64) + ODD), 1
    while width < size:
        step = min(width, size - width)
        grams = _mixed(grams[:-step] * ODD + grams[step:])
        width += step
    inside = runs[(runs[:, 2] <= size // 2) & (runs[:, 1] - runs[:, 0] >= size)]
    depth = np.zeros(len(grams) + 1, np.int32)
    np.add.at(depth, inside[:, 0], 1)
    np.add.at(depth, inside[:, 1] - size + 1, -1)
    least = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    none = np.uint64(2**64 - 1)
    least[np.cumsum(depth[:-1]) > 0] = none
    left, width = windows - 1, 1
    while left > 0:
        step = min(width, left)
        least = np.minimum(least[:-step], least[step:])
        left, width = left - step, width + step
    least = least[np.append(True, least[1:] != least[:-1])]
    places = np.unique(least[least != none] & np.uint64(2**32 - 1)).astype(np.int64)
    return places, grams[places]


def find_runs(words: np.ndarray, longest: int, least: int = 12) -> np.ndarray:
    """All runs ``start, end, period`` with at least ``least`` words.

    ``words`` holds a number for each word.  Texts in it follow each other by
    falling length, each with a number of its own after it, and ``longest`` is
    the length of the first.  Runs are sorted by start and period.
    """
    ends = np.flatnonzero(words < 0)
    sizes = np.diff(ends, prepend=-1) - 1

    def long_texts(period: int) -> np.ndarray:
        number = int(np.searchsorted(-sizes, -2 * period, "right"))
        return words[:ends[number - 1] + 1] if number else words[:0]

    runs = np.concatenate([NO_RUNS, *[_at_lag(long_texts(lag), lag, least)
                                      for lag in range(1, min(SHORT, longest // 2) + 1)]])
    runs = np.concatenate([runs, _touching(words, runs, SHORT, least)])
    low = SHORT + 1
    while 2 * low <= longest:
        # A window and its grams fit into the shortest period of this scale, and
        # grams half of which overlap would be periodic themselves.
        size = low // 2
        high = low + size // 2
        held = long_texts(low)
        places, hashes = _minima(held, size, low - size + 1, runs[runs[:, 1] <= len(held)])
        order = np.lexsort((places, hashes))
        places, hashes = places[order], hashes[order]
        group = np.cumsum(np.append(False, hashes[1:] != hashes[:-1]))
        spread = group * (2 * len(held)) + places
        later = np.searchsorted(spread, spread + low)
        some = later < len(spread)
        here, there = np.flatnonzero(some), later[some]
        near = (group[here] == group[there]) & (places[there] - places[here] <= high)
        new = _extended(held, places[here[near]], places[there[near]] - places[here[near]], least)
        runs = np.concatenate([runs, new])
        ours = np.unique(runs[(runs[:, 2] >= low) & (runs[:, 2] <= high)], axis=0)
        runs = np.concatenate([runs, _touching(held, ours, high, least)])
        low = high + 1
    # The same stretch may have several periods; the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: pa.Array, least: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and remaining text of each text."""
    split = pc.ascii_split_whitespace(texts)
    offsets, values = split.offsets.to_numpy().astype(np.int64), split.flatten()
    real = pc.binary_length(values).to_numpy(zero_copy_only=False) > 0
    offsets = np.append(0, np.cumsum(real))[offsets - offsets[0]]
    values = values.filter(pa.array(real))
    names = values.dictionary_encode().indices.to_numpy().astype(np.int32)

    counts = np.diff(offsets)
    order = np.argsort(-counts, kind="stable")
    starts = np.cumsum(counts[order] + 1) - counts[order] - 1
    where = np.empty(len(counts), np.int64)
    where[order] = starts
    words = np.empty(len(names) + len(counts), np.int32)
    words[where + counts] = -1 - np.arange(len(counts))
    words[np.repeat(where - offsets[:-1], counts) + np.arange(len(names))] = names
    runs = find_runs(words, int(counts.max(initial=0)), least)

    row = order[np.searchsorted(starts, runs[:, 0], "right") - 1]
    by_row = np.argsort(row, kind="stable")
    runs, row = runs[by_row], row[by_row]
    start = runs[:, 0] - where[row]
    shift = offsets[row] - where[row]
    depth = np.zeros(len(names) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2] + shift, 1)
    np.add.at(depth, runs[:, 1] + shift, -1)
    kept = np.cumsum(depth[:-1]) == 0
    left = pa.ListArray.from_arrays(np.append(0, np.cumsum(kept))[offsets].astype(np.int32),
                                    values.filter(pa.array(kept)))
    found = pa.StructArray.from_arrays(
        [pa.array(start), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
        names=["start", "length", "period"])
    ends = np.cumsum(np.bincount(row, minlength=len(counts)))
    return (pa.array(counts), pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), found),
            pc.binary_join(left, " "))


def periodic_runs(docs: DataFrame, least: int = 12, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text with each run cut short.

    Returns one row per input row: the id, ``n_words``, ``runs`` (an array of
    ``start``, ``length`` and ``period`` in words, by start and period) and
    ``collapsed``: the words that are in the first period of a run or in none,
    with one blank between them.

    Words are separated by ASCII white space.  Runs have at least ``least``
    words.  A null or blank text has no words and no runs.  Ids are passed on
    as they are, null and repeated ones too.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in by_size(batch.column("text"), 4 << 20):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(texts)), *_collapse(texts, least)],
                    names=["id", "n_words", "runs", "collapsed"])
                at += len(texts)

    runs = "array<struct<start: long, length: long, period: long>>"
    return rows.mapInArrow(collapsed, f"id {dict(rows.dtypes)['id']}, n_words long, runs {runs}, "
                                      "collapsed string").withColumnRenamed("id", id_column)
