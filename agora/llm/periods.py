"""Periodic runs: stretches of words that repeat over and over.

A run of period ``q`` holds every word again ``q`` words further on. Runs are looked for at
dyadic scales. At scale ``b`` texts are cut into blocks of ``b`` words, and each block is
slid over the words that follow it, ``2b`` to ``4b`` words on. The sum of squared
differences between a block and each place under it is a convolution, computed exactly on
integers with a number-theoretic transform. Where it is zero the block stands again: the
distance is a possible period, and the stretch is extended word by word to both sides.

A run is at least twice its period long, so at one of the scales a whole block of it stands
again within the run. None is missed, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 12
TEXT_BYTES = 2_000_000  # texts that are searched at a time; a longer text is searched alone
CELLS = 1 << 20  # numbers that are transformed at a time

# The prime 15 * 2**27 + 1 has roots of unity for all transforms of up to 2**27 numbers.
_P = np.uint64(15 * 2**27 + 1)
_GENERATOR = 31
_roots: dict[tuple[int, bool], np.ndarray] = {}


def _mod(x: np.ndarray) -> np.ndarray:
    return x - x // _P * _P


def _less(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime for numbers below twice the prime."""
    return np.minimum(x, x - _P)


def _powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``, or of its inverse."""
    if (half, inverse) not in _roots:
        p = int(_P)
        root = pow(_GENERATOR, (p - 1) // (2 * half), p)
        step = pow(root, -1, p) if inverse else root
        powers = np.ones(half, np.uint64)
        n = 1
        while n < half:
            powers[n:2 * n] = _mod(powers[:n] * np.uint64(pow(step, n, p)))
            n *= 2
        _roots[half, inverse] = powers
    return _roots[half, inverse]


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, in bit-reversed order. Row lengths are powers of two."""
    rows, half = rows.copy(), rows.shape[1] // 2
    while half:
        pair = rows.reshape(len(rows), -1, 2, half)
        low, high = pair[:, :, 0], pair[:, :, 1]
        total, rest = _less(low + high), _mod((low + _P - high) * _powers(half, False))
        pair[:, :, 0], pair[:, :, 1] = total, rest
        half //= 2
    return rows


def inverse(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is given."""
    rows, size, half = rows.copy(), rows.shape[1], 1
    while half < size:
        pair = rows.reshape(len(rows), -1, 2, half)
        low, high = pair[:, :, 0], _mod(pair[:, :, 1] * _powers(half, True))
        total, rest = _less(low + high), _less(low + _P - high)
        pair[:, :, 0], pair[:, :, 1] = total, rest
        half *= 2
    return _mod(rows * np.uint64(pow(size, -1, int(_P))))


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo the prime, of each block at every place of its window."""
    size, places = blocks.shape[1], windows.shape[1] - blocks.shape[1] + 1
    width = 1 << (windows.shape[1] - 1).bit_length()
    turned = np.zeros((len(blocks), width), np.uint64)
    turned[:, (-np.arange(size)) % width] = blocks
    padded = np.zeros((len(blocks), width), np.uint64)
    padded[:, :windows.shape[1]] = windows
    products = inverse(_mod(transform(turned) * transform(padded)))[:, :places]
    squares = np.zeros((len(blocks), windows.shape[1] + 1), np.uint64)
    np.cumsum(_mod(windows * windows), axis=1, out=squares[:, 1:])
    total = squares[:, size:] - squares[:, :places] + _mod(blocks * blocks).sum(axis=1, dtype=np.uint64)[:, None]
    return _mod(total + 2 * (_P - products))


def _next_same(codes: np.ndarray) -> np.ndarray:
    """Distance from each word to the next equal one; the largest number if there is none."""
    order = np.argsort(codes, kind="stable")
    same = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
    out = np.full(len(codes), np.iinfo(np.int64).max)
    out[order[same]] = order[same + 1] - order[same]
    return out


def block_matches(codes: np.ndarray, after: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, distance) of all blocks of ``size`` words that stand again at a distance of this scale."""
    low, high = (1 if size == 2 else 2 * size), 4 * size
    n = len(codes) // size
    # A block can only stand again if each of its words does so within that distance.
    begin = np.flatnonzero(after[:n * size].reshape(n, size).max(axis=1, initial=0) < high) * size
    width = high - low + size - 1
    found = []
    step = max(1, CELLS // (4 * size))
    for k in range(0, len(begin), step):
        at = begin[k:k + step]
        ahead = at[:, None] + low + np.arange(width)
        # Places behind the end get the code of the end mark, which no block holds.
        windows = codes[np.minimum(ahead, len(codes) - 1)]
        row, place = np.nonzero(squared_differences(codes[at[:, None] + np.arange(size)], windows) == 0)
        found.append((at[row], place + low))
    if not found:
        return begin, begin
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _reach(codes: np.ndarray, at: np.ndarray, period: np.ndarray, way: int, size: int) -> np.ndarray:
    """For how many words from ``at``, forwards or backwards, the same word stands a period on."""
    last = len(codes) - 1
    out = np.zeros(len(at), np.int64)
    open_ = np.arange(len(at))
    while len(open_):
        going = []
        for k in range(0, len(open_), max(1, CELLS // size)):
            part = open_[k:k + max(1, CELLS // size)]
            here = np.clip((at[part] + way * out[part])[:, None] + way * np.arange(size), 0, last)
            differs = codes[here] != codes[np.minimum(here + period[part, None], last)]
            ended = differs.any(axis=1)
            out[part] += np.where(ended, np.argmax(differs, axis=1), size)
            going.append(part[~ended])
        open_ = np.concatenate(going)
    return out


def find_runs(codes: np.ndarray, longest: int, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of word codes, by start, then period.

    The sequence holds texts of at most ``longest`` words; marks that occur only once stand
    before, between and behind them.
    """
    after = _next_same(codes)
    codes = codes.astype(np.uint64)
    runs = np.zeros((0, 3), np.int64)
    # For each word, the run around it that ends last.
    ends, periods = np.zeros(len(codes), np.int64), np.ones(len(codes), np.int64)
    size = 2
    while size == 2 or 4 * size <= longest:
        at, period = block_matches(codes, after, size)
        # A multiple of the period of a run that holds both blocks gives the same run again.
        new = (ends[at] < at + period + size) | (period % periods[at] != 0)
        at, period = at[new], period[new]
        # A sum of squares can also be a multiple of the prime.
        equal = _reach(codes, at, period, 1, size) >= size
        at, period = at[equal], period[equal]
        if len(at):
            order = np.lexsort([at, period])
            at, period = at[order], period[order]
            # Neighbouring blocks with one period are one stretch.
            first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != size) | (np.diff(period) != 0)]))
            final = np.concatenate([first[1:], [len(at)]]) - 1
            period = period[first]
            begin = at[first] - _reach(codes, at[first] - 1, period, -1, size)
            end = at[final] + size + _reach(codes, at[final] + size, period, 1, size)
            length = end - begin + period
            keep = length >= np.maximum(min_length, 2 * period)
            runs = np.concatenate([runs, np.stack([begin, length, period], 1)[keep]])
            # Of stretches found with several periods the smallest is the run's.
            runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
            same = (np.diff(runs[:, 0]) == 0) & (np.diff(runs[:, 1]) == 0)
            runs = runs[np.concatenate([[True], ~same])[:len(runs)]]
            for start, span, q in runs[np.argsort(runs[:, 0] + runs[:, 1], kind="stable")].tolist():
                ends[start:start + span], periods[start:start + span] = start + span, q
        size *= 2
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[list[bytes]]]]:
    """Ids and words of the texts, a bounded number of bytes at a time."""
    for batch in batches:
        texts = [t or b"" for t in batch[1].cast(pa.binary()).to_pylist()]
        begin = size = 0
        for i, text in enumerate(texts):
            if i > begin and size + len(text) > TEXT_BYTES:
                yield batch[0].slice(begin, i - begin), [t.split() for t in texts[begin:i]]
                begin, size = i, 0
            size += len(text)
        if texts:
            yield batch[0].slice(begin), [t.split() for t in texts[begin:]]


def collapse(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every document, and its text with each run cut to one period.

    Returns ``doc_id``, ``runs`` (``start`` in words from 0, ``length`` and ``period`` in
    words; by start, then period) and ``text`` (the words that stay, joined by spaces). A
    run has at least ``MIN_LENGTH`` words and two periods, ``period`` is its smallest, and it
    is as long as it can be. Runs may overlap; a word goes if any run holds it after its
    first period. Null and empty texts have no runs and become empty. Repeated rows and null
    ids are kept as they are, other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _slices(batches):
            sizes = np.array([len(t) for t in texts])
            words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
            begin = np.cumsum(sizes + 1) - sizes  # behind the mark before each text
            codes = np.arange(len(words.dictionary), len(words.dictionary) + sizes.sum() + len(sizes) + 1)
            inside = np.ones(len(codes), bool)
            inside[[*(begin - 1), -1]] = False
            codes[inside] = words.indices.to_numpy()
            runs = find_runs(codes, int(sizes.max()))
            gone = np.zeros(len(codes) + 1, np.int64)
            np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
            np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(gone) == 0
            owner = np.searchsorted(begin, runs[:, 0], "right") - 1
            fields = [pa.array(runs[:, 0] - begin[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds),
                                             pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            left = []
            for text, a, n in zip(texts, begin.tolist(), sizes.tolist(), strict=True):
                stay = kept[a:a + n]
                left.append(b" ".join(text if stay.all() else [text[i] for i in np.flatnonzero(stay).tolist()]))
            yield pa.record_batch([ids, lists, pa.array(left, pa.binary()).cast(pa.string())],
                                  ["doc_id", "runs", "text"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"))


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the text, from the result of ``collapse``.

    Of equally long runs the first counts, then that of the smallest period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("minus"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("_run"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                         F.sha2("text", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "_run.start", (-F.col("_run.minus")).alias("length"), "_run.period",
                    F.floor(-1000 * F.col("_run.minus") / F.col("_run.period")).alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
