"""Language-model scores from a small causal self-attention model, next to word frequencies.

The model is plain numpy: one attention layer over subword ids. Ids are numbered by their
frequency in the corpus. The output first chooses one of 32 groups of 32 frequent ids, or
the rest, and then an id within it. The rest has groups of its own, chosen from a narrower
view of the context. So an id costs a few hundred outputs at most instead of the whole
vocabulary.

Every text of the training documents is tokenised, counted and trained on. A first worker finds a common starting point; then workers with a fixed share
of the windows each go on from there and their parameters are averaged. Long texts are
scored in windows that overlap: the first ids of a window only give context, so each id
counts once.

The frequency score needs the count of every word. Documents are dealt to blocks of a few
million characters; only a block's distinct words travel, packed by ranges of their hash, and
their totals return in the same order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.repeats import Words
from agora.operators.iterate import cut_lineage

GROUP = 32
COMMON = GROUP ** 2  # frequent ids
WIDTH, HIDDEN, NARROW = 32, 64, 8
WORKER_WINDOWS = 80_000
SLICE = 4096
BATCH = 256  # windows scored at a time
Params = dict[str, np.ndarray]

# Freed at once: from then on the allocator keeps freed memory for the next arrays. Otherwise
# each of the many short-lived ones would get fresh pages, a quarter of the time of training.
np.empty(31 << 20, np.uint8)


@lru_cache
def _encoding(path: str):
    """A byte-level BPE tokenizer from a file of ranks; its words begin with their blank."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=r" ?\p{L}+| ?[^\p{L} ]+| ", mergeable_ranks=ranks, special_tokens={})


class Subwords:
    """Subword ids of texts in lower case, whatever blanks lie between their words.

    The first id after those of the file begins and ends every text.
    """

    def __init__(self, name: str, folder: str | None):
        self.encoding = _encoding(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        self.end = self.encoding.n_vocab
        self.begins = np.array([self.encoding.decode_single_token_bytes(i)[:1] == b" " for i in range(self.end)])

    def __call__(self, text: str | None) -> np.ndarray:
        words = b" ".join((text or "").encode().lower().split()).decode()
        ids = self.encoding.encode_to_numpy(f" {words}") if words else []
        return np.concatenate([[self.end], ids, [self.end]]).astype(np.int32)

    def stream(self, texts: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with its end, in one array, and where every text begins there.

        Each distinct word is looked up once: no id reaches over a blank.
        """
        ids = self.encoding.encode_to_numpy("".join(f" {w}" for w in texts.words)).astype(np.int32)
        first = np.flatnonzero(self.begins[ids])
        ids, first = np.append(ids, self.end), np.append(first, len(ids))
        size = np.diff(first, append=len(ids))
        ends = np.cumsum(texts.sizes)
        word = np.insert(texts.place, ends, len(texts.words))
        n = size[word]
        at = np.cumsum(n)
        begin = np.append(0, at[ends + np.arange(len(ends))])
        return ids[np.repeat(first[word] - at + n, n) + np.arange(begin[-1])], begin


class Vocabulary:
    """Distinct words of several texts in lower case, sorted by ``hash``.

    ``place`` numbers the words of all texts in order, ``sizes`` counts those of every text.
    """

    def __init__(self, texts: pa.ChunkedArray | pa.Array):
        parts = [Words([(t.as_py() or "").encode().lower() for t in texts[k:k + 200]]) for k in range(0, len(texts), 200)]
        self.sizes = np.concatenate([np.diff(w.first) for w in parts])
        self.hash, sample, self.place = np.unique(np.concatenate([w.hash.view(np.int64) for w in parts]),
                                                  return_index=True, return_inverse=True)
        self._parts, self._sample = parts, sample

    @property
    def words(self) -> list[str]:
        bounds = np.cumsum([0, *(len(w.hash) for w in self._parts)])
        part = np.searchsorted(bounds, self._sample, "right") - 1
        out = np.empty(len(part), object)
        for i, w in enumerate(self._parts):
            own = np.flatnonzero(part == i)
            at = self._sample[own] - bounds[i]
            out[own] = [w.data[a:b].decode() for a, b in zip(w.start[at].tolist(), w.end[at].tolist(), strict=True)]
        return out.tolist()


def numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of every id by frequency, and the log frequencies by place: of groups and within them."""
    order = np.argsort(-counts, kind="stable")
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(len(order))
    n = counts[order] + 0.02
    groups = np.append(n[:COMMON].reshape(GROUP, GROUP).sum(axis=1), n[COMMON:].sum())
    within = n / groups[np.minimum(np.arange(len(n)) // GROUP, GROUP)]
    return places, np.log(groups / groups.sum()).astype(np.float32), np.log(within).astype(np.float32)


def initial_params(window: int, groups: np.ndarray, within: np.ndarray) -> Params:
    """Random attention weights; every id has its relative frequency, whatever the context."""
    rng = np.random.default_rng(5)

    def normal(*shape: int, scale: float = 0.3) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    side = max(1, int(np.ceil(np.sqrt(len(within) - COMMON))))
    rare = np.full(side ** 2, -60, np.float32)
    rare[:len(within) - COMMON] = within[COMMON:]
    rare = rare.reshape(side, side)
    rare_groups = np.log(np.exp(rare).sum(axis=1))
    return {"embed": normal(2 * COMMON, WIDTH), "place": normal(window, WIDTH, scale=0.1),
            "query": normal(WIDTH, WIDTH), "key": normal(WIDTH, WIDTH), "value": normal(WIDTH, WIDTH),
            "hidden": normal(WIDTH, HIDDEN),
            "group": np.zeros((HIDDEN, GROUP + 1), np.float32), "group_bias": groups,
            "member": np.zeros((GROUP, HIDDEN, GROUP), np.float32), "member_bias": within[:COMMON].reshape(GROUP, GROUP),
            "narrow": normal(HIDDEN, NARROW, scale=0.1),
            "rare_group": np.zeros((NARROW, side), np.float32), "rare_group_bias": rare_groups,
            "rare": np.zeros((side, NARROW, side), np.float32), "rare_bias": rare - rare_groups[:, None]}


def _inputs(ids: np.ndarray) -> np.ndarray:
    """Embedding rows: frequent ids have their own, the others share as many."""
    return np.where(ids < COMMON, ids, COMMON + ids % COMMON)


def _attend(p: Params, ids: np.ndarray, skip: int = 0) -> dict[str, np.ndarray]:
    """Masked self-attention over a batch of windows of ids; the first ``skip`` places are only attended to."""
    size = ids.shape[1]
    used, place = _inputs(ids), p["place"][:size]
    x = p["embed"].take(used[:, skip:], axis=0)
    x += place[skip:]
    # There are fewer different ids than places in a batch, so ids are projected and not places.
    q, k, v = ((p["embed"] @ p[name]).take(used[:, first:], axis=0)
               for name, first in (("query", skip), ("key", 0), ("value", 0)))
    q += place[skip:] @ p["query"]
    k += place @ p["key"]
    v += place @ p["value"]
    q *= np.float32(WIDTH ** -0.5)
    a = q @ k.transpose(0, 2, 1)
    np.exp(np.minimum(a, 60, out=a), out=a)
    a *= np.tri(size, dtype=np.float32)[skip:]
    a /= a @ np.ones((size, 1), np.float32)
    seen = a @ v
    return {"used": used, "x": x, "q": q, "k": k, "v": v, "a": a, "seen": seen, "h": x + seen}


def _choose(z: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the chosen column of each row, and the sum of each row; ``z`` becomes its exponential."""
    np.minimum(z, 60, out=z)
    picked = z[np.arange(len(z)), chosen]
    np.exp(z, out=z)
    total = z @ np.ones((z.shape[1], 1), np.float32)
    return picked - np.log(total[:, 0]), total


def _by_group(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the targets by group, their groups in this order, and the bounds of the groups; rare ones come last."""
    group = np.minimum(targets // GROUP, GROUP).astype(np.uint8)
    order = np.argsort(group, kind="stable")
    return order, group[order], np.append(0, np.cumsum(np.bincount(group, minlength=GROUP + 1)))


def _members(weights: np.ndarray, biases: np.ndarray, g: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Outputs within the group of each row of ``g``, which is sorted by group."""
    z = np.empty((bounds[-1], weights.shape[2]), g.dtype)
    for c in np.flatnonzero(np.diff(bounds)):
        own = slice(bounds[c], bounds[c + 1])
        np.matmul(g[own], weights[c], out=z[own])
        z[own] += biases[c]
    return z


def _rare(p: Params, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order of rare targets by group, their groups and places in these in this order, and the bounds of the groups."""
    side = len(p["rare"])
    group, place = np.divmod(targets - COMMON, side)
    order = np.argsort(group, kind="stable")
    return order, group[order], place[order], np.append(0, np.cumsum(np.bincount(group, minlength=side)))


def _outputs(p: Params, h: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log probability of each target."""
    order, group, bounds = _by_group(targets)
    g, y = h.take(order, axis=0) @ p["hidden"], targets[order]
    np.maximum(g, 0, out=g)
    z = g @ p["group"]
    z += p["group_bias"]
    total, _ = _choose(z, group)
    n = bounds[GROUP]
    total[:n] += _choose(_members(p["member"], p["member_bias"], g, bounds[:-1]), y[:n] % GROUP)[0]
    if n < len(y):
        rare, group, place, bounds = _rare(p, y[n:])
        narrow = g[n:][rare] @ p["narrow"]
        total[n + rare] += (_choose(narrow @ p["rare_group"] + p["rare_group_bias"], group)[0]
                            + _choose(_members(p["rare"], p["rare_bias"], narrow, bounds), place)[0])
    out = np.empty_like(total)
    out[order] = total
    return out


def gradients(p: Params, ids: np.ndarray, targets: np.ndarray) -> Params:
    """Gradient of the mean log probability of the targets."""
    t = _attend(p, ids)
    order, group, bounds = _by_group(targets.ravel())
    h, y = t["h"].reshape(-1, WIDTH).take(order, axis=0), targets.ravel()[order]
    g = h @ p["hidden"]
    np.maximum(g, 0, out=g)
    d = {name: np.zeros_like(p[name]) for name in ("embed", "place", "member", "member_bias", "rare", "rare_bias")}

    def error(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        _, total = _choose(logits, chosen)
        logits *= np.float32(-1 / len(y)) / total
        logits[np.arange(len(logits)), chosen] += np.float32(1 / len(y))
        return logits

    def choose_group(g: np.ndarray, name: str, group: np.ndarray) -> np.ndarray:
        z = g @ p[name]
        z += p[f"{name}_bias"]
        e = error(z, group)
        d[name], d[f"{name}_bias"] = g.T @ e, np.ones(len(e), np.float32) @ e
        return e @ p[name].T

    def choose_member(g: np.ndarray, name: str, bounds: np.ndarray, place: np.ndarray) -> np.ndarray:
        e = error(_members(p[name], p[f"{name}_bias"], g, bounds), place)
        back = np.empty((len(e), g.shape[1]), g.dtype)
        for c in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[c], bounds[c + 1])
            np.matmul(g[own].T, e[own], out=d[name][c])
            d[f"{name}_bias"][c] = e[own].sum(axis=0)
            np.matmul(e[own], p[name][c].T, out=back[own])
        return back

    n = bounds[GROUP]
    dg = choose_group(g, "group", group)
    dg[:n] += choose_member(g, "member", bounds[:-1], y[:n] % GROUP)
    rare, group, place, bounds = _rare(p, y[n:])
    seen = g[n:][rare]
    narrow = seen @ p["narrow"]
    dn = choose_group(narrow, "rare_group", group) + choose_member(narrow, "rare", bounds, place)
    d["narrow"] = seen.T @ dn
    dg[n + rare] += dn @ p["narrow"].T
    dg *= g > 0
    d["hidden"] = h.T @ dg
    dh = np.empty_like(t["h"])
    dh.reshape(-1, WIDTH)[order] = dg @ p["hidden"].T
    ds = dh @ t["v"].transpose(0, 2, 1)
    ds -= np.einsum("ijk,ijk->ij", dh, t["seen"])[:, :, None]
    ds *= t["a"]
    dx = dh.reshape(-1, WIDTH).copy()
    x = t["x"].reshape(-1, WIDTH)
    scale = np.float32(WIDTH ** -0.5)
    for name, part in (("query", ds @ (t["k"] * scale)), ("key", ds.transpose(0, 2, 1) @ t["q"]),
                       ("value", t["a"].transpose(0, 2, 1) @ dh)):
        part = part.reshape(-1, WIDTH)
        d[name] = x.T @ part
        dx += part @ p[name].T
    d["place"][:ids.shape[1]] = dx.reshape(t["x"].shape).sum(axis=0)
    used = t["used"].ravel().astype(np.uint16)
    order = np.argsort(used, kind="stable")
    used = used[order]
    first = np.flatnonzero(np.append(True, used[1:] != used[:-1]))
    d["embed"][used[first]] = np.add.reduceat(dx.take(order, axis=0), first, axis=0)
    return d


def fit(windows: np.ndarray, start: Params, rate: float = 0.01, batch: int = 256) -> Params:
    """Train on windows of ids in one pass (Adam, with a rate that falls to zero).

    Outputs of rare ids share one scale of steps: with a scale each, the many small steps
    down between two uses of an id would outweigh the step up.
    """
    p = {k: v.copy() for k, v in start.items()}
    first = {k: np.zeros_like(v) for k, v in p.items()}
    second = {k: np.zeros(() if k.startswith("rare") else v.shape, np.float32) for k, v in p.items()}
    steps = -(-len(windows) // batch)
    for step in range(steps):
        rows = windows[step * batch:(step + 1) * batch]
        now = rate * min(1.0, 2 - 2 * step / steps) / (1 - 0.9 ** (step + 1))
        for k, g in gradients(p, rows[:, :-1], rows[:, 1:]).items():
            square = np.float32(np.vdot(g, g) / g.size) if k.startswith("rare") else g * g
            second[k] += np.float32(0.01) * (square - second[k])
            first[k] *= np.float32(0.9)
            g *= np.float32(0.1)
            first[k] += g
            size = np.float32(now) / (np.sqrt(second[k] / np.float32(1 - 0.99 ** (step + 1))) + np.float32(1e-8))
            p[k] += np.multiply(first[k], size, out=g)
    return p


def windows_and_counts(docs: DataFrame, tokenizer: str, folder: str | None, window: int) -> DataFrame:
    """Tokenise whole texts: training windows (``mark``, ``ids``) and counts (``id``, ``n``), stored in one pass.

    The texts of a task make one stream of ids. Each window of ``window`` + 1 begins with the
    last id of the one before, so that every id is predicted; the last window reaches back
    as far as it needs to be full. A row holds the windows of up to 200 texts, in the smallest
    type that holds every id.
    """
    names = ["mark", "ids", "id", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(tokenizer, folder)
        counts = np.zeros(subwords.end + 1, np.int64)
        stream = np.zeros(0, np.min_scalar_type(subwords.end))
        at, mark = 0, TaskContext.get().partitionId() << 32

        def cut(starts: np.ndarray) -> pa.RecordBatch:
            grid = stream[starts[:, None] + np.arange(window + 1)]
            return pa.record_batch([pa.array([mark]), pa.array([grid.tobytes()], pa.binary()),
                                    pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64())], names)

        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                every, begin = subwords.stream(Vocabulary(whole["text"][k:k + 1000]))
                counts += np.bincount(every, minlength=len(counts))
                for ids in np.split(every.astype(stream.dtype), begin[200:-1:200]):
                    # What is cut already stays for one window, in case the last one reaches back.
                    stream = np.concatenate([stream[max(0, at - window):], ids])
                    at = min(at, window)
                    starts = np.arange(at, len(stream) - window, window)
                    yield cut(starts)
                    at += window * len(starts)
                    mark += 1
        if at + 1 < len(stream) and len(stream) > window:
            yield cut(np.array([len(stream) - window - 1]))
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.nulls(len(seen), pa.int64()), pa.nulls(len(seen), pa.binary()),
                               pa.array(seen), pa.array(counts[seen])], names)

    return cut_lineage(docs.select("text").mapInArrow(run, "mark bigint, ids binary, id bigint, n bigint"))


def learn(rows: DataFrame, start: Params, places: np.ndarray, window: int) -> Params:
    """Go on from ``start`` with every worker's windows (``worker``, ``mark``, ``ids``); the average of all."""
    def run(own: pa.Table) -> pa.Table:
        ids = b"".join(own.sort_by("mark")["ids"].to_pylist())
        windows = places[np.frombuffer(ids, np.min_scalar_type(len(places) - 1)).reshape(-1, window + 1)]
        p = fit(np.random.default_rng(7).permutation(windows), start)
        flat = np.concatenate([p[name].ravel() for name in start])
        cuts = np.arange(0, len(flat), SLICE)
        return pa.table([pa.array(cuts), [flat[k:k + SLICE].tobytes() for k in cuts]], ["slice", "data"])

    def mean(parts: pa.Table) -> pa.Table:
        data = np.mean([np.frombuffer(d, np.float32) for d in parts["data"].to_pylist()], axis=0, dtype=float)
        return pa.table([parts["slice"][:1], [data.astype(np.float32).tobytes()]], ["slice", "data"])

    slices = (rows.groupBy("worker").applyInArrow(run, "slice bigint, data binary")
              .groupBy("slice").applyInArrow(mean, "slice bigint, data binary").collect())
    if not slices:
        return start
    flat = np.frombuffer(b"".join(r.data for r in sorted(slices, key=lambda r: r.slice)), np.float32)
    ends = np.cumsum([v.size for v in start.values()])[:-1]
    return {k: x.reshape(start[k].shape) for k, x in zip(start, np.split(flat, ends), strict=True)}


def train(docs: DataFrame, tokenizer: str, folder: str | None, window: int) -> tuple[Params, np.ndarray]:
    """Parameters and place of every id by frequency, from ``docs``.

    The driver gets one count for each id of the tokenizer and one set of parameters,
    whatever the size of the corpus. Without a single full window the model stays at the
    frequencies.
    """
    stored = windows_and_counts(docs, tokenizer, folder, window)
    counts = np.zeros(Subwords(tokenizer, folder).end + 1)
    for row in stored.where("id is not null").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    places, groups, within = numbered(counts)
    params = initial_params(window, groups, within)
    rows = stored.where("mark is not null")
    size = (window + 1) * np.min_scalar_type(len(places) - 1).itemsize
    workers = (rows.agg(F.sum(F.length("ids"))).first()[0] or 0) // size // WORKER_WINDOWS + 1
    rows = rows.select(F.pmod(F.xxhash64("mark"), F.lit(workers)).alias("worker"), "mark", "ids")
    for part in (rows.where("worker = 0"), rows):
        params = learn(part, params, places, window)
    return params, places


def log_probabilities(p: Params, texts: list[np.ndarray], window: int, context: int) -> np.ndarray:
    """Log10 probability of each sequence of ids after its first one.

    Windows begin every ``window - context`` ids. From the second window on the first
    ``context`` places are only attended to.
    """
    ids = np.concatenate(texts)
    sizes = np.array([len(t) for t in texts])
    begin, left = np.cumsum(sizes) - sizes, sizes - 1
    more = np.maximum(0, -(-(left - context) // (window - context)) - 1)
    owner = np.repeat(np.arange(len(texts)), more)
    at = (np.arange(len(owner)) - np.repeat(np.cumsum(more) - more, more) + 1) * (window - context)
    out = np.zeros(len(texts))
    for skip, owners, starts, n in ((0, np.arange(len(texts)), begin, np.minimum(left, window)),
                                    (context, owner, begin[owner] + at, np.minimum(left[owner] - at, window))):
        for k in range(0, len(owners), BATCH):
            part = slice(k, k + BATCH)
            place = np.arange(n[part].max() + 1)
            # What follows a text's last id is never attended to from within the text.
            grid = ids[np.minimum(starts[part, None] + place, len(ids) - 1)]
            wanted = place[skip:-1] < n[part, None]
            total = _outputs(p, _attend(p, grid[:, :-1], skip)["h"][wanted], grid[:, skip + 1:][wanted])
            out += np.bincount(np.repeat(owners[part], wanted.sum(axis=1)), total, len(texts))
    return out / np.log(10)


def score(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
          tokenizer: str = "byte_bpe_50k.tiktoken", folder: str | None = None, window: int = 32, context: int = 16,
          block_chars: int = 20_000_000) -> DataFrame:
    """Score every text by word frequency and by the attention model; only documents not ``held_out`` teach.

    Words count in lower case, each text ends with one end token, and a word never seen in
    training counts half. Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``, both scores as log10 probabilities. Null and empty texts
    are one end token. Ids must be unique and not null.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       held_out.alias("held_out"))
    params, places = train(docs.where(~F.col("held_out")), tokenizer, folder, window)
    chars, n_docs = docs.agg(F.sum(F.length("text")), F.count_if(~F.col("held_out"))).first()
    n_blocks = (chars or 0) // block_chars + 1
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int"))

    def count(rows: pa.Table) -> pa.Table:
        """The block's distinct words and how often they teach, in as many parts by hash as there are blocks."""
        texts = Vocabulary(rows["text"])
        teach = np.repeat(~rows["held_out"].to_numpy(), texts.sizes)
        n = np.bincount(texts.place, teach, len(texts.hash)).astype(np.int32)
        part = ((texts.hash >> 32) + (1 << 31)) * n_blocks >> 32
        parts, first = np.unique(part, return_index=True)
        bounds = [*first.tolist(), len(part)]
        block = np.full(len(parts), rows["block"][0].as_py(), np.int32)
        return pa.table([pa.array(block), pa.array(parts.astype(np.int32)),
                         *(pa.array([x[a:b].tobytes() for a, b in pairwise(bounds)], pa.binary())
                           for x in (texts.hash, n))], ["block", "part", "words", "n"])

    def add_up(rows: pa.Table) -> pa.Table:
        """Totals over all blocks, for the words of each; and how many words there are in training."""
        words = np.frombuffer(b"".join(rows["words"].to_pylist()), np.int64)
        n = np.frombuffer(b"".join(rows["n"].to_pylist()), np.int32)
        _, place = np.unique(words, return_inverse=True)
        totals = np.bincount(place, n).astype(np.int64)
        ends = np.cumsum([len(w.as_py()) // 8 for w in rows["words"]])
        first = np.arange(rows.num_rows) == 0
        own = pa.array([x.tobytes() for x in np.split(totals[place], ends[:-1])], pa.binary())
        return pa.table([rows["block"], rows["part"], own, pa.array(first * totals.sum()),
                         pa.array(first * np.count_nonzero(totals))],
                        ["block", "part", "totals", "n_train", "n_distinct"])

    # One query: the texts are sent to their blocks once, for counting and for scoring.
    totals = (blocks.groupBy("block").applyInArrow(count, "block int, part int, words binary, n binary")
              .groupBy("part").applyInArrow(
                  add_up, "block int, part int, totals binary, n_train bigint, n_distinct bigint"))

    def judge(rows: pa.Table, totals: pa.Table) -> pa.Table:
        texts = Vocabulary(rows["text"])
        n = np.frombuffer(b"".join(totals.sort_by("part")["totals"].to_pylist()), np.int64)
        owner = np.repeat(np.arange(len(texts.sizes)), texts.sizes)
        base = np.bincount(owner, np.log10(n + 0.5)[texts.place], len(texts.sizes)) + np.log10(n_docs + 0.5)
        known = np.bincount(owner, (n > 0)[texts.place], len(texts.sizes)).astype(np.int64) + int(n_docs > 0)
        ids, begin = Subwords(tokenizer, folder).stream(texts)
        # Each text begins with the end of the one before.
        ids = places[np.append(ids[-1:], ids)]
        own = np.concatenate([log_probabilities(
            params, [ids[a:b + 1] for a, b in pairwise(begin[k:k + 201])], window, context)
            for k in range(0, len(texts.sizes), 200)])
        return pa.table([rows["doc_id"], pa.array(texts.sizes + 1), pa.array(known), pa.array(base), pa.array(own)],
                        ["doc_id", "n_tokens", "n_known", "base", "score"])

    judged = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        judge, "doc_id bigint, n_tokens bigint, n_known bigint, base double, score double")
    corpus = totals.agg((F.coalesce(F.sum("n_train"), F.lit(0)) + n_docs).alias("train_tokens"),
                        (F.coalesce(F.sum("n_distinct"), F.lit(0)) + int(n_docs > 0)).alias("n_distinct"))
    scale = F.col("train_tokens") + 0.5 * (F.col("n_distinct") + 1)
    base = F.col("base") - F.col("n_tokens") * F.log10(scale)
    return judged.crossJoin(F.broadcast(corpus)).select(
        "doc_id", "n_tokens", "n_known", "train_tokens", base.alias("base_score"), "score")
