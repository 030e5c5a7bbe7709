"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters the network as its own vector, if it is frequent in the training
sample, beside the mean vector of its letter triples, so that unseen inflections
and spellings are recognised.  Every overlapping window of a text is scored, and
the text gets the highest score.  Training and scoring run in numpy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.session import ship_package

WINDOW = 24
HIDDEN, WIDTH, TRIPLES = 8, 8, 1 << 13
#: Most training documents per label, and the most characters of a text among them.
SAMPLE, SAMPLE_CHARS = 2000, 20_000
CACHED_WORDS = 400_000
#: Windows that are scored together.
BLOCK = 4096
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def _clean(word: str) -> str:
    return word.lower().strip(_MARKS)


def _triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter triples of whole words, one after the other, and the number of them in each word."""
    codes = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    count = np.array([len(w) for w in words], np.int64)
    first = np.arange(count.sum()) + 2 * np.repeat(np.arange(len(words)), count)
    mixed = codes[first] * np.uint64(0x9E3779B1) + codes[first + 1] * np.uint64(0x85EBCA77) + (
        codes[first + 2] * np.uint64(0xC2B2AE3D))
    return ((mixed ^ mixed >> np.uint64(15)) % np.uint64(TRIPLES)).astype(np.int64), count


def _sigmoid(x: np.ndarray) -> np.ndarray:
    y = np.negative(x)
    np.exp(y, out=y)
    y += 1
    return np.reciprocal(y, out=y)


class Network:
    """Parameters, forward pass and gradients; windows are rows of word numbers, -1 past the end."""

    def __init__(self, vocabulary: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)

        def start(*shape: int, scale: float = 0.3) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.vocabulary = {w: i for i, w in enumerate(vocabulary)}
        self.p = {"word": start(len(vocabulary) + 1, WIDTH), "triple": start(TRIPLES, WIDTH),
                  "look": start(2 * HIDDEN), "out": start(2 * HIDDEN), "bias": np.full(1, -1, np.float32)}
        for way in "fb":
            self.p |= {f"in_{way}": start(2 * WIDTH, 3 * HIDDEN), f"own_{way}": start(HIDDEN, 3 * HIDDEN),
                       f"add_{way}": np.zeros(3 * HIDDEN, np.float32)}

    def embed(self, words: list[str]) -> tuple[np.ndarray, tuple]:
        own = np.array([self.vocabulary.get(w, -1) for w in words], dtype=np.int64)
        triples, count = _triples(words)
        letters, some = np.zeros((len(words), WIDTH), np.float32), count > 0
        if some.any():
            first = (np.cumsum(count) - count)[some]
            letters[some] = np.add.reduceat(self.p["triple"][triples], first, axis=0) / count[some, None]
        known = (own >= 0)[:, None]
        return np.hstack([self.p["word"][own] * known, letters]).astype(np.float32), (own, triples, count)

    def inputs(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Gate inputs of each word for both directions, and a last row for the padding."""
        padded = np.vstack([vectors, np.zeros((1, vectors.shape[1]), np.float32)])
        return [padded @ self.p[f"in_{w}"] + self.p[f"add_{w}"] for w in "fb"]

    def forward(self, gates: list[np.ndarray], windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logit of every window; ``keep`` collects what the gradients need."""
        n, steps = windows.shape
        columns = np.ascontiguousarray(windows.T)
        states = np.empty((steps, n, 2 * HIDDEN), np.float32)
        for side, (way, mine) in enumerate(zip("fb", gates)):
            own, h = self.p[f"own_{way}"], np.zeros((n, HIDDEN), np.float32)
            for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
                x, mixed = mine.take(columns[t], axis=0, mode="wrap"), h @ own
                zr = _sigmoid(x[:, :2 * HIDDEN] + mixed[:, :2 * HIDDEN])
                z, r, q = zr[:, :HIDDEN], zr[:, HIDDEN:], mixed[:, 2 * HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN:] + r * q)
                if keep is not None:
                    keep.append((way, t, h, z, r, q, new))
                h = new + z * (h - new)
                states[t, :, side * HIDDEN:(side + 1) * HIDDEN] = h
        looks = np.where(columns >= 0, states @ self.p["look"], -1e9)
        weights = np.exp(looks - looks.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weights, states)
        if keep is not None:
            keep.append((states, weights, pooled))
        return pooled @ self.p["out"] + self.p["bias"]

    def window_logits(self, gates: list[np.ndarray], row: np.ndarray) -> np.ndarray:
        """Logit of the window from every place of a row of word numbers on.

        Gives what :meth:`forward` gives.  Neighbouring windows read the same inputs one place apart, so inputs are
        laid out once; the state of a step is reduced to its share in the attention and in the logit at once.
        """
        out = np.empty(max(0, len(row) - WINDOW + 1), np.float32)
        for at in range(0, len(out), BLOCK):
            n = min(BLOCK, len(out) - at)
            words = row[at:at + n + WINDOW - 1]
            seen = np.zeros((WINDOW, 2, n), np.float32)
            for side, (way, mine) in enumerate(zip("fb", gates)):
                # Halved, as sigmoid(x) is (1 + tanh(x / 2)) / 2; that of the reset gate halves its product instead.
                x = np.ascontiguousarray(mine.take(words, axis=0, mode="wrap").T)
                x[:2 * HIDDEN] *= 0.5
                own, half = self.p[f"own_{way}"].T * np.float32(0.5), slice(side * HIDDEN, (side + 1) * HIDDEN)
                shares = np.stack([self.p["look"][half], self.p["out"][half]])
                h, mixed = np.zeros((HIDDEN, n), np.float32), np.empty((3 * HIDDEN, n), np.float32)
                zr, new = mixed[:2 * HIDDEN], mixed[2 * HIDDEN:]
                for t in range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1):
                    np.matmul(own, h, out=mixed)
                    zr += x[:2 * HIDDEN, t:t + n]
                    np.tanh(zr, out=zr)
                    zr += 1
                    new *= zr[HIDDEN:]
                    new += x[2 * HIDDEN:, t:t + n]
                    np.tanh(new, out=new)
                    h -= new
                    h *= zr[:HIDDEN]
                    h *= 0.5
                    h += new
                    seen[t] += shares @ h
            looks = seen[:, 0]
            if words.min() < 0:
                looks = np.where(np.lib.stride_tricks.sliding_window_view(words, n) >= 0, looks, -1e9)
            weights = np.exp(looks - looks.max(axis=0))
            out[at:at + n] = (weights * seen[:, 1]).sum(axis=0) / weights.sum(axis=0) + self.p["bias"]
        return out

    def gradients(self, vectors: np.ndarray, parts: tuple, windows: np.ndarray, labels: np.ndarray) -> dict:
        """Gradients of the mean logistic loss."""
        keep: list = []
        logits = self.forward(self.inputs(vectors), windows, keep)
        states, weights, pooled = keep.pop()
        error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["out"], g["bias"][0] = error @ pooled, error.sum()
        d_pooled = error[:, None] * self.p["out"]
        gain = np.einsum("tnh,nh->tn", states, d_pooled)
        d_look = weights * (gain - (weights * gain).sum(axis=0))
        g["look"] = np.einsum("tn,tnh->h", d_look, states)
        d_states = weights[:, :, None] * d_pooled + d_look[:, :, None] * self.p["look"]
        d_vectors = np.zeros((len(vectors) + 1, vectors.shape[1]), np.float32)
        padded = np.vstack([vectors, np.zeros((1, vectors.shape[1]), np.float32)])
        carried = {w: np.zeros((len(labels), HIDDEN), np.float32) for w in "fb"}
        for way, t, h, z, r, q, new in reversed(keep):
            side = HIDDEN * (way == "b")
            dh = carried[way] + d_states[t, :, side:side + HIDDEN]
            dn = dh * (1 - z) * (1 - new ** 2)
            dz, dr = dh * (h - new) * z * (1 - z), dn * q * r * (1 - r)
            own = np.hstack([dz, dr, dn * r])
            into = np.hstack([dz, dr, dn])
            g[f"own_{way}"] += h.T @ own
            g[f"in_{way}"] += padded[windows[:, t]].T @ into
            g[f"add_{way}"] += into.sum(axis=0)
            np.add.at(d_vectors, windows[:, t], into @ self.p[f"in_{way}"].T)
            carried[way] = dh * z + own @ self.p[f"own_{way}"].T
        own, triples, count = parts
        known = own >= 0
        np.add.at(g["word"], own[known], d_vectors[:-1][known, :WIDTH])
        np.add.at(g["triple"], triples, np.repeat(d_vectors[:-1, WIDTH:] / np.maximum(count, 1)[:, None], count, axis=0))
        return g


def cut_windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A window from every word on that has enough words after it; a shorter text is one window.

    Returns the words of all texts in a row, -1 past the end of a short text, then the start of every window
    in that row and the number of its text.
    """
    sizes = np.array([max(len(t), WINDOW) for t in texts])
    offsets, count = np.cumsum(sizes) - sizes, sizes - WINDOW + 1
    row = np.full(sizes.sum(), -1, np.int64)
    for at, text in zip(offsets, texts):
        row[at:at + len(text)] = text
    owner = np.repeat(np.arange(len(texts)), count)
    return row, np.arange(len(owner)) + (WINDOW - 1) * owner, owner


def train(texts: list[str], labels: list[int], rounds: int = 2, epochs: int = 4, seed: int = 7) -> Network:
    """Fit the network on labelled texts.

    A label tells about a text, not a window.  The first round takes the windows whose words
    lean most to the text's label; later rounds take those that the network itself scores highest.
    Without any text, the network gives every text the same score.
    """
    if not texts:
        net = Network([], seed)
        net.p["out"][:] = 0
        return net
    rng = np.random.default_rng(seed)
    split = [[_clean(w) for w in t.split()] for t in texts]
    found = [Counter(w for s, y in zip(split, labels) if y == side for w in set(s)) for side in (0, 1)]
    words = sorted(found[0].keys() | found[1].keys())
    sizes = [max(1, labels.count(0)), max(1, labels.count(1))]
    lean = np.array([np.log((found[1][w] + .1) / sizes[1]) - np.log((found[0][w] + .1) / sizes[0])
                     for w in words] + [0.0])
    net = Network([w for w in words if found[0][w] + found[1][w] >= 5], seed)
    number = {w: i for i, w in enumerate(words)}
    row, starts, owner = cut_windows([np.array([number[w] for w in s], np.int64) for s in split])
    truth = np.array(labels)[owner]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    step = 0
    for nth in range(rounds):
        if nth:
            gates = net.inputs(net.embed(words)[0])
            scores = net.window_logits(gates, row)[starts]
        else:
            scores = np.concatenate([lean[row[starts[i:i + 4096, None] + np.arange(WINDOW)]].max(axis=1)
                                     for i in range(0, len(starts), 4096)])
        order = np.lexsort((-scores, owner))
        top = order[np.r_[True, owner[order][1:] != owner[order][:-1]]]
        calm = rng.permutation(np.flatnonzero(truth == 0))[:2 * len(texts)]
        chosen = np.concatenate([top, calm])
        for _ in range(epochs):
            for at in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 128)):
                windows = row[starts[at, None] + np.arange(WINDOW)]
                used, local = np.unique(windows, return_inverse=True)
                local = local.reshape(windows.shape) - (used[0] < 0)
                vectors, parts = net.embed([words[i] for i in used if i >= 0])
                step += 1
                for k, g in net.gradients(vectors, parts, local, truth[at]).items():
                    mean, square = moments[k]
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g * g - square)
                    net.p[k] -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return net


class Scorer:
    """Scores whole texts, keeping the gate inputs of words once computed."""

    def __init__(self, net: Network):
        self.net, self.rows = net, {}
        self.gates = net.inputs(np.zeros((0, 2 * WIDTH), np.float32))

    def _learn(self, words: list[str]) -> None:
        first, last = len(self.rows), len(self.rows) + len(words)
        self.rows.update(zip(words, range(first, last)))
        added = self.net.inputs(self.net.embed([_clean(w) for w in words])[0])
        for side, rows in enumerate(added):
            if last >= len(self.gates[side]):
                # The last row stays that of the padding.
                room = np.zeros((2 * last + 1, 3 * HIDDEN), np.float32)
                room[:first], room[-1] = self.gates[side][:first], rows[-1]
                self.gates[side] = room
            self.gates[side][first:last] = rows[:-1]

    def scores(self, texts: list[str]) -> np.ndarray:
        split = [t.split() for t in texts]
        if len(self.rows) > CACHED_WORDS:
            self.rows = {}
        new = set().union(*split) - self.rows.keys()
        if new:
            self._learn(list(new))
        row, starts, owner = cut_windows([np.fromiter(map(self.rows.__getitem__, s), np.int64, len(s)) for s in split])
        first = np.searchsorted(owner, np.arange(len(texts)))
        logits = self.net.window_logits(self.gates, row)[starts]
        return _sigmoid(np.maximum.reduceat(logits.astype(np.float64), first))


def score_texts(documents: DataFrame, net: Network) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; NULL texts count as empty."""
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(net)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.iloc[at:at + 100]
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": scorer.scores(part["text"].tolist())})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.mapInPandas(score, "doc_id long, score double")


def fit(documents: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE,
        longest: int = SAMPLE_CHARS) -> Network:
    """Train on up to ``sample`` documents of each label among the ``usable`` ones.

    The sample is held on the driver, so texts of more than ``longest`` characters in it are not learnt from; they
    are scored like all others.  Rows without a label, an id or a text are left out.
    """
    marked = labels.where(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    drawn = [marked.where(F.col("toxic") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
             for side in (0, 1)]
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]))  # at most twice the sample
    rows = (documents.select("doc_id", "text").join(chosen, "doc_id")
            .where(F.length("text") <= longest).select("doc_id", "text", "toxic").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])
