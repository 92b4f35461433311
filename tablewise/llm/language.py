"""Language of whole texts from a small two-way gated recurrent network over bytes.

The network reads a text's UTF-8 bytes forwards and backwards, across words, and gives every position a
probability for each language. A document's probabilities are the means over all its positions. Texts are
cut into windows that are read side by side. Training and prediction are numpy; Spark deals out the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ordering import top_per_group
from .codes import slices

#: Name given to texts without a letter.
UNKNOWN = "und"
#: Labelled documents of a language that training reads at most, whole, and bytes of the longest ones.
DOCUMENTS, LONGEST = 80, 100_000
#: Bytes of a window, and windows read side by side in training and in prediction.
WINDOW, TRAINED, READ = 96, 64, 1024
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letters(text: str | None) -> bytes:
    """The text's runs of letters in lower case, as UTF-8 with a space between them."""
    return b" ".join((text or "").lower().encode().translate(_LETTERS).split())


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of all texts as rows of WINDOW bytes, each row's text, and its length without padding."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    codes = np.frombuffer(b"".join([t.ljust(n * WINDOW) for t, n in zip(texts, counts.tolist())]), np.uint8).reshape(-1, WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return codes, owner, np.minimum(WINDOW, np.array([len(t) for t in texts], np.int64)[owner] - place * WINDOW)


@dataclass
class Network:
    """Weights: for each direction (bytes, states, candidate bias), then those of the labels.

    Rows of the first two are update gates, reset gates and candidates."""

    languages: list[str]
    ways: list[list[np.ndarray]]
    out: np.ndarray
    bias: np.ndarray


def _read(way: list[np.ndarray], codes: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (steps, units, windows) over ``codes`` (steps, windows); trace gets what training needs."""
    embed, recur, bias = way
    units = recur.shape[1]
    states = np.empty((len(codes), units, codes.shape[1]), np.float32)
    state = np.zeros(states.shape[1:], np.float32)
    for t, now in enumerate(codes.astype(np.intp)):
        seen, kept = embed.take(now, 1, mode="clip"), recur @ state
        gates = seen[:2 * units]
        gates += kept[:2 * units]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        kept = kept[2 * units:]
        kept += bias
        new = gates[units:] * kept
        new += seen[2 * units:]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((state, gates, kept, new))
        state = np.subtract(state, new, out=states[t])
        state *= gates[:units]
        state += new
    return states


def _unroll(way: list[np.ndarray], codes: np.ndarray, trace: list, pull: np.ndarray) -> list[np.ndarray]:
    """Gradients of a direction's weights, back through time; ``pull`` is that of its states."""
    embed, recur, bias = way
    units = recur.shape[1]
    g_recur, g_bias, inputs, back = np.zeros_like(recur), np.zeros_like(bias), [], 0
    for t in range(len(codes) - 1, -1, -1):
        state, gates, kept, new = trace[t]
        update, reset = gates[:units], gates[units:]
        back = back + pull[t]
        g_new = back * (1 - update) * (1 - new * new)
        g_gates = np.concatenate([back * (state - new), g_new * kept]) * gates * (1 - gates)
        inputs.append(np.concatenate([g_gates, g_new]))
        g_kept = np.concatenate([g_gates, g_new * reset])
        g_recur += g_kept @ state.T
        g_bias += g_kept[2 * units:].sum(1, keepdims=True)
        back = back * update + recur.T @ g_kept
    g_embed = np.zeros_like(embed.T)
    np.add.at(g_embed, codes[::-1].ravel(), np.stack(inputs).transpose(0, 2, 1).reshape(-1, len(embed)))
    return [g_embed.T, g_recur, g_bias]


def _probabilities(net: Network, states: list[np.ndarray]) -> np.ndarray:
    """(steps, languages, windows) from the states of both directions, in the order of the text."""
    units = net.out.shape[1] // 2
    score = net.out[:, :units] @ states[0] + net.out[:, units:] @ states[1] + net.bias
    score -= score.max(1, keepdims=True)
    np.exp(score, out=score)
    score /= score.sum(1, keepdims=True)
    return score


def train(texts: list[str], languages: list[str], units: int = 8, rounds: int = 4, seed: int = 0) -> Network:
    """Fit a network to whole texts with a language each, by Adam on the loss at every byte.

    The same input gives the same network. Without a labelled letter it knows no language."""
    pairs = sorted((data, lang) for text, lang in zip(texts, languages) if (data := letters(text)))
    names = sorted({lang for _, lang in pairs})
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = Network(names, [[draw(3 * units, 256), draw(3 * units, units), np.zeros((units, 1), np.float32)] for _ in range(2)],
                  draw(len(names), 2 * units), np.zeros((len(names), 1), np.float32))
    codes, owner, sizes = windows([data for data, _ in pairs])
    wanted = np.searchsorted(names, [lang for _, lang in pairs])[owner] if pairs else owner
    weights = [*net.ways[0], *net.ways[1], net.out, net.bias]
    slow, fast, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for turn in range(rounds):
        mixed = rng.permutation(len(codes))
        for some in np.split(mixed, range(TRAINED, len(mixed), TRAINED)) if len(mixed) else ():
            x = codes[some].T
            traces = [], []
            states = [_read(net.ways[0], x, traces[0]), _read(net.ways[1], x[::-1], traces[1])[::-1]]
            error = _probabilities(net, states)
            error[:, wanted[some], np.arange(len(some))] -= 1
            error *= (np.arange(WINDOW)[:, None] < sizes[some])[:, None] / (TRAINED * 16)
            pull = net.out.T @ error
            grads = [*_unroll(net.ways[0], x, traces[0], pull[:, :units]), *_unroll(net.ways[1], x[::-1], traces[1], pull[::-1, units:]),
                     np.concatenate([np.einsum("tcb,tub->cu", error, s) for s in states], 1), error.sum((0, 2))[:, None]]
            step += 1
            for w, g, a, b in zip(weights, grads, slow, fast):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                w -= 0.02 / (1 + turn) * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)
    return net


def label(net: Network, texts: list[str | None]) -> np.ndarray:
    """Mean probability of each language over the letters of each text; zeros where it has none."""
    data = [letters(text) for text in texts]
    codes, owner, sizes = windows(data)
    total = np.zeros((len(texts), len(net.languages)))
    for at in range(0, len(codes), READ):
        x = codes[at:at + READ].T
        found = _probabilities(net, [_read(net.ways[0], x), _read(net.ways[1], x[::-1])[::-1]])
        if sizes[at:at + READ].min() < WINDOW:
            found *= (np.arange(WINDOW)[:, None] < sizes[at:at + READ])[:, None]
        np.add.at(total, owner[at:at + READ], found.sum(0).T)
    return total / np.maximum(1, [len(t) for t in data])[:, None]


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", documents: int = DOCUMENTS) -> Network:
    """Train on the whole texts of at most ``documents`` labelled documents of each language.

    They are those with the smallest hash of the id, so the choice doesn't depend on the order of rows;
    only ids, labels and lengths are read to make it. Rows without text or language and texts of over
    LONGEST bytes are passed over."""
    order = [F.xxhash64("id"), F.col("id")]
    named = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter(F.col("lang").isNotNull() & (F.octet_length("text") <= LONGEST))
    # A common language is narrowed down in parts first, so that no task gets all its ids.
    parts = top_per_group(named.select("id", "lang", (F.crc32(F.col("id").cast("string").cast("binary")) % 64).alias("part")), ["lang", "part"], order, documents)
    chosen = top_per_group(parts.select("id", "lang"), ["lang"], order, documents).select("id")
    rows = named.join(chosen, "id", "left_semi").select("lang", "text").collect()
    return train([r.text for r in rows], [r.lang for r in rows])


def language_of(net: Network, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text column: the language with the highest mean
    probability, the first of equal ones; UNKNOWN with score 0 for null and for texts without a letter,
    and where the network knows no language."""

    @F.arrow_udf(T.StructType().add("lang", "string").add("score", "double"))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in slices(batches):
            texts = column.to_pylist()
            means = label(net, texts) if net.languages else np.zeros((len(texts), 1))
            named = (means.max(1) > 0) & np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
            yield pa.StructArray.from_arrays([pa.array([net.languages[i] if n else UNKNOWN for i, n in zip(means.argmax(1), named)], pa.string()),
                                              pa.array(np.where(named, np.minimum(means.max(1), 1.0), 0.0))], ["lang", "score"])
    return predict(text)
