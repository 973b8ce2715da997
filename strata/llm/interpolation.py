"""Scoring texts with a language model smoothed by deleted interpolation.

The probability of a word is a mixture of three maximum-likelihood estimates:
after the word before it, by itself, and equal for all words. The weights
depend on how often the word before was seen. They are learned by expectation
maximisation on a fold of the training texts, with that fold's own counts
deleted.

Documents are dealt into blocks of bounded size. A block asks for the corpus
counts of its distinct words and word pairs, so frequent ones cross the network
once a block rather than once an occurrence. The answers list counts in the
order asked.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import saved
from strata.llm.words import mix, slices, span_hashes, split_words

#: Bytes of text in a block, and fewest blocks.
BLOCK_BYTES = 8 << 20
LEAST_BLOCKS = 8
#: Share of blocks, and of training documents, that the weights are learned on.
TUNING_SHARE = 10
#: Added to each word's count in the base score.
ADDED = 0.1
#: Steps per power of two in which probabilities are tallied for learning the weights.
STEPS = 2
LEAST_POWER = 40
ROUNDS = 60
#: Classes of contexts, by powers of two of how often they were seen.
CONTEXTS = 40

_END, _START = np.uint64(2), np.uint64(4)


class Tokens(NamedTuple):
    """The tokens of some texts: keys of words and of pairs, whether they open a text, and tokens per text."""

    words: np.ndarray
    pairs: np.ndarray
    opening: np.ndarray
    counts: np.ndarray


def read_tokens(texts: pa.Array) -> Tokens:
    """Words of every text, and one end after them. Word keys are even, pair keys odd."""
    hashes, counts = [], []
    for a, b in slices(texts):
        words = split_words(texts.slice(a, b - a))
        found = span_hashes(words.data, words.starts, words.ends) & ~np.uint64(1)
        hashes.append(np.insert(found, np.cumsum(words.counts), _END))
        counts.append(words.counts + 1)
    words, counts = np.concatenate(hashes), np.concatenate(counts)
    before = np.roll(words, 1)
    opening = np.zeros(len(words), dtype=bool)
    opening[np.cumsum(counts) - counts] = True
    before[opening] = _START
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + words) | np.uint64(1)
    return Tokens(words, pairs, opening, counts)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, byte columns apart, which compress well."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    """Undo ``pack_keys``."""
    steps = np.frombuffer(packed, dtype=np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<u8").ravel(), dtype=np.uint64)


def _requests(parts: int):
    """Distinct keys of a block with its own training and tuning counts, by range of keys."""
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)

    def ask(frame: pd.DataFrame) -> pd.DataFrame:
        tokens = read_tokens(pa.array(frame["text"], type=pa.string(), from_pandas=True))
        keys, at = np.unique(np.concatenate([tokens.words, tokens.pairs]), return_inverse=True)
        training = np.tile(np.repeat(~frame["held_out"].to_numpy(dtype=bool), tokens.counts), 2)
        counts = np.bincount(at[training], minlength=len(keys)).astype("<u4")
        edges = [0, *np.searchsorted(keys, bounds), len(keys)]
        rows = [
            (int(frame["block"].iloc[0]), part, pack_keys(keys[a:b]), counts[a:b].tobytes(), bool(frame["tuning"].iloc[0]))
            for part, (a, b) in enumerate(zip(edges, edges[1:]))
            if b > a
        ]
        return pd.DataFrame(rows, columns=["block", "part", "keys", "counts", "tuning"])

    return ask


def _answers(frame: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts for every block's keys in one range, and the range's distinct words and tokens."""
    keys = [unpack_keys(k) for k in frame["keys"]]
    own = [np.frombuffer(c, dtype="<u4") for c in frame["counts"]]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, weights=np.concatenate(own), minlength=len(known)).astype("<u4")
    tuned = np.concatenate([c if t else np.zeros_like(c) for c, t in zip(own, frame["tuning"])])
    kept = total - np.bincount(at, weights=tuned, minlength=len(known)).astype("<u4")
    words = known % 2 == 0
    result = pd.DataFrame({"block": frame["block"], "part": frame["part"], "n_words": 0, "n_tokens": 0, "n_kept": 0})
    edges = np.cumsum([0, *map(len, keys)])
    result["total"] = [total[at[a:b]].tobytes() for a, b in zip(edges, edges[1:])]
    result["kept"] = [kept[at[a:b]].tobytes() if t else b"" for a, b, t in zip(edges, edges[1:], frame["tuning"])]
    result.loc[result.index[0], ["n_words", "n_tokens", "n_kept"]] = [
        int((total[words] > 0).sum()), int(total[words].sum(dtype=np.int64)), int(kept[words].sum(dtype=np.int64))
    ]
    return result


class Estimates(NamedTuple):
    """For each token its class of context, its estimate after the word before and by itself, and its count."""

    context: np.ndarray
    after: np.ndarray
    alone: np.ndarray
    count: np.ndarray


def estimate(tokens: Tokens, answers: pd.DataFrame, column: str, total: int) -> Estimates:
    """Maximum-likelihood estimates of a block's tokens from the counts in ``column`` of its answers."""
    counts = np.frombuffer(b"".join(answers.sort_values("part")[column]), dtype="<u4")
    keys, at = np.unique(np.concatenate([tokens.words, tokens.pairs]), return_inverse=True)
    found = counts[at].astype(np.float64)
    words, pairs = found[: len(tokens.words)], found[len(tokens.words) :]
    before = np.roll(words, 1)
    before[tokens.opening] = counts[np.searchsorted(keys, _END)]  # every training text opens once and ends once
    context = np.minimum(np.log2(before + 1).astype(int) + (before > 0), CONTEXTS - 1)
    return Estimates(context, pairs / np.maximum(before, 1), words / max(total, 1), words)


def learn_weights(tally: np.ndarray, rows: np.ndarray, equal: float) -> np.ndarray:
    """Weights of the three estimates for each class of contexts, by expectation maximisation.

    ``tally`` counts held-out tokens by the ``rows`` (context, step of the
    estimate after the word before, step of the one by itself).
    """
    weights = np.full((CONTEXTS, 3), 1 / 3)
    weights[0] = [0.0, 0.5, 0.5]
    context = rows[:, 0]
    chances = np.column_stack([_from_step(rows[:, 1]), _from_step(rows[:, 2]), np.full(len(rows), equal)])
    for _ in range(ROUNDS):
        shares = weights[context] * chances
        shares *= (tally / shares.sum(axis=1))[:, None]
        # One token's worth of the former weights keeps classes that no held-out token is in.
        summed = weights + np.column_stack([np.bincount(context, weights=s, minlength=CONTEXTS) for s in shares.T])
        weights = summed / summed.sum(axis=1, keepdims=True)
    return weights


def _to_step(chance: np.ndarray) -> np.ndarray:
    """Step of a probability on a logarithmic scale; the last one stands for zero."""
    steps = np.round(-STEPS * np.log2(np.maximum(chance, 2.0**-LEAST_POWER))).astype(int)
    return np.where(chance > 0, np.minimum(steps, STEPS * LEAST_POWER - 1), STEPS * LEAST_POWER)


def _from_step(step: np.ndarray) -> np.ndarray:
    return np.where(step < STEPS * LEAST_POWER, 2.0 ** (-step / STEPS), 0.0)


def score_documents(docs: DataFrame, held_out: Column, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of all texts that aren't ``held_out``.

    Words are separated by ASCII white space, A-Z are lower-cased, and each text
    ends with an end token; a null text is that token alone. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words, with 0.1 added to each count)
    and ``score``. Repeated rows each count and each get a row; other columns are
    ignored. Without training texts all words are equally likely.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-size // BLOCK_BYTES))
    tuning_blocks = -(-blocks // TUNING_SHARE)
    dealt = F.xxhash64("doc_id", "text")
    tuning = ~F.col("held_out") & (F.pmod(dealt, F.lit(TUNING_SHARE)) == 0)
    spread = F.pmod(F.xxhash64(dealt), F.when(tuning, tuning_blocks).otherwise(blocks))
    rows = rows.select("*", tuning.alias("tuning"), (spread + F.when(tuning, 0).otherwise(tuning_blocks)).cast("int").alias("block"))

    asked = rows.groupBy("block").applyInPandas(_requests(blocks), "block int, part int, keys binary, counts binary, tuning boolean")
    answers = asked.groupBy("part").applyInPandas(
        _answers, "block int, part int, n_words long, n_tokens long, n_kept long, total binary, kept binary"
    )
    answers = saved(answers, "corpus_counts")
    distinct, total, kept = (n or 0 for n in answers.agg(F.sum("n_words"), F.sum("n_tokens"), F.sum("n_kept")).first())
    equal = 1 / (distinct + 1)

    def tally(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if not len(texts):
            return pd.DataFrame({c: [] for c in ("context", "after", "alone", "n")})
        tokens = read_tokens(pa.array(texts["text"], type=pa.string(), from_pandas=True))
        e = estimate(tokens, found, "kept", kept)
        steps, n = np.unique(np.stack([e.context, _to_step(e.after), _to_step(e.alone)]), axis=1, return_counts=True)
        return pd.DataFrame({"context": steps[0], "after": steps[1], "alone": steps[2], "n": n})

    few = answers.where("length(kept) > 0").select("block", "part", "kept")
    tallied = (
        rows.where("tuning").groupBy("block").cogroup(few.groupBy("block")).applyInPandas(tally, "context int, after int, alone int, n long")
        .groupBy("context", "after", "alone").agg(F.sum("n")).collect()
    )
    held = np.array(tallied, dtype=np.int64).reshape(-1, 4)
    weights = learn_weights(held[:, 3].astype(float), held[:, :3], equal)

    def score(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        tokens = read_tokens(pa.array(texts["text"], type=pa.string(), from_pandas=True))
        e = estimate(tokens, found, "total", total)
        w = weights[e.context]
        chance = w[:, 0] * e.after + w[:, 1] * e.alone + w[:, 2] * equal
        base = (e.count + ADDED) / (total + ADDED * (distinct + 1))
        first = np.cumsum(tokens.counts) - tokens.counts
        return pd.DataFrame(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_tokens": tokens.counts,
                "n_known": np.add.reduceat((e.count > 0).astype(np.int64), first),
                "train_tokens": total,
                "base_score": np.add.reduceat(np.log10(base), first),
                "score": np.add.reduceat(np.log10(chance), first),
            }
        )

    return (
        rows.select("block", "doc_id", "text", "held_out")
        .groupBy("block")
        .cogroup(answers.select("block", "part", "total").groupBy("block"))
        .applyInPandas(
            score,
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
