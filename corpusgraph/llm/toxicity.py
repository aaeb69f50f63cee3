"""Toxic passages and documents, from the log-odds of words in labelled documents.

For each word the toxic and the clean documents that hold it are counted. Its log-odds
between the two have a Dirichlet prior that follows the classes' overall shares, and count
only where chance would hardly give them; so words that are rare or equally common say
nothing. Inflected forms share evidence: a word without its own falls back on its first six, five or four letters.

A passage scores what its word forms do, less a small cost a word. Each form counts once in
a passage, so that a repeated line doesn't add up, but anew in every other passage. The best
passage of a document is found first, then the best ones before and after it, and so on. How
high a passage scores by chance depends on the document's length as an extreme value does:
about ``K * length * exp(-rate * score)`` such passages are expected in clean text. That
number decides which passages are significant. The share of toxic documents among those as
surprising as a document's best passage is the document's score.

The model is learned from a bounded number of labelled documents and keeps only the word forms
that tell the classes apart.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusgraph.llm.batches import blocks, word_hashes, words_of
from corpusgraph.llm.blocks import saved

#: Labelled documents that a model is learned from, about.
LABELLED = 40_000
#: Letters of a word's shortened forms, from the most to the least specific.
STEMS = (6, 5, 4)
#: Parts of the labelled documents, each scored by what the others teach.
FOLDS = 4
#: Prior sightings of each form, shared between the classes as all words are.
PRIOR = 5.0
#: Log-likelihood ratio against chance from which a form's log-odds count.
EVIDENCE = 6.0
#: Log-odds under which a form says more about a text's language or subject, and nothing is counted.
LEAST_ODDS = 1.0
#: Score that each word costs, so that a passage ends where toxic words do.
STEP_COST = 0.005
#: Surprise beyond which a document can't get more certain.
SURE = 40.0


class Passage(NamedTuple):
    first: int
    last: int
    score: float


#: Consecutive words by which copies of a labelled text are told.
SHINGLE = 5
#: Log-odds of whole words, then of each length of shortened forms; forms without evidence are left out.
Odds = tuple[dict[str, float], ...]


class Model(NamedTuple):
    """Log-odds of word forms, the extreme-value constants, and the share of toxic texts by surprise."""

    odds: Odds
    rate: float
    scale: float
    steps: np.ndarray
    shares: np.ndarray

    def surprise(self, score: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Minus the logarithm of the number of such passages expected by chance, up to a limit."""
        found = np.minimum(self.rate * score - np.log(self.scale * np.maximum(n_words, 1)), SURE)
        return np.where(score > 0, found, -SURE)  # nothing found is no surprise, however short the text

    def probability(self, score: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return np.interp(self.surprise(score, n_words), self.steps, self.shares)


def word_forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """First word of each text, the number of each word's form, and the forms."""
    first, words = words_of(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = pc.utf8_trim(words, ".,;:!?\"'()[]*#").dictionary_encode()
    return first, coded.indices.to_numpy(), coded.dictionary


def labelled_texts(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = LABELLED
) -> DataFrame:
    """``(text, label)`` of about ``rows`` documents with a label of 0 or 1, chosen by a hash of their key.

    Of several labels for a key the greatest counts. Only the chosen keys meet the documents,
    whose texts are read in one pass and not shuffled.
    """
    labels = labels.groupBy(key).agg(F.max(label).cast("long").alias("label")).where(F.col("label").isin(0, 1))
    share = min(1.0, rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "label")


def least_shingles(texts: pa.Array) -> np.ndarray:
    """The least hash of each text's runs of ``SHINGLE`` words, which copies with few changes mostly share."""
    first, words = words_of(texts)
    if not len(texts):
        return np.zeros(0, np.int64)
    own = np.concatenate([word_hashes(words), np.zeros(SHINGLE, np.uint64)])
    hashes = np.zeros(len(words) + 1, np.uint64)
    for n in range(SHINGLE):
        hashes = (hashes ^ own[n : n + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    # Only runs inside the text count; a shorter text goes by all its words.
    size = np.diff(first)
    bounds = np.stack([first[:-1], np.maximum(first[1:] - SHINGLE + 1, first[:-1])], axis=1).ravel()
    least = np.minimum.reduceat(hashes, np.minimum(bounds, len(words)))[::2]
    whole = np.add.reduceat(own, first[:-1])
    return np.where(size >= SHINGLE, least, np.where(size > 0, whole, 0)).astype(np.int64)


def without_copies(labelled: DataFrame) -> DataFrame:
    """``(text, label)`` with one of each group of copies, so that what many copies share proves no more than one text.

    A group with a toxic text counts as toxic.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield block.append_column("print", pa.array(least_shingles(block.column("text"))))

    marked = labelled.mapInArrow(mark, "text string, label long, print long")
    return marked.groupBy("print").agg(F.max(F.struct("label", "text")).alias("one")).select("one.text", "one.label")


def count_forms(labelled: DataFrame) -> DataFrame:
    """``(letters, form, n0, n1, ...)``: documents that hold each form, by fold and label; 0 letters for whole words."""
    names = [f"n{k}" for k in range(2 * FOLDS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            first, number, forms = word_forms(block.column("text"))
            if not len(forms):
                continue
            text = np.repeat(np.arange(block.num_rows), np.diff(first))
            text, number = np.divmod(np.unique(text * len(forms) + number), len(forms))  # once a document
            kind = (_folds(block) * 2 + block.column("label").to_numpy())[text]
            counts = [pa.array(np.bincount(number[kind == k], minlength=len(forms))) for k in range(len(names))]
            for letters in (0, *STEMS):
                own = pc.utf8_slice_codeunits(forms, 0, letters) if letters else forms
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(forms), letters, np.int32)), own, *counts], ["letters", "form", *names]
                )

    schema = ", ".join(["letters int, form string", *[f"{name} long" for name in names]])
    return labelled.mapInArrow(count, schema).groupBy("letters", "form").agg(*[F.sum(c).alias(c) for c in names])


def _folds(block: pa.RecordBatch) -> np.ndarray:
    """The part each text belongs to; copies fall into the same one."""
    return np.array([zlib.crc32((x or "").encode()) % FOLDS for x in block.column("text").to_pylist()], np.int64)


def log_odds(clean: Column, toxic: Column, share: float) -> Column:
    """Log-odds of a form between toxic and clean text, 0 where they are small or chance may explain them.

    ``share`` is the toxic share of all sightings.
    """
    odds = F.log((toxic + PRIOR * share) / (clean + PRIOR * (1 - share)) * ((1 - share) / share))
    evidence = toxic * F.log(F.greatest(toxic, F.lit(1)) / ((toxic + clean) * share)) + clean * F.log(
        F.greatest(clean, F.lit(1)) / ((toxic + clean) * (1 - share))
    )
    return F.when((toxic + clean > 0) & (evidence >= EVIDENCE) & (F.abs(odds) >= LEAST_ODDS), odds).otherwise(0.0)


def learn_odds(counts: DataFrame) -> list[Odds]:
    """Log-odds learned from all folds but each one in turn, and last from all."""
    sums = np.array(counts.agg(*[F.sum(f"n{k}") for k in range(2 * FOLDS)]).first(), float)
    sums = np.nan_to_num(sums).reshape(FOLDS, 2)
    columns = []
    for left_out in (*range(FOLDS), None):
        folds = [k for k in range(FOLDS) if k != left_out]
        clean, toxic = sums[folds].sum(axis=0)
        own = [sum((F.col(f"n{2 * k + kind}") for k in folds), F.lit(0)) for kind in (0, 1)]
        columns.append(log_odds(*own, (toxic + 0.5) / (toxic + clean + 1)).alias(f"odds{len(columns)}"))
    # Only forms with evidence reach the driver: a small part of the words of a bounded number of texts.
    told = counts.select("letters", "form", *columns).where(" or ".join(f"odds{k} != 0" for k in range(FOLDS + 1))).toArrow()
    letters, forms = told["letters"].to_pylist(), told["form"].to_pylist()
    found = [tuple({} for _ in (0, *STEMS)) for _ in columns]
    place = {n: k for k, n in enumerate((0, *STEMS))}
    for k, odds in enumerate(found):
        for n, form, value in zip(letters, forms, told[f"odds{k}"].to_pylist(), strict=True):
            if value:
                odds[place[n]][form] = value
    return found


def best_passages(places: np.ndarray, forms: np.ndarray, scores: np.ndarray, least: float) -> list[Passage]:
    """The best passage of a text, and all others that score ``least`` or more, in order.

    ``places``, ``forms`` and ``scores`` describe the words with positive scores. Every word
    costs ``STEP_COST``, and a form scores once a passage. After the best passage those before
    and after it are searched in the same way.
    """
    at, form, gain = places.tolist(), forms.tolist(), scores.tolist()
    tops, froms = np.zeros(len(at)), np.full(len(at), -1)

    def scan(start: int, stop: int) -> None:
        """Put into ``tops`` and ``froms`` the best passage that ends at each word and begins at ``start`` or later."""
        # A start is dropped once a later one does as well: it can't do better again, since what a
        # word adds to a passage it adds to all shorter ones. ``leads`` tells by how much each start
        # that is left is ahead of the next.
        starts: list[int] = []
        leads: list[float] = []
        seen: dict[int, int] = {}
        top = 0.0

        def settle(k: int) -> None:
            nonlocal top
            while k >= 0 and leads[k] <= 0:
                lead = leads.pop(k)
                del starts[k]
                if k:
                    leads[k - 1] += lead
                else:
                    top -= lead
                k -= 1

        for i in range(start, stop):
            if froms[i] >= start:
                return  # an earlier scan found the same from here on
            if starts:
                step = STEP_COST * (at[i] - at[i - 1])
                top -= step
                leads[-1] = gain[i - 1] - step
                settle(len(leads) - 1)
            if not starts:
                top = -STEP_COST
            starts.append(i)
            leads.append(math.inf)
            k = bisect_right(starts, seen.get(form[i], -1)) - 1
            seen[form[i]] = i
            if k >= 0:  # starts up to there hold the form already
                leads[k] -= gain[i]
                settle(k)
            else:
                top += gain[i]
            tops[i], froms[i] = top, starts[0]

    scan(0, len(at))
    found, parts = [], [(0, len(at))]
    while parts:
        start, stop = parts.pop()
        if start == stop:
            continue
        last = start + int(np.argmax(tops[start:stop]))
        if found and tops[last] < least:
            continue
        first = int(froms[last])
        found.append(Passage(at[first], at[last], float(tops[last])))
        scan(last + 1, stop)
        parts += [(start, first), (last + 1, stop)]
    return sorted(found)


def passages_of(
    texts: pa.Array, odds: Odds, least: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, list[list[Passage]]]:
    """Number of words of each text, and its best passage with all that score ``least(n_words)`` or more."""
    first, number, forms = word_forms(texts)
    whole, *stems = odds
    stems = list(zip(STEMS, stems, strict=True))

    def score(word: str) -> float:
        if word in whole:
            return whole[word]
        return next((own[word[:n]] for n, own in stems if word[:n] in own), 0.0)  # the most specific form decides

    scores = np.fromiter(map(score, forms.to_pylist()), float, len(forms))[number] if len(forms) else np.zeros(0)
    places = np.flatnonzero(scores > STEP_COST)
    bounds = np.searchsorted(places, first)
    n_words = np.diff(first)
    found = []
    for k, low in enumerate(least(n_words).tolist()):
        own = places[bounds[k] : bounds[k + 1]]
        found.append(best_passages(own - first[k], number[own], scores[own], low) if len(own) else [])
    return n_words, found


def fit(labelled: DataFrame) -> Model:
    """Learn from all rows of ``(text, label)``; rows without a label of 0 or 1 are left out, and copies count once.

    Each fold of the documents is scored with the log-odds of the others to set the constants.
    Without documents of both classes every score is the share of toxic ones.
    """
    labelled = labelled.where(F.col("label").isin(0, 1)).select("text", F.col("label").cast("long").alias("label"))
    labelled = saved(without_copies(labelled), "labelled")
    *parts, odds = learn_odds(saved(count_forms(labelled), "forms"))
    others = labelled.sparkSession.sparkContext.broadcast(parts)

    def best_only(n_words: np.ndarray) -> np.ndarray:
        return np.full(len(n_words), np.inf)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            fold, label = _folds(block), block.column("label").to_numpy()
            for k in range(FOLDS):
                rows = np.flatnonzero(fold == k)
                n_words, found = passages_of(block.column("text").take(pa.array(rows)), others.value[k], best_only)
                top = np.array([max((p.score for p in x), default=0.0) for x in found])
                bins = np.round(top * 8), np.round(np.log(np.maximum(n_words, 1)) * 4)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (label[rows], *bins)], ["label", "top", "size"])

    # Binned scores and lengths: some thousand rows, for any number of documents.
    bins = labelled.mapInArrow(best, "label long, top double, size double").groupBy("label", "top", "size").count().toArrow()
    label, top, size, n = (bins[c].to_numpy().astype(float) for c in ("label", "top", "size", "count"))
    top, size = top / 8, np.exp(size / 4)
    if not n[label == 0].sum() or not n[label == 1].sum():
        share = n[label == 1].sum() / max(n.sum(), 1)
        return Model(odds, 1.0, 1.0, np.zeros(1), np.full(1, share))

    clean = label == 0

    def likely(rate: float) -> tuple[float, float, float]:
        weight = size[clean] * np.exp(-rate * top[clean])
        scale = n[clean].sum() / (n[clean] * weight).sum()
        value = np.log(scale * rate * size[clean]) - rate * top[clean] - scale * weight
        return float((n[clean] * value).sum()), rate, float(scale)

    _, rate, scale = max(map(likely, np.linspace(0.2, 3, 57)))
    model = Model(odds, rate, scale, np.zeros(1), np.zeros(1))
    return model._replace(**rising_shares(model.surprise(top, size), n * label, n))


def rising_shares(at: np.ndarray, toxic: np.ndarray, all_: np.ndarray) -> dict[str, np.ndarray]:
    """The share of toxic texts as a function that never falls: neighbours that would are pooled.

    A pool's share holds from its first place to its last; between pools it rises evenly.
    """
    pools: list[tuple[float, float, float, float]] = []  # toxic, all, first and last place
    order = np.argsort(at, kind="stable")
    for x, t, n in zip(at[order], toxic[order], all_[order], strict=True):
        first = x
        while pools and pools[-1][0] * n >= t * pools[-1][1]:
            more, others, first, _ = pools.pop()
            t, n = t + more, n + others
        pools.append((t, n, first, x))
    t, n, first, last = np.array(pools).T
    return {"steps": np.stack([first, last], axis=1).ravel(), "shares": np.repeat(t / n, 2)}


def score_toxicity(
    docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", chance: float = 0.01
) -> DataFrame:
    """``(key, score, passages)`` for each row: a score from 0 to 1, and the passages found.

    ``passages`` lists the first and last word and the score of each segment of which clean
    text of that length holds fewer than ``chance``. Null and empty texts score as texts
    without toxic words and have no passages. Repeated rows are scored each, and an empty
    table gives an empty result. Other columns are not read.
    """
    narrow = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = narrow.schema["key"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))

    def least(n_words: np.ndarray) -> np.ndarray:
        model = shared.value
        return (np.log(model.scale * np.maximum(n_words, 1)) - math.log(chance)) / model.rate

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for block in blocks(batches):
            n_words, found = passages_of(block.column("text"), model.odds, least)
            top = np.array([max((p.score for p in x), default=0.0) for x in found])
            low = least(n_words).tolist()
            kept = [[p._asdict() for p in x if p.score >= own] for x, own in zip(found, low, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), pa.array(model.probability(top, n_words)), pa.array(kept, passage)],
                ["key", "score", "passages"],
            )

    schema = f"key {kind}, score double, passages array<struct<first:int,last:int,score:double>>"
    return narrow.mapInArrow(score, schema).withColumnRenamed("key", key)
