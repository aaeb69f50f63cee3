"""Passages that documents share with others or repeat, found with compressed FM-indexes.

A window is a fixed number of consecutive words. Each window has an anchor, the least hash
of the short word runs in it, so equal windows have equal anchors. Windows in a row with one
anchor form a passage. Anchors met once can't belong to a repeated window and drop out; the
other passages go to shards by anchor. A shard's passages are indexed by their
Burrows-Wheeler transform in a wavelet matrix, and every passage is streamed backwards
through the index. Its matching statistics, cut off at the window's length, tell which of
its windows occur more than once.

An anchor with very many passages would fill one task. Its windows are counted by a 128-bit
hash instead, which Spark sums before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusgraph.llm.batches import blocks, word_hashes, words_of
from corpusgraph.session import run_folder

#: Words whose hash may be an anchor.
GRAM = 8
#: Windows of a passage at most; longer runs with one anchor are cut.
RUN = 64
#: Passages from which an anchor's windows are counted by hash.
MANY = 2_000
#: Words that one index holds, about.
INDEX_WORDS = 1_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def _rolled(hashes: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A hash of each run of ``length`` words; runs past the end are cut off."""
    n = max(len(hashes) - length + 1, 0)
    value = np.full(n, seed, np.uint64)
    for k in range(length):
        value = (value ^ hashes[k : k + n]) * ODD
        value ^= value >> np.uint64(29)
    return value


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def anchored_runs(first: np.ndarray, hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Each run of windows with one anchor: text, first window, windows, anchor, and if it holds that twice."""
    grams, width = _rolled(hashes, GRAM, 1), window - GRAM + 1
    # The high bits order the word runs, the low ones tell the first and the last place of the least.
    place, low = np.arange(len(grams), dtype=np.uint64), np.uint64((1 << 28) - 1)
    leftmost = (_least(grams & ~low | place, width) & low).astype(np.int64)
    rightmost = (low - (_least(grams & ~low | (low - place), width) & low)).astype(np.int64)
    anchors, twice = grams[leftmost], leftmost != rightmost
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(anchors)]
    place = np.arange(len(anchors)) - first[text]
    inside = np.flatnonzero(place + window <= np.diff(first)[text])
    text, place, anchors, twice = text[inside], place[inside], anchors[inside], twice[inside]
    if not len(text):
        return text, place, text, anchors, twice
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (anchors[1:] != anchors[:-1])
    starts = np.flatnonzero(new)
    since = np.arange(len(text)) - np.repeat(starts, np.diff(np.append(starts, len(text))))
    twice |= since >= width
    starts = np.flatnonzero(since % RUN == 0)
    sizes = np.diff(np.append(starts, len(text)))
    return text[starts], place[starts], sizes, anchors[starts], np.logical_or.reduceat(twice, starts)


class WaveletMatrix:
    """Counts of any code before any place of a sequence, from one packed bitmap a code bit."""

    def __init__(self, codes: np.ndarray, n_codes: int):
        self.levels = []
        self.n_bits = max(int(n_codes - 1).bit_length(), 1)
        for bit in range(self.n_bits - 1, -1, -1):
            ones = (codes >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words))[:-1]]).astype(np.int64)
            self.levels.append((words, before, int(len(codes) - ones.sum())))
            codes = np.concatenate([codes[~ones], codes[ones]])
        self.base = self._down(np.arange(n_codes), np.zeros(n_codes, np.int64))

    def _down(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, (words, before, zeros) in enumerate(self.levels):
            block = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(words[block] & below)
            places = np.where(codes >> (self.n_bits - 1 - level) & 1, zeros + ones, places - ones)
        return places

    def count(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each code occurs before its place."""
        return self._down(codes, places) - self.base[codes]


class PassageIndex:
    """An FM-index over passages, with suffixes sorted by their first ``window`` words."""

    def __init__(self, codes: np.ndarray, n_codes: int, window: int):
        """``codes`` are the passages' words from 1, each passage followed by a 0."""
        rank, done = codes.astype(np.int64), 1
        while True:
            step = min(done, window - done)
            after = np.concatenate([rank[step:], np.zeros(min(step, len(rank)), np.int64)])
            key = rank * (int(rank.max()) + 1) + after
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[True], np.diff(key[order]) != 0])
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(new) - 1
            done += step
            if done >= window:
                break
        self.window = window
        self.matrix = WaveletMatrix(codes[order - 1], n_codes)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=n_codes))[:-1]])
        heads = np.flatnonzero(new)
        self.group = np.cumsum(new) - 1
        self.heads, self.sizes = heads, np.diff(np.append(heads, len(order)))

    def occurrences(self, codes: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How often the window from each word of the indexed passages occurs, 0 where none fits.

        All passages are read backwards in step. The place in the index is that of the match
        so far; once a window long, the match drops its last word at each step.
        """
        found = np.zeros(len(codes), np.int64)
        order = np.argsort(-sizes, kind="stable")
        ends, lengths = (first + sizes)[order], sizes[order]
        place = np.zeros(len(order), np.int64)
        for step in range(1, int(lengths[0]) + 1 if len(lengths) else 1):
            going = int(np.searchsorted(-lengths, -step, side="right"))
            at = ends[:going] - step
            own = codes[at]
            place = self.smaller[own] + self.matrix.count(own, place[:going])
            if step >= self.window:
                group = self.group[place]
                place = self.heads[group]
                found[at] = self.sizes[group]
        return found


def repeated_parts(passages: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage, first word and end of each stretch of words in repeated windows."""
    first, words = words_of(passages)
    coded = words.dictionary_encode()
    sizes = np.diff(first)
    starts = first[:-1] + np.arange(len(sizes))
    codes = np.zeros(len(words) + len(sizes), np.int64)
    own = np.ones(len(codes), bool)
    own[starts + sizes] = False
    codes[own] = coded.indices.to_numpy() + 1
    index = PassageIndex(codes, len(coded.dictionary) + 1, window)
    hit = np.flatnonzero(index.occurrences(codes, starts, sizes) > 1)
    new = np.ones(len(hit), bool)
    new[1:] = np.diff(hit) > 1
    lows = hit[new]
    highs = hit[np.append(new[1:], True)] if len(hit) else hit
    passage = np.searchsorted(starts, lows, side="right") - 1
    return passage, lows - starts[passage], highs - starts[passage] + window


def _saved(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` written once and read back.

    A join with an aggregate that was read back can split a key that very many rows share;
    joined in the stage that computed it, the key would stay in one task.
    """
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """``(digest, spans)`` of texts with repeated windows, from rows of ``(digest, text)``.

    Copies of a text are one here. ``spans`` may overlap.
    """

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            first, words = words_of(block.column("text"))
            text, start, n, anchors, twice = anchored_runs(first, word_hashes(words), window)
            yield pa.RecordBatch.from_arrays(
                [block.column("digest").take(pa.array(text)), pa.array(anchors.view(np.int64)),
                 pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(twice)],
                ["digest", "anchor", "start", "n", "twice"],
            )

    # Both tables are read twice; written once, they spare a second pass over the texts.
    saved = run_folder(docs.sparkSession, "passages")
    runs = _saved(docs.mapInArrow(anchor, "digest binary, anchor long, start int, n int, twice boolean"), f"{saved}/runs")
    place = F.xxhash64("digest", "start")
    known = runs.groupBy("anchor").agg(
        F.min(place).alias("low"), F.max(place).alias("high"), F.count(F.lit(1)).alias("seen"), F.max("twice").alias("twice")
    )
    # Periodic text repeats itself even where its anchor has one run.
    known = known.where((F.col("low") != F.col("high")) | F.col("twice")).select("anchor", (F.col("seen") >= MANY).alias("many"))
    again = runs.drop("twice").join(_saved(known, f"{saved}/anchors"), "anchor").groupBy("digest").agg(
        F.collect_set(F.struct("start", "n", "anchor", "many")).alias("runs")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            first, words = words_of(block.column("text"))
            rows: list[tuple] = []
            for k, own in enumerate(block.column("runs").to_pylist()):
                text = words.slice(first[k], first[k + 1] - first[k])
                digest = block.column("digest")[k].as_py()
                listed = text.to_pylist()
                hashes = word_hashes(text) if any(run["many"] for run in own) else None
                for run in own:
                    start, stop = run["start"], run["start"] + run["n"] + window - 1
                    if not run["many"]:
                        rows.append((digest, start, run["anchor"], None, " ".join(listed[start:stop])))
                        continue
                    keys = [_rolled(hashes[start:stop], window, seed).view(np.int64).tolist() for seed in (2, 3)]
                    rows += [(digest, start + i, a, b, None) for i, (a, b) in enumerate(zip(*keys, strict=True))]
            names = ["digest", "start", "shard", "check", "passage"]
            kinds = [pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def look_up(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            passage, low, high = repeated_parts(table["passage"].chunk(0), window)
            starts = table["start"].to_numpy()[passage]
            return pa.RecordBatch.from_arrays(
                [table["digest"].chunk(0).take(pa.array(passage)), pa.array((starts + low).astype(np.int32)),
                 pa.array((starts + high).astype(np.int32))], ["digest", "low", "high"],
            )

        held: list[pa.RecordBatch] = []
        size, last = 0, None
        for batch in batches:
            shard = batch.column("shard").to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(shard)) + 1, [len(shard)]])
            start = 0
            for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                if size >= INDEX_WORDS and shard[low] != last:  # an anchor's passages stay together
                    if low > start:
                        held.append(batch.slice(start, low - start))
                    yield look_up(held)
                    held, size, start = [], 0, low
                size += (high - low) * (window + RUN // 4)
                last = shard[low]
            held.append(batch.slice(start))
        if held:
            yield look_up(held)

    # Copies meet before the shuffle, so that each text is cut once.
    cut_out = _saved(
        docs.dropDuplicates(["digest"]).join(again, "digest").mapInArrow(
            cut, "digest binary, start int, shard long, check long, passage string"
        ), f"{saved}/passages",
    )
    passages = cut_out.where("passage is not null").select("digest", "start", "shard", "passage")
    sorted_ = passages.repartition("shard").sortWithinPartitions("shard")
    spans = sorted_.mapInArrow(search, "digest binary, low int, high int")
    windows = cut_out.where("passage is null").select("digest", "start", "shard", "check")
    common = windows.groupBy("shard", "check").count().where("count > 1").select("shard", "check")
    counted = windows.join(_saved(common, f"{saved}/common"), ["shard", "check"]).select("digest", F.col("start").alias("low"), (F.col("start") + window).alias("high"))
    return spans.union(counted).groupBy("digest").agg(F.collect_list(F.struct("low", "high")).alias("spans"))


def drop_repeats(docs: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, n_removed, kept)`` for each row: its text without repeated passages.

    Words are cut at ASCII white space. A word goes if it lies in a window of ``window``
    words (at least 8) that also starts elsewhere, in this document or another; all copies
    go. ``kept`` joins the other words with single spaces. Null texts have no words, texts
    shorter than a window stay whole, a repeated row is a copy like any other, and an empty
    table gives an empty result. Other columns are not read.
    """
    narrow = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    narrow = narrow.withColumn("digest", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    kind = narrow.schema["key"].dataType.simpleString()
    spans = repeated_spans(narrow.select("digest", "text"), window)
    copied = narrow.groupBy("digest").count().where("count > 1").select("digest", F.lit(True).alias("copied"))
    known = spans.join(copied, "digest", "full")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            first, words = words_of(block.column("text"))
            sizes = np.diff(first)
            gone = np.zeros(len(words) + 1, np.int64)
            whole = block.column("copied").fill_null(False).to_numpy(zero_copy_only=False) & (sizes >= window)
            np.add.at(gone, first[:-1][whole], 1)
            np.add.at(gone, first[1:][whole], -1)
            own = block.column("spans")
            rows = np.repeat(np.arange(len(own)), own.value_lengths().fill_null(0).to_numpy())
            pairs = own.flatten()
            np.add.at(gone, first[rows] + pairs.field("low").to_numpy(), 1)
            np.add.at(gone, first[rows] + pairs.field("high").to_numpy(), -1)
            stays = np.cumsum(gone[:-1]) == 0
            left = np.concatenate([[0], np.cumsum(stays)])[first]
            listed = words.filter(pa.array(stays)).to_pylist()
            kept = [" ".join(listed[a:b]) for a, b in zip(left[:-1].tolist(), left[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), pa.array(sizes), pa.array(sizes - np.diff(left)), pa.array(kept, pa.string())],
                ["key", "n_words", "n_removed", "kept"],
            )

    joined = narrow.join(known, "digest", "left").select("key", "text", "spans", "copied")
    return joined.mapInArrow(keep, f"key {kind}, n_words long, n_removed long, kept string").withColumnRenamed("key", key)

