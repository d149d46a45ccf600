"""Removal of passages that stand in an earlier document.

Every run of 50 words that an earlier document also has is removed. Documents
that share such a run also share a short word window chosen by its hash, which
sends them to a common task. A task reads its documents in order of doc_id and
keeps a suffix automaton of what it has read: streaming a document through it
gives, for each word, the longest match that ends there, and matches of 50 words
or more are repeats. What is new then joins the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.llm.groups import by_task, deal_tasks, share_pivots, task_rows
from marketweave.llm.text import Words, as_bytes, chunks, range_hashes
from marketweave.session import ship_package

#: Words of the shortest passage to remove.
PASSAGE = 50
#: Words of the windows that bring documents together.
ANCHOR = 16
#: Words that a task reads at most, but for groups of two documents; bounds its automaton.
TASK_WORDS = 250_000


class SuffixAutomaton:
    """All substrings of the word sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, steps: dict[bytes, int]) -> int:
        self.next.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _divide(self, state: int, word: bytes, target: int) -> int:
        """Give the shorter strings of ``target``, those that end the step from ``state``, a state of their own."""
        part = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def add(self, words: list[bytes]) -> None:
        steps, link, length = self.next, self.link, self.length
        last = 0
        for word in words:
            target = steps[last].get(word)
            if target is not None:
                last = target if length[target] == length[last] + 1 else self._divide(last, word, target)
                continue
            new = self._state(length[last] + 1, 0, {})
            state = last
            while state >= 0 and word not in steps[state]:
                steps[state][word] = new
                state = link[state]
            if state >= 0:
                target = steps[state][word]
                link[new] = target if length[target] == length[state] + 1 else self._divide(state, word, target)
            last = new

    def match_ends(self, words: list[bytes], least: int) -> list[int]:
        """The words at which a match of at least ``least`` words ends."""
        steps, link, length = self.next, self.link, self.length
        state = matched = 0
        ends = []
        for i, word in enumerate(words):
            target = steps[state].get(word)
            while target is None and state:
                state = link[state]
                matched = length[state]
                target = steps[state].get(word)
            if target is None:
                continue
            state = target
            matched += 1
            if matched >= least:
                ends.append(i)
        return ends


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each window of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def anchors(words: Words, passage: int = PASSAGE, size: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows of ``size`` words with the least hash in any passage: text, hash, first and last word they start at.

    Equal passages have equal windows, so texts that share a passage share an anchor.
    """
    starts = words.windows(passage)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(len(words.starts) - size + 1)
    hashes = range_hashes(words.hashes(), at, at + size)
    width = passage - size + 1
    least = np.zeros(len(hashes) + width - 1, np.uint64)
    lowest = _slide(hashes, width, np.minimum)
    least[width - 1:][starts] = lowest[starts]
    chosen = np.flatnonzero(_slide(least, width, np.maximum) == hashes)
    text = words.text_of_words()[chosen]
    order = np.lexsort((chosen, hashes[chosen], text))
    chosen, text = chosen[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[chosen[1:]] != hashes[chosen[:-1]]) | (text[1:] != text[:-1])]))
    return text[new], hashes[chosen[new]], chosen[new], chosen[np.append(new[1:], len(chosen)) - 1]


def _signed(keyed: DataFrame, passage: int, size: int) -> DataFrame:
    """The anchors of each text as key, signature, low, high."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), as_bytes(batch.column(1))
            for part in chunks(texts):
                words = Words(texts[part])
                text, hashes, low, high = anchors(words, passage, size)
                first = words.first[text]
                yield pa.RecordBatch.from_pydict({"key": keys[part][text], "signature": hashes.view(np.int64),
                                                  "low": (low - first).astype(np.int32), "high": (high - first).astype(np.int32)})

    return keyed.select("key", "text").mapInArrow(run, "key long, signature long, low int, high int")


def _pieces(members: DataFrame, passage: int) -> DataFrame:
    """For each member, the part of its text that may hold passages shared with its pivot's group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            low, high = batch.column("low").to_pylist(), batch.column("high").to_pylist()
            for part in chunks(texts):
                words = Words(texts[part])
                raw, begun, out = words.buffer.tobytes(), [], []
                for i, (a, b) in enumerate(zip(low[part], high[part])):
                    first, end = words.first[i], words.first[i + 1]
                    a, b = max(first, first + a - passage), min(end, first + b + passage)
                    begun.append(int(a - first))
                    out.append(raw[words.starts[a]:words.ends[b - 1]])
                here = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_pydict({c: here.column(c) for c in ("pivot", "task", "key", "first_id")}
                                                 | {"begin": pa.array(begun, pa.int32()), "piece": pa.array(out, pa.binary())})

    return members.mapInArrow(run, "pivot long, task int, key long, first_id long, begin int, piece binary")


def _repeats(pieces: DataFrame, passage: int) -> DataFrame:
    """The spans of words (key, begin, end) that an earlier document of the same task also has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, int]] = []
        seen, held, held_id = SuffixAutomaton(), [], None

        def release() -> pa.RecordBatch:
            keys, begins, ends = zip(*found) if found else ((), (), ())
            found.clear()
            return pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.int64()), "begin": pa.array(begins, pa.int32()), "end": pa.array(ends, pa.int32())})

        for new_task, (key, doc_id, begin, piece) in task_rows(batches, ["key", "first_id", "begin", "piece"]):
            if new_task:
                seen, held, held_id = SuffixAutomaton(), [], None
            if doc_id != held_id:
                for words in held:
                    seen.add(words)
                held, held_id = [], doc_id
            words = piece.split()
            spans: list[list[int]] = []
            fresh = 0
            for start in [end - passage + 1 for end in seen.match_ends(words, passage)]:
                if start > fresh:
                    held.append(words[fresh:start - 1 + passage])
                fresh = start + 1
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = start + passage
                else:
                    spans.append([start, start + passage])
            if len(words) - fresh >= passage:
                held.append(words[fresh:])
            found.extend((key, begin + a, begin + b) for a, b in spans)
            if len(found) > 50_000:
                yield release()
        yield release()

    return by_task(pieces, "first_id", "key").mapInArrow(run, "key long, begin int, end int")


def remove_repeated_passages(docs: DataFrame, passage: int = PASSAGE, anchor: int = ANCHOR, task_words: int = TASK_WORDS) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with n_words, n_removed and ``kept``, the words that stay.

    A word goes if it stands in ``passage`` consecutive words that a document of
    smaller doc_id also has, in its full text. Words are what blanks, tabs and
    line breaks part; ``kept`` joins them by one blank. Rows without doc_id keep
    all words and count for no other; a null text has no words; rows of equal
    doc_id don't affect each other.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), "text").where("id is not null and text is not null")
    firsts = keyed.groupBy("key").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    members = (share_pivots(_signed(keyed, passage, anchor)).groupBy("key", "pivot").agg(F.min("low").alias("low"), F.max("high").alias("high"))
               .withColumn("size", F.col("high") - F.col("low") + 2 * passage))
    dealt = deal_tasks(members, task_words).join(firsts.drop("last_id"), "key")
    texts = keyed.withColumnRenamed("key", "_key")
    placed = texts.join(dealt, (F.col("_key") == F.col("key")) & (F.col("id") == F.col("first_id"))).drop("_key", "id", "size")
    spans = (_repeats(_pieces(placed, passage), passage).groupBy("key")
             .agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans")))
    known = (firsts.where("first_id < last_id").drop("last_id").join(spans, "key", "full").withColumnRenamed("key", "_key"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), "text")
    copied = F.coalesce(F.col("id") > F.col("first_id"), F.lit(False)).alias("copied")
    spans = F.when(F.col("id").isNotNull(), F.col("spans"))
    marked = rows.join(known, F.col("key") == F.col("_key"), "left").select(
        "row", "text", copied, spans["begin"].alias("begins"), spans["end"].alias("ends"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("copied", "begins", "ends")]
            counts, gone, kept = [], [], []
            for text, copy, begins, ends in zip(as_bytes(batch.column("text")), *columns):
                words = text.split()
                counts.append(len(words))
                if copy and len(words) >= passage:
                    words = []
                elif begins:
                    at, left = 0, []
                    for begin, end in zip(begins, ends):
                        left += words[at:begin]
                        at = max(at, end)
                    words = left + words[at:]
                gone.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "n_words": pa.array(counts, pa.int64()),
                                              "n_removed": pa.array(gone, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return marked.mapInArrow(run, f"row {marked.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept string")


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document, its number of words, how many go, and a digest of those that stay."""
    return remove_repeated_passages(docs.select("doc_id", "text")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
