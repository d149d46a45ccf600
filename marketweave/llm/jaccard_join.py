"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Two documents are linked if the sets of their five-word shingles have a Jaccard
similarity of 0.8 or more. All shingles have one global order, rare ones first and
otherwise by hash. Similar sets then share one of their first shingles, which sends
them to a common task. A task keeps the ordered sets in a prefix tree: a look-up walks the
tree once for all sets that begin alike, and leaves a branch as soon as what
remains of it can't reach the overlap needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.functions.components import connected_components
from marketweave.llm.groups import by_task, deal_tasks, share_pivots, task_rows
from marketweave.llm.prefix_tree import PrefixTree
from marketweave.llm.text import Words, as_bytes, chunks, mix, range_hashes
from marketweave.session import materialize, ship_package

#: Words of a shingle.
SHINGLE = 5
#: Least similarity of linked documents, in percent.
PERCENT = 80
#: Shingles in more than this share of the documents come last in the global order.
FREQUENT_SHARE = 0.0005
#: Shingles that a task reads at most, but for groups of two documents; bounds its tree.
TASK_SHINGLES = 4_000_000
#: Most members of tasks that are sent everywhere to fetch their texts; with more, the texts are shuffled.
HELD_MEMBERS = 500_000

#: Similar sets miss each other with a chance of one in two to this power, as different texts do by equal 64-bit hashes.
SAFE_BITS = 64

_LAST = np.uint64(1 << 63)


def shingle_sets(texts: list[bytes], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, text by text in ascending order, and where each text's begin and end.

    A text with fewer words than ``size`` has its whole word sequence as its one
    shingle, a text without words none. A-Z count as a-z.
    """
    words = Words(texts)
    full = words.windows(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    starts = np.concatenate([full, words.first[short]])
    ends = np.concatenate([full + size, words.first[short + 1]])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    text = words.text_of_words()[starts]
    hashes = range_hashes(words.hashes(lower=True), starts, ends) >> np.uint64(1)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def ordered(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """A set in the global order: frequent shingles get a leading bit and so come last."""
    at = np.searchsorted(frequent, shingles)
    common = frequent[np.minimum(at, len(frequent) - 1)] == shingles if len(frequent) else np.zeros(len(shingles), bool)
    return np.concatenate([shingles[~common], shingles[common] | _LAST])


def signature_count(size: int, rare: int, percent: int = PERCENT) -> int:
    """How many of a set's first shingles bring it together with all similar sets.

    Two similar sets must share one of the first ``size`` - overlap + 1, whatever
    the order. Rare shingles are ordered by hash, so fewer do: at most a share of
    ``differing`` of the rare shingles of both sets is in only one of them, and each
    further shingle multiplies the chance that none was shared by that.
    """
    surely = size - -(-percent * size // 100) + 1
    differing = (100 - percent) * size / (percent * rare) if rare else 1
    if differing >= 1:
        return surely
    return min(surely, math.ceil(SAFE_BITS / -math.log2(differing)) if differing else 1)


def frequent_shingles(docs: DataFrame, share: float = FREQUENT_SHARE) -> np.ndarray:
    """Shingles in about ``share`` of the documents or more, in ascending order.

    Tasks count whole batches and pass on what is frequent in one; the list sets
    the order of comparison only, no result depends on it. It has at most
    1 / ``share`` times as many shingles as an average document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column(0))
            found = np.concatenate([np.zeros(0, np.uint64), *(shingle_sets(texts[part])[0] for part in chunks(texts))])
            found.sort()
            starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[:len(found)])
            counts = np.diff(np.append(starts, len(found)))
            often = counts >= max(4, share * len(texts))
            yield pa.RecordBatch.from_pydict({"shingle": found[starts[often]].view(np.int64), "n": counts[often],
                                              "total": np.zeros(int(often.sum()), np.int64)})
            yield pa.RecordBatch.from_pydict({"shingle": pa.array([-1], pa.int64()), "n": pa.array([len(texts)], pa.int64()), "total": pa.array([0], pa.int64())})

    counted = docs.select("text").mapInArrow(run, "shingle long, n long, total long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counted = materialize(counted, "shingle-counts")
    total = counted.where("shingle = -1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rows = counted.where((F.col("shingle") >= 0) & (F.col("n") >= max(4, share * total))).select("shingle").toArrow()
    return np.sort(rows.column(0).to_numpy().astype(np.uint64))


def _measured(docs: DataFrame, frequent, size: int, percent: int) -> DataFrame:
    """Per row: id, text_hash, key of its set, number of shingles, the first of them in order and how many of these are signatures.

    The last two are given once for each set that a task meets, so that copies cost
    nothing further on. Rows without id or without words have no key.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            texts = as_bytes(batch.column(2))
            for part in chunks(texts):
                here = batch.slice(part.start, part.stop - part.start)
                shingles, bounds = shingle_sets(texts[part], size)
                counts = np.diff(bounds)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
                keys = mix(sums[bounds[1:]] - sums[bounds[:-1]] + counts.astype(np.uint64)).view(np.int64)
                none = (counts == 0) | here.column(0).is_null().to_numpy(zero_copy_only=False)
                first, signatures = [], []
                for key, skip, a, b in zip(keys.tolist(), none.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    if skip or key in met:
                        first.append(None)
                        signatures.append(None)
                        continue
                    met.add(key)
                    own = ordered(shingles[a:b], frequent.value)
                    first.append(own[:b - a + 1 - -(-percent * (b - a) // 100)].view(np.int64))
                    signatures.append(signature_count(b - a, int(np.searchsorted(own, _LAST)), percent))
                if len(met) > 500_000:
                    met.clear()
                yield pa.RecordBatch.from_pydict({
                    "id": here.column(0), "text_hash": here.column(1), "key": pa.array(keys, pa.int64(), mask=none),
                    "n_shingles": pa.array(counts, pa.int64()), "first": pa.array(first, pa.list_(pa.int64())),
                    "n_signatures": pa.array(signatures, pa.int32())})

    return (docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(run, "id long, text_hash long, key long, n_shingles long, first array<long>, n_signatures int"))


def _by_tree(dealt: DataFrame, percent: int, columns: list[str], kept: int, read: Callable, found: Callable, schema: str) -> DataFrame:
    """``found`` for each task of ``dealt``, from the task's prefix tree and its rows.

    ``read`` gives a row's ordered shingles and the size of its whole set; of the row
    itself the first ``kept`` columns, key first, go on to ``found``. A task holds one tree at a time, whose size ``deal_tasks`` bounds.
    """
    names = [field.split(" ")[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> list[tuple]:
            return found(PrefixTree([s for s, _ in sets], [n for _, n in sets], percent), rows) if len(sets) > 1 else []

        out, rows, sets = [], [], []
        for new_task, row in task_rows(batches, columns):
            if new_task:
                out += results()
                rows, sets = [], []
                if len(out) > 50_000:
                    yield pa.RecordBatch.from_pydict({name: pa.array(column, pa.int64()) for name, column in zip(names, zip(*out))})
                    out = []
            elif row[0] == rows[-1][0]:
                continue
            sets.append(read(row))
            rows.append(row[:kept])
        out += results()
        columns_out = zip(*out) if out else [()] * len(names)
        yield pa.RecordBatch.from_pydict({name: pa.array(column, pa.int64()) for name, column in zip(names, columns_out)})

    return by_task(dealt, "key").mapInArrow(run, schema)


def _promising(members: DataFrame, percent: int) -> DataFrame:
    """The members (key, pivot, size) that may be similar to another member of one of their tasks."""
    def first_shingles(row: tuple) -> tuple[np.ndarray, int]:
        return np.array(row[3], np.int32).view(np.uint32), row[2]

    def similar(tree: PrefixTree, rows: list[tuple]) -> list[tuple]:
        return [rows[i] for i in tree.similar().tolist()]

    return _by_tree(members, percent, ["key", "pivot", "n_shingles", "first"], 3, first_shingles, similar,
                    "key long, pivot long, size long").distinct()


def _links(texts: DataFrame, frequent, size: int, percent: int, every: bool) -> DataFrame:
    """Links (a, b) between similar sets: ``every`` one, or as many as connect all that are similar."""
    def all_shingles(row: tuple) -> tuple[np.ndarray, int]:
        shingles = ordered(shingle_sets([(row[1] or "").encode()], size)[0], frequent.value)
        return shingles, len(shingles)

    def linked(tree: PrefixTree, rows: list[tuple]) -> list[tuple]:
        return [(rows[a][0], rows[b][0]) for a, b in (tree.every_link() if every else tree.links())]

    return _by_tree(texts, percent, ["key", "text"], 1, all_shingles, linked, "a long, b long")


def _near_in_size(signed: DataFrame) -> DataFrame:
    """Pivots of sets that share a signature and differ by one size step at most, as similar sets do."""
    steps = F.explode(F.array("step", F.col("step") + 1))
    return share_pivots(signed.repartition("signature").withColumn("step", steps), "step")


def _compared(docs: DataFrame, percent: int, size: int, task_shingles: int, every: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What ``_measured`` gives for ``docs``, the distinct sets with their first document, and the links between sets."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))
    measured = materialize(_measured(docs, frequent, size, percent), "shingles")
    sets = (measured.where("key is not null").groupBy("key").agg(F.min(F.struct("id", "text_hash")).alias("first"))
            .select("key", F.col("first.id").alias("first_id"), F.col("first.text_hash").alias("first_hash")))
    given = measured.where("first is not null")
    step = F.floor(F.log(F.col("n_shingles")) / math.log(100.001 / percent)).cast("int")
    signed = given.select("key", step.alias("step"), F.explode_outer(F.slice("first", F.lit(1), F.col("n_signatures"))).alias("signature"))
    met = materialize(_near_in_size(signed).distinct(), "pivots")
    sizes = given.select("key", F.size("first").alias("size"))
    leading = F.transform("first", lambda x: F.shiftright(x, 32).cast("int"))
    meetings = deal_tasks(met.join(sizes, "key"), task_shingles).drop("size")
    promising = _promising(meetings.join(given.select("key", "n_shingles", leading.alias("first")), "key"), percent)
    dealt = materialize(deal_tasks(materialize(promising.join(sets, "key"), "members"), task_shingles), "tasks")
    if dealt.count() <= HELD_MEMBERS:
        dealt = F.broadcast(dealt)
    texts = (docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
             .join(dealt, (F.col("id") == F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))))
    return measured, sets, _links(texts.select("pivot", "task", "key", "text"), frequent, size, percent, every)


def similar_groups(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_shingles and component_id.

    ``component_id`` is the least doc_id that the document is linked with,
    directly or through others. Documents without words are linked with nothing.
    Rows without doc_id are neither linked nor given a component. Rows of equal
    doc_id count as one document if their texts are equal too.
    """
    measured, sets, links = _compared(docs, percent, size, task_shingles, every=False)
    groups = connected_components(links).withColumnRenamed("node", "key")
    labelled = sets.join(groups, "key", "left").select("key", "first_id", F.coalesce("component", "key").alias("component"))
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = labelled.join(least, "component").select(F.col("key").alias("_key"), "component_id")
    return measured.join(found, F.col("key") == F.col("_key"), "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def similar_pairs(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Every link between different shingle sets, as (doc_id, other_id) with doc_id < other_id.

    Documents with equal sets are represented by the one of least doc_id. Very large
    groups of near-copies have very many links; ``similar_groups`` does without them.
    """
    _, sets, links = _compared(docs, percent, size, task_shingles, every=True)
    ends = (links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(sets.select(F.col("key").alias("a"), F.col("first_id").alias("x")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("first_id").alias("y")), "b"))
    return ends.select(F.least("x", "y").alias("doc_id"), F.greatest("x", "y").alias("other_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of the least doc_id of each group of similar ones.

    Rows without doc_id all stay, and so do rows of equal doc_id.
    """
    others = similar_groups(docs).where("component_id < doc_id").select(F.col("doc_id").alias("other_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    return rows.join(others, F.col("id") == F.col("other_id"), "left_anti").select("row.*")
