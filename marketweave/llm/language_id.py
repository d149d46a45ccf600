"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of one to three characters,
most frequent first. A document takes the language whose profile is nearest to
its own by out-of-place distance: the sum, over the document's n-grams, of how
far each stands from its place in the language's profile.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketweave.llm.text import chunks, with_columns
from marketweave.session import ship_package

#: Entries of a profile, and the largest distance of one n-gram.
PROFILE_SIZE = 300
#: Distinct n-gram counts that a learning task holds before it hands them on.
HELD_COUNTS = 1_000_000
#: Standard deviations by which a text may be less familiar than its language's documents are on average.
SPREADS = 10
UNDETERMINED = "und"

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1))
    return _letters[0]


def grams(text: str) -> np.ndarray:
    """All n-grams of one to three characters of the lower-cased words, as numbers.

    Whatever is not a letter ends a word; a single blank stands before and after
    each word and belongs to its longer n-grams.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points = np.where(_letter_table()[points], points, 0)
    points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
    pairs = points[:-1] << 21 | points[1:]
    triples = (pairs[:-1] << 21 | points[2:])[points[1:-1] != 0]
    return np.concatenate([points[points != 0], pairs | 1 << 62, triples])


def ranked(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams and how often each occurs, most frequent first, ties by code."""
    found, counts = np.unique(grams(text), return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return found[order], counts[order]


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """Profiles (lang, gram, place) of every language in ``docs``, from all its rows.

    Rows without text or language count for nothing. Places start at 0; n-grams
    of equal count are placed by code.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def release() -> Iterator[pa.RecordBatch]:
            for language, (found, counts) in held.items():
                yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(found), pa.string()), "gram": found, "n": counts})
            held.clear()

        for batch in batches:
            texts, languages = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in chunks(texts):
                by_language: dict[str, list[str]] = {}
                for one, language in zip(texts[part], languages[part]):
                    by_language.setdefault(language, []).append(one)
                for language, group in by_language.items():
                    found, counts = np.unique(grams("\n".join(group)), return_counts=True)
                    if language in held:
                        found, at = np.unique(np.concatenate([held[language][0], found]), return_inverse=True)
                        counts = np.bincount(at, np.concatenate([held[language][1], counts])).astype(np.int64)
                    held[language] = found, counts
            if sum(len(found) for found, _ in held.values()) > HELD_COUNTS:
                yield from release()
        yield from release()

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.select("lang", "gram", place.alias("place")).where(F.col("place") < size)


class Profiles:
    """The places of every known n-gram in each language's profile."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int) -> None:
        self.size = size
        self.languages = sorted({lang for lang, _, _ in rows})
        self.known = np.unique(np.array([gram for _, gram, _ in rows], np.int64))
        self.places = np.full((len(self.languages), len(self.known) + 1), -1, np.int32)
        for lang, gram, place in rows:
            self.places[self.languages.index(lang), np.searchsorted(self.known, gram)] = place

    def nearest(self, text: str | None) -> tuple[str, float, float]:
        """The nearest language, 1 less its distance as a share of the largest one, and the share of the text's n-grams in its profile."""
        every, counts = ranked(text or "")
        own = every[:self.size]
        own_letters = len(own) and own.min() > 0
        if not own_letters or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        at = np.minimum(np.searchsorted(self.known, every), len(self.known) - 1)
        at = np.where(self.known[at] == every, at, len(self.known))
        places = self.places[:, at[:self.size]]
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(own)))).sum(axis=1)
        best = int(apart.argmin())
        familiar = counts[self.places[best, at] >= 0].sum() / counts.sum()
        return self.languages[best], 1 - float(apart[best]) / (self.size * len(own)), float(familiar)


def predict_language(docs: DataFrame, profiles: DataFrame, text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1, higher: nearer to the profile) and ``lang_familiar`` to every row.

    ``lang_familiar`` is the share of the text's n-grams that are in the profile.
    A text that is null or has no letter gives ``und`` and 0; so does every text
    when no profile was learned. Of equally near languages the first by name is
    taken. The profiles, ``size`` rows for each language, go to every executor.
    """
    ship_package(docs.sparkSession)
    rows = [(r.lang, r.gram, r.place) for r in profiles.collect()]
    model = docs.sparkSession.sparkContext.broadcast(Profiles(rows, size))
    docs = docs.drop("lang_pred", "lang_score", "lang_familiar")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.nearest(one) for one in batch.column(text).to_pylist()]
            yield with_columns(batch, {"lang_pred": pa.array([x for x, _, _ in found], pa.string()),
                                       "lang_score": pa.array([x for _, x, _ in found], pa.float64()),
                                       "lang_familiar": pa.array([x for _, _, x in found], pa.float64())})

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()), T.StructField("lang_familiar", T.DoubleType())]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))


def held_out(doc_id: str, folds: int, fold: int):
    """Whether a document belongs to the fold kept out of learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Every document's predicted language, learned from three of four folds of ``docs`` itself."""
    profiles = learn_profiles(docs.where(~held_out("doc_id", 4, 2)))
    found = predict_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def least_familiar(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """For each language (_lang), the ``lang_familiar`` from which a text counts as written in it (_least).

    Learned from all labelled documents: their mean less ``SPREADS`` standard
    deviations. A language with a single document has no limit.
    """
    scored = predict_language(docs.select("text", "lang").dropna(), profiles).where("lang = lang_pred")
    least = F.avg("lang_familiar") - SPREADS * F.stddev("lang_familiar")
    return scored.groupBy(F.col("lang").alias("_lang")).agg(least.alias("_least"))


def drop_unknown_languages(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Keep the documents written in a language that ``labelled`` (``docs`` itself if not given) has labels for.

    Rejected are texts without letters and texts with far fewer n-grams from the
    nearest language's profile than its own documents have. Columns stay as they are.
    """
    labelled = docs if labelled is None else labelled
    profiles = learn_profiles(labelled)
    least = F.broadcast(least_familiar(labelled, profiles))
    found = predict_language(docs, profiles).join(least, F.col("lang_pred") == F.col("_lang"), "left")
    return found.where((F.col("lang_score") > 0) & (F.col("lang_familiar") >= F.coalesce("_least", F.lit(0.0)))).select(*docs.columns)
