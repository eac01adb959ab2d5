"""Language identification for texts that may mix several languages.

A text is taken as draws from a mixture of languages. Each language is a
distribution over hashed character trigrams, learned from labelled documents.
Expectation-maximisation finds a text's language proportions; languages are
then dropped one by one as long as the likelihood, less a penalty for every
language in use, doesn't fall. The largest remaining share is the language of
the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph.llm.text_arrays import text_steps
from contribgraph.llm.working_tables import saved
from contribgraph.session import table_path

#: Trigrams are hashed to so many values. A model holds this many numbers for each language.
GRAM_BITS = 16
#: Added to every trigram count, so that none is impossible.
SMOOTHING = 0.5
#: Log-likelihood that a further language has to gain, times the logarithm of the text's trigram count.
PENALTY = 4.0
EM_STEPS = 8
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams around every letter, and the text that each belongs to.

    Case doesn't count, and whatever isn't a letter counts as one gap.
    """
    texts = [(text or "").lower() for text in texts]
    codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le"), np.uint32)
    doc = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True
    codes, doc, letter = np.where(letter, codes, 0)[kept].astype(np.uint32), doc[kept], letter[kept]
    codes = np.append(codes, np.zeros(2, np.uint32))
    middle = np.flatnonzero(letter)
    grams = (codes[middle - 1] * np.uint32(0x9E3779B1) ^ codes[middle] * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D)
    grams = (grams ^ codes[middle + 1]) * np.uint32(0x27D4EB2F)
    return (grams >> np.uint32(32 - GRAM_BITS)).astype(np.int64), doc[middle]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in text_steps(batches):
        langs, rows = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
        grams, doc = _grams(batch.column("text").to_pylist())
        counts = np.bincount(rows[doc] << GRAM_BITS | grams, minlength=len(langs) << GRAM_BITS)
        for lang, own in zip(langs, counts.reshape(len(langs), -1)):
            totals[lang] = totals.get(lang, 0) + own
    for lang, counts in totals.items():
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts[found])],
                                         names=["lang", "gram", "n"])


class MixtureModel:
    """Languages and their trigram log-probabilities."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        self.langs = langs
        counts = counts + SMOOTHING
        self.log = np.log(counts / counts.sum(axis=0)).astype(np.float32)
        self.top = self.log.max(axis=1, initial=-np.inf)
        self.relative = np.exp(self.log - self.top[:, None])

    def with_background(self) -> MixtureModel:
        """This model and, as a last language without a name, one in which all trigrams are equally likely."""
        model = MixtureModel.__new__(MixtureModel)
        model.langs = [*self.langs, None]
        model.log = np.column_stack([self.log, np.full(1 << GRAM_BITS, -GRAM_BITS * np.log(2), np.float32)])
        model.top = model.log.max(axis=1)
        model.relative = np.exp(model.log - model.top[:, None])
        return model

    def _fit(self, grams, counts, starts, doc, shares, steps):
        """Shares after ``steps`` turns, and each text's log-likelihood under them (up to a constant)."""
        totals = np.add.reduceat(counts, starts)[:, None]
        likely = self.relative[grams]
        for _ in range(steps):
            weight = counts / np.einsum("ij,ij->i", likely, shares[doc])
            shares = shares * np.add.reduceat(likely * weight[:, None], starts) / totals
        fit = np.log(np.einsum("ij,ij->i", likely, shares[doc]))
        return shares, np.add.reduceat(counts * fit, starts)

    def shares(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language shares of each text, and how sure its best single language is; zeros without letters."""
        result, sure = np.zeros((len(texts), len(self.langs)), np.float32), np.zeros(len(texts))
        grams, doc = _grams(texts)
        if not len(grams) or not self.langs:
            return result, sure
        keys = np.sort(doc << GRAM_BITS | grams)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = np.diff(np.append(first, len(keys))).astype(np.float32)
        grams, doc = keys[first] & (1 << GRAM_BITS) - 1, keys[first] >> GRAM_BITS
        present, doc = np.unique(doc, return_inverse=True)
        starts = np.searchsorted(doc, np.arange(len(present)))

        alone = np.add.reduceat(self.log[grams] * counts[:, None], starts)
        sure[present] = 1 / np.exp(alone - alone.max(axis=1)[:, None]).sum(axis=1)
        penalty = PENALTY * np.log1p(np.add.reduceat(counts, starts))
        shares = np.full((len(present), len(self.langs)), 1 / len(self.langs), np.float32)
        shares, fit = self._fit(grams, counts, starts, doc, shares, EM_STEPS)
        going = np.arange(len(present))
        while len(going):
            going = going[(shares[going] > 0).sum(axis=1) > 1]
            if not len(going):
                break
            fewer = shares[going]
            fewer[np.arange(len(going)), np.where(fewer > 0, fewer, np.inf).argmin(axis=1)] = 0
            fewer /= fewer.sum(axis=1)[:, None]
            place = np.full(len(present), -1)
            place[going] = np.arange(len(going))
            own = np.flatnonzero(place[doc] >= 0)
            part = place[doc[own]]
            fewer, less = self._fit(grams[own], counts[own], np.searchsorted(part, np.arange(len(going))), part, fewer, EM_STEPS // 2)
            better = less + penalty[going] >= fit[going]
            going = going[better]
            shares[going], fit[going] = fewer[better], less[better]
        result[present] = shares
        return result, sure


def train(labelled: DataFrame) -> MixtureModel:
    """Learn from ``text, lang``: all trigrams of all documents whose ``lang`` isn't null.

    Counts are added up on the cluster; the driver gets at most ``2**GRAM_BITS``
    numbers for each language. Without labelled text the model knows no language.
    """
    rows = (labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
            .mapInArrow(_gram_counts, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    langs, place = np.unique(np.array(rows["lang"].to_pylist(), object).astype(str), return_inverse=True)
    counts = np.zeros((1 << GRAM_BITS, len(langs)))
    counts[rows["gram"].to_numpy(), place] = rows["n"].to_numpy()
    return MixtureModel(langs.tolist(), counts)


def identify(documents: DataFrame, model: MixtureModel) -> DataFrame:
    """``doc_id, lang_pred, score, languages`` for every document.

    ``languages`` holds the names and shares of the languages of the text,
    largest first. ``score`` is the share of the first one times its
    probability against every other language as the only one. A text without
    letters (null and empty too) is ``und`` with score 0 and no languages.
    Only ``doc_id`` and ``text`` are read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_steps(batches):
            shares, sure = known.shares(batch.column("text").to_pylist())
            names, scores, mixes = [], [], []
            for row, certainty in zip(shares, sure):
                order = [i for i in np.argsort(-row, kind="stable") if row[i] > 0]
                names.append(known.langs[order[0]] if order else UNKNOWN)
                scores.append(min(1.0, float(row[order[0]]) * (certainty if len(order) == 1 else 1.0)) if order else 0.0)
                mixes.append([{"lang": known.langs[i], "share": float(row[i])} for i in order])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(mixes, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                names=["doc_id", "lang_pred", "score", "languages"])

    docs = documents.select("doc_id", "text")
    return docs.mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, "
                                    "score double, languages array<struct<lang: string, share: double>>")


def drop_without_language(documents: DataFrame, model: MixtureModel, least_share: float = 1 / 3) -> DataFrame:
    """The documents of which one known language makes up at least ``least_share``, with all their columns.

    A text in two or three languages always has one with a third. Texts that
    equally likely trigrams explain better than any known language go, such as
    those in other languages or of random letters. What these trigrams explain of
    the remaining texts doesn't count for the shares. Texts without letters go,
    null and empty ones too.
    """
    first = F.get("languages", 0)
    known = F.aggregate(F.filter("languages", lambda x: x["lang"].isNotNull()), F.lit(0.0), lambda total, x: total + x["share"])
    keeps = first["lang"].isNotNull() & (first["share"] >= (least_share - 1e-6) * known)
    rejected = saved(identify(documents, model.with_background()).where(~F.coalesce(keeps, F.lit(False))).select("doc_id"), "without-language")
    return documents.join(rejected, "doc_id", "left_anti").select(*documents.columns)


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with a quarter of them kept out of training to measure accuracy."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = train(documents.where(~held_out))
    return identify(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "languages")
