"""Identify the language of documents and web pages by fusing several kinds of evidence.

Bayes' rule combines
- the likelihood of the text under a model of byte trigrams for each language,
- the language that the markup declares (``<html lang>`` of a page, the label of a
  document), taken as right in ``DECLARED_RIGHT`` of all cases,
- a prior for the host of a page, or the source of a document. Hosts are smoothed towards their address
  suffix and suffixes towards the whole corpus, so that a host with few
  documents follows its suffix. The counts behind the priors come from grouped
  aggregation over all documents.

The trigram models are fitted on about ``TRAINING_ROWS`` labelled documents of
each of the ``LANGUAGES`` commonest labels, so that rare languages have a model
in tables of any size and wrong labels without end can't fill the driver;
everything else covers all rows. One more hypothesis, ``und``, stands for text
in none of the languages. A document is accepted when a language reaches
``CONFIDENT`` of the posterior. Null and empty texts have no language and are
not accepted. Missing hosts, suffixes or declarations add no evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.page_text import host_of, main_text
from carelake.session import cut_lineage

TRAINING_ROWS = 4000
LANGUAGES = 100
DECLARED_RIGHT = 0.9
CONFIDENT = 0.6
#: Documents' worth of evidence that a host or suffix must bring to outweigh the level above.
SMOOTHING = 20.0
FEATURES = 1 << 16
UNDETERMINED = "und"
#: The main subtag of the language that a page declares.
_DECLARED = r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)"

_CHUNK = 1 << 21
#: Bytes as the models see them: A-Z in lower case, all digits alike.
_SEEN = np.arange(256, dtype=np.uint32)
_SEEN[65:91] += 32
_SEEN[48:58] = 48


def _trigrams(data: np.ndarray) -> np.ndarray:
    seen = _SEEN[data]
    code = (seen[:-2] << np.uint32(16)) | (seen[1:-1] << np.uint32(8)) | seen[2:]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Trigrams of all texts in pieces of bounded size: (trigrams, first place of each text, text).

    Trigrams that straddle two texts are left out.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for start in range(int(offsets[0]), int(offsets[-1]) - 2, _CHUNK):
        end = min(start + _CHUNK, int(offsets[-1]) - 2)
        grams = _trigrams(data[start:end + 2])
        first, last = np.searchsorted(offsets, [start, end], side="right")
        text = np.arange(first - 1, last)
        begin = np.maximum(offsets[text] - start, 0)
        stop = np.minimum(offsets[text + 1] - 2 - start, end - start)
        some = stop > begin
        keep = np.zeros(len(grams) + 1, np.int8)
        np.add.at(keep, begin[some], 1)
        np.add.at(keep, stop[some], -1)
        grams = grams[np.cumsum(keep[:-1]) > 0]
        sizes = (stop - begin)[some]
        yield grams, np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64), text[some]


@dataclass(frozen=True)
class TrigramModels:
    """Log-probability of each hashed trigram in each language, and in none (last)."""

    languages: tuple[str, ...]
    log_probs: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        total = np.zeros((len(texts), len(self.languages) + 1))
        for grams, firsts, text in _pieces(texts):
            if len(text):
                for k, table in enumerate(self.log_probs):
                    total[text, k] += np.add.reduceat(table[grams], firsts, dtype=np.float64)
        return total / 3  # each byte is in three trigrams


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for lang in dict.fromkeys(langs):
            counts = np.zeros(FEATURES, np.int64)
            for grams, _, _ in _pieces(batch.column("text").filter(pa.array(langs == lang))):
                counts += np.bincount(grams, minlength=FEATURES)
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts[found])],
                ["lang", "gram", "n"])


def fit_models(labelled: DataFrame, rows: int = TRAINING_ROWS) -> TrigramModels:
    """Models of all languages in ``lang``, each from about ``rows`` rows picked by the hash of their text."""
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    labelled = labelled.select("text", "lang").where("text != '' and lang is not null")
    # At least the text that comes first, however few different texts a language has.
    limits = labelled.groupBy("lang").agg(F.greatest(
        F.min(place), (F.lit(float(rows << 30)) / F.count("*")).cast("long")).alias("limit"),
        F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES)
    sample = (labelled.join(F.broadcast(limits), "lang").where(place <= F.col("limit"))
              .select("text", "lang"))
    counts = (sample.mapInArrow(_counted, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())  # at most FEATURES a language
    languages = tuple(sorted(counts["lang"].unique()))
    tables = [np.full(FEATURES, -np.log(FEATURES))]
    for lang in reversed(languages):
        own = counts[counts["lang"] == lang]
        smooth = np.full(FEATURES, 0.02)
        smooth[own["gram"].to_numpy()] += own["n"].to_numpy()
        tables.insert(0, np.log(smooth / smooth.sum()))
    return TrigramModels(languages, np.array(tables, np.float32))


def _text_evidence(models: TrigramModels, text: str) -> Column:
    from pyspark.sql.functions import arrow_udf

    @arrow_udf(T.ArrayType(T.DoubleType()))
    def log_likelihoods(texts: pa.Array) -> pa.Array:
        scores = shared.value.log_likelihoods(texts)
        offsets = pa.array(np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1])
        return pa.ListArray.from_arrays(offsets, pa.array(scores.ravel()))

    shared = SparkSession.active().sparkContext.broadcast(models)  # FEATURES numbers a language
    return log_likelihoods(F.coalesce(F.col(text), F.lit("")))


def _posterior(logs: Column) -> Column:
    odds = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))


def _summed(name: str, n: int) -> Column:
    return F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(n)))


def _smoothed(own: str, above: str) -> Column:
    # Shares of the level's own counts, with SMOOTHING counts dealt as in the level above.
    total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b) + SMOOTHING
    return F.zip_with(own, above, lambda n, p: (n + p * SMOOTHING) / total)


def host_priors(evidence: DataFrame, n: int) -> DataFrame:
    """``host, prior``: smoothed language shares by host, from the posteriors of single texts."""
    seen = evidence.where("has_text").select("host", "suffix", _posterior(F.col("scores")).alias("shares"))
    hosts = cut_lineage(seen.groupBy("host", "suffix").agg(_summed("shares", n).alias("host_counts")))
    suffixes = hosts.groupBy("suffix").agg(_summed("host_counts", n).alias("suffix_counts"))
    corpus = hosts.agg(_summed("host_counts", n)).first()[0]
    counts = np.array([c or 0.0 for c in corpus]) + 1.0
    whole = F.array(*(F.lit(float(p)) for p in counts / counts.sum()))
    level = suffixes.withColumn("above", whole).select("suffix", _smoothed("suffix_counts", "above").alias("above"))
    joined = hosts.alias("h").join(level.alias("s"), F.col("h.suffix").eqNullSafe(F.col("s.suffix")))
    return cut_lineage(joined.select("host", _smoothed("host_counts", "above").alias("prior")))


def _evidence(rows: DataFrame, models: TrigramModels, host: Column, declared: Column, *carry: Column) -> DataFrame:
    suffix = F.when(host.contains("."), F.substring_index(host, ".", -1))
    return rows.select(*carry, host.alias("host"), suffix.alias("suffix"), declared.alias("declared"),
                       (F.coalesce(F.length("text"), F.lit(0)) > 0).alias("has_text"),
                       _text_evidence(models, "text").alias("scores"))


def document_evidence(docs: DataFrame, models: TrigramModels, *carry: Column) -> DataFrame:
    return _evidence(docs, models, docs["source"], docs["lang"], *carry)


def _page_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield rows[["page_id", "host", "declared"]].assign(text=[main_text(html) for html in rows["html"]])


def page_evidence(pages: DataFrame, models: TrigramModels) -> DataFrame:
    """Evidence from the article, the declared language and the address of each page, with its ``page_id``."""
    texts = pages.select(
        "page_id", F.nullif(host_of("url"), F.lit("")).alias("host"),
        F.nullif(F.lower(F.regexp_extract("html", _DECLARED, 1)), F.lit("")).alias("declared"),
        "html").mapInPandas(_page_texts, "page_id long, host string, declared string, text string")
    return _evidence(texts, models, F.col("host"), F.col("declared"), F.col("page_id"))


def _fused(evidence: DataFrame, priors: DataFrame, models: TrigramModels) -> DataFrame:
    """``evidence`` with ``lang``, ``confidence`` and ``accepted``."""
    names = [*models.languages, UNDETERMINED]
    languages = F.array(*map(F.lit, names))
    known = F.coalesce(F.col("declared").isin(*models.languages), F.lit(False)) if models.languages else F.lit(False)
    wrong = (1 - DECLARED_RIGHT) / max(len(names) - 1, 1)
    declared = F.transform(languages, lambda name: F.when(known & (F.col("declared") == name), DECLARED_RIGHT)
                           .when(known, wrong).otherwise(1.0))
    joined = evidence.join(priors.withColumnRenamed("host", "prior_host"),
                           F.col("host").eqNullSafe(F.col("prior_host")), "left")
    even = F.array_repeat(F.lit(1.0), len(names))
    logs = F.zip_with(F.zip_with("scores", F.coalesce("prior", even), lambda s, p: s + F.ln(p)),
                      declared, lambda s, p: s + F.ln(p))
    scored = joined.withColumn("logs", logs).withColumn("posterior", _posterior(F.col("logs")))
    best = F.array_max("posterior")
    lang = F.get(languages, (F.array_position("posterior", best) - 1).cast("int"))
    return (scored.withColumn("lang", F.when(F.col("has_text"), lang).otherwise(UNDETERMINED))
            .withColumn("confidence", F.when(F.col("has_text"), best).otherwise(0.0))
            .withColumn("accepted", (F.col("lang") != UNDETERMINED) & (F.col("confidence") >= CONFIDENT)))


def identify(evidence: DataFrame, models: TrigramModels) -> DataFrame:
    """``evidence`` with ``lang``, ``confidence`` and ``accepted``, by priors from all of it."""
    return _fused(evidence, host_priors(evidence, len(models.languages) + 1), models)


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` whose language is identified, with ``lang`` set to it."""
    models = fit_models(docs)
    priors = host_priors(document_evidence(docs, models), len(models.languages) + 1)
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    accepted = _fused(document_evidence(docs, models, row), priors, models).where("accepted")
    return accepted.select(*(F.col("lang") if c == "lang" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document (``doc_id``) and web page (``page_id``), its posterior
    probability, and whether it is accepted. The models come from the labelled documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    models = fit_models(docs)
    pages = page_evidence(spark.read.parquet(f"{data_dir}/pages.parquet"), models)
    evidence = cut_lineage(document_evidence(docs, models, docs["doc_id"]).unionByName(pages, allowMissingColumns=True))
    return identify(evidence, models).select("doc_id", "page_id", "lang", "confidence", "accepted")
