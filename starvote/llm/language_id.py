"""Language of web pages from several kinds of evidence.

* Text: how well a trigram model of each language expects the page's text.
* Markup: the ``lang`` attribute, trusted to the degree ``DECLARED``.
* Address: which languages the text evidence finds on the page's host.  Hosts
  with few pages lean on all hosts with the same address suffix, and those on
  the whole web, each level counting as ``PRIOR_PAGES`` pages.

The logarithms add up, and the language with the largest sum wins.  Letters in a
row depend on each other, so text counts by ``TEXT_WEIGHT``.

* null markup has no text and no declared language, a null address no host; what
  is left decides, at last the shares of languages on the whole web;
* every row is judged by itself; rows that repeat count again for their host;
* an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import durable
from ..sources.tables import table_path
from .ngrams import TrigramModel, count_trigrams, fit_models, ngrams
from .shingles import blocks

DECLARED = 0.9
PRIOR_PAGES = 10
TEXT_WEIGHT = 0.1

_HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)
_LANG = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", re.I)


def page_text(html: str) -> str:
    return " ".join(_HIDDEN.sub(" ", html).split())


def _text_evidence(models: dict[str, TrigramModel]):
    names = sorted(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [html or "" for html in batch.column(2).to_pylist()]
            declared = [m[1].lower() if (m := _LANG.search(html)) else None for html in pages]
            for first, raws in blocks([page_text(html) for html in pages]):
                codes, text = ngrams(raws)
                fits = np.array([np.bincount(text, weights=models[name].log_probabilities(codes), minlength=len(raws))
                                 for name in names]).T * TEXT_WEIGHT
                flat = pa.array(fits.ravel())
                offsets = pa.array(np.arange(len(raws) + 1, dtype=np.int32) * len(names))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(raws)), batch.column(1).slice(first, len(raws)),
                     pa.array(declared[first:first + len(raws)], pa.string()),
                     pa.ListArray.from_arrays(offsets, flat)], names=["id", "url", "declared", "fits"])
    return run


def host_priors(pages: DataFrame) -> DataFrame:
    """Share of every language on every host of ``pages(host, suffix, language, weight)``, smoothed level by level."""
    hosts = pages.groupBy("suffix", "host", "language").agg(F.sum("weight").alias("on_host"))
    suffixes = hosts.groupBy("suffix", "language").agg(F.sum("on_host").alias("on_suffix"))
    web = suffixes.groupBy("language").agg(F.sum("on_suffix").alias("on_web"))
    every = Window.partitionBy()  # over one row per language
    web = web.select("language", ((F.col("on_web") + 1) / (
        F.sum("on_web").over(every) + F.count("*").over(every))).alias("p_web"))
    totals = suffixes.groupBy("suffix").agg(F.sum("on_suffix").alias("suffix_pages"))
    suffixes = suffixes.join(web, "language").join(totals, "suffix").select(
        "suffix", "language",
        ((F.col("on_suffix") + PRIOR_PAGES * F.col("p_web")) / (F.col("suffix_pages") + PRIOR_PAGES)).alias("p_suffix"))
    totals = hosts.groupBy("suffix", "host").agg(F.sum("on_host").alias("host_pages"))
    return hosts.join(suffixes, ["suffix", "language"]).join(totals, ["suffix", "host"]).select(
        "suffix", "host", "language",
        ((F.col("on_host") + PRIOR_PAGES * F.col("p_suffix")) / (F.col("host_pages") + PRIOR_PAGES)).alias("prior"))


def page_languages(pages: DataFrame, models: dict[str, TrigramModel], id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``id_column``, ``lang``, its ``probability``, the ``declared`` language and the ``host``."""
    names = sorted(models)
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    read = durable(rows.mapInArrow(_text_evidence(models), "id long, url string, declared string, fits array<double>")
                   .withColumn("host", F.coalesce(host, F.lit("")))
                   .withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1)).drop("url"))
    if not names:
        return read.select(F.col("id").alias(id_column), F.lit(None).cast("string").alias("lang"),
                           F.lit(None).cast("double").alias("probability"), "declared", "host")
    known = F.array(*map(F.lit, names))

    def shares(logs: str):
        odds = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
        total = F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)
        return F.transform(odds, lambda x: x / total)

    weighted = read.select("suffix", "host", F.posexplode(shares("fits")).alias("at", "weight")).select(
        "suffix", "host", known[F.col("at")].alias("language"), "weight")
    priors = host_priors(weighted).groupBy("suffix", "host").agg(
        F.map_from_entries(F.collect_list(F.struct("language", "prior"))).alias("priors"))  # one entry per language
    rest = (1 - DECLARED) / max(len(names) - 1, 1)
    said = F.array_contains(known, F.col("declared"))
    fused = F.transform("fits", lambda fit, i: fit + F.log(F.element_at("priors", known[i])) + F.when(
        said, F.log(F.when(known[i] == F.col("declared"), DECLARED).otherwise(rest))).otherwise(0.0))
    judged = (read.join(priors, ["suffix", "host"]).withColumn("fused", fused)
              .withColumn("p", shares("fused")).withColumn("probability", F.array_max("p")))
    return judged.select(F.col("id").alias(id_column),
                         F.element_at(known, F.array_position("p", F.col("probability")).cast("int")).alias("lang"),
                         "probability", "declared", "host")


def learn_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> dict[str, TrigramModel]:
    """Trigram models from all texts of known language."""
    return fit_models(count_trigrams(docs.where(F.col(language_column).isNotNull()), text_column, language_column))


def web_page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every page, with models learnt from the documents."""
    return page_languages(spark.read.parquet(table_path(root, "pages")),
                          learn_languages(spark.read.parquet(table_path(root, "documents"))))
