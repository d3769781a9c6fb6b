"""Identify the language of texts by Bayesian fusion of several kinds of evidence.

* the text: likelihood of its byte trigrams under a model of each language;
* the host: how often the languages occur on it, smoothed towards the hosts
  with the same address suffix, and those towards all hosts;
* the language that the markup declares: how often it is declared for texts of
  each language.

The priors are grouped counts of what the texts alone suggest, over all records.
A record's own count is taken out before its host speaks about it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.rows import keep_named, row_keys
from riskline.llm.words import LOWER, slices, text_bytes
from riskline.session import materialise, ship_package, table_path

GRAMS = 1 << 16
UNKNOWN = "und"
FIT_DOCUMENTS = 20_000
# A language is fitted on this many of its documents at least, or on all it has.
FIT_LEAST = 500
# Neighbouring trigrams share two bytes, so they count for less than independent evidence.
TRIGRAM_WEIGHT = 0.3
UNKNOWN_PRIOR = 0.01
PRIOR_STRENGTH = 5.0

# Letters in lower case and bytes of other scripts count, all else is a gap.
_LETTERS = np.where([chr(b).isalpha() or b > 127 for b in range(256)], LOWER, 0x20).astype(np.uint32)
_GAP = int((np.uint32(0x202020) * np.uint64(2654435761) & np.uint64(0xFFFFFFFF)) >> np.uint64(16))


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts, without those of gaps only, and how many each text has."""
    data, offsets = text_bytes(texts)
    letters = np.concatenate([_LETTERS[data], np.full(2, 0x20, np.uint32)])
    grams = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
    codes = (grams * np.uint32(2654435761)) >> np.uint32(16)
    inside = codes != _GAP
    for back in (1, 2):  # those that run into the next text
        ends = offsets[1:] - back
        inside[ends[ends >= offsets[:-1]]] = False
    kept = np.concatenate([[0], np.cumsum(inside)])
    return codes[inside], np.diff(kept[offsets])


def fit_languages(labelled: DataFrame, documents: int = FIT_DOCUMENTS) -> dict[str, np.ndarray]:
    """Log probabilities of hashed trigrams for each language of ``labelled`` (text, lang).

    Fits on about ``documents`` random rows, and for rare languages on more: each
    has about ``FIT_LEAST`` rows, or all of its rows if there are fewer. So every
    language has a model, however large the table. The model's size depends on the
    number of languages only. Rows without a language are ignored.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.select("text", "lang").filter("lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    rows = sum(sizes.values())
    if rows > documents:
        labelled = labelled.sampleBy("lang", {x: min(1.0, max(documents / rows, FIT_LEAST / n)) for x, n in sizes.items()}, seed=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            codes, counts = _trigrams(batch.column("text"))
            languages, number = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            owner = np.repeat(number, counts)
            for i, language in enumerate(languages):
                totals[language] = totals.get(language, 0) + np.bincount(codes[owner == i], minlength=GRAMS)
        for language, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen)), pa.array(seen), pa.array(total[seen])], ["lang", "gram", "times"])

    counted = labelled.mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times")).toArrow()
    languages = np.array(counted.column("lang").to_pylist(), object)
    model = {}
    for language in sorted(set(languages)):
        mine, total = languages == language, np.full(GRAMS, 0.1)
        total[counted.column("gram").to_numpy()[mine]] += counted.column("times").to_numpy()[mine]
        model[language] = np.log(total / total.sum()).astype(np.float32)
    return model


def _score(batches: Iterator[pa.RecordBatch], tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        codes, counts = _trigrams(batch.column("text"))
        some = counts > 0
        starts = (np.cumsum(counts) - counts)[some]
        scores = np.zeros((batch.num_rows, len(tables)))
        for i, table in enumerate(tables if len(starts) else []):
            scores[some, i] = np.add.reduceat(table[codes], starts, dtype=np.float64)
        columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "text"]
        names = [name for name in batch.schema.names if name != "text"]
        arrays = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(tables)), pa.array(scores.ravel()))
        yield pa.RecordBatch.from_arrays([*columns, arrays, pa.array(counts.astype(np.int64))], [*names, "scores", "trigrams"])


def _counts(guess: Column, n: int) -> Column:
    return F.array(*(F.sum((guess == i).cast("double")) for i in range(n)))


def _smoothed(counts: Column, towards: Column) -> Column:
    """Shares of counts, drawn towards other shares as if ``PRIOR_STRENGTH`` more records had those."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(counts, towards, lambda n, p: (n + PRIOR_STRENGTH * p) / (total + PRIOR_STRENGTH))


def identify_languages(records: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Add language (or 'und' for undetermined) and posterior to records, and take out the text.

    Reads ``text``, ``host``, ``suffix`` and ``declared`` (strings; null is no
    evidence). The texts compete with a model in which all trigrams are equally
    likely, so noise is undetermined, as is a text without letters. Other columns
    pass through; their names must differ from those added here.
    """
    ship_package(records.sparkSession)
    languages = sorted(model)
    n = len(languages)
    tables = records.sparkSession.sparkContext.broadcast([*(model[x] for x in languages), np.full(GRAMS, -np.log(GRAMS), np.float32)])
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema if f.name != "text"]
    scored = records.mapInArrow(lambda batches: _score(batches, tables.value), ", ".join([*kept, "scores array<double>", "trigrams long"]))
    best = F.array_position("scores", F.array_max("scores")).cast("int") - 1
    scored = materialise(scored.withColumn("guess", F.when(F.col("trigrams") > 0, best)), "language-scores")

    known = scored.filter(F.col("guess") < n)
    totals = known.agg(_counts(F.col("guess"), n)).first()[0] or []
    totals = [x or 0.0 for x in totals] or [0.0] * n
    overall = F.array(*(F.lit((x + 1) / (sum(totals) + n)) for x in totals))
    suffixes = known.groupBy("suffix").agg(_counts(F.col("guess"), n).alias("of_suffix")).filter("suffix IS NOT NULL")
    hosts = known.groupBy("host").agg(_counts(F.col("guess"), n).alias("of_host")).filter("host IS NOT NULL")
    declared = known.groupBy("declared").agg(_counts(F.col("guess"), n).alias("of_declared")).filter("declared IS NOT NULL")

    none = F.array(*(F.lit(0.0) for _ in languages))
    joined = scored.join(suffixes, "suffix", "left").join(hosts, "host", "left").join(declared, "declared", "left")
    own = F.array(*(F.coalesce((F.col("guess") == i).cast("double"), F.lit(0.0)) for i in range(n)))
    others = lambda counts: F.when(F.col(counts).isNull(), none).otherwise(F.zip_with(counts, own, lambda a, b: F.greatest(a - b, F.lit(0.0))))
    joined = joined.withColumns({"prior": _smoothed(others("of_host"), _smoothed(others("of_suffix"), overall)), "said": others("of_declared")})
    evidence = [
        F.col("scores")[i] * TRIGRAM_WEIGHT
        + F.log(F.col("prior")[i] * (1 - UNKNOWN_PRIOR))
        + F.when(F.col("declared").isNotNull(), F.log((F.col("said")[i] + 0.5) / (totals[i] + 1))).otherwise(0.0)
        for i in range(n)
    ]
    # An undetermined text may declare anything: the mean likelihood of what is declared.
    spoken = F.aggregate("said", F.lit(0.0), lambda a, x: a + x)
    unknown = F.col("scores")[n] * TRIGRAM_WEIGHT + F.log(F.lit(UNKNOWN_PRIOR)) + F.when(F.col("declared").isNotNull(), F.log((spoken + 0.5) / (sum(totals) + 1))).otherwise(0.0)
    fused = joined.withColumn("evidence", F.array(*evidence, unknown)).withColumn("top", F.array_max("evidence"))
    at = F.array_position("evidence", F.col("top")).cast("int")
    mass = F.aggregate("evidence", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    names = F.array(*(F.lit(x) for x in [*languages, UNKNOWN]))
    return fused.select(
        *(f"`{f.name}`" for f in records.schema if f.name != "text"),
        F.when(F.col("trigrams") > 0, F.element_at(names, at)).otherwise(UNKNOWN).alias("language"),
        F.when(F.col("trigrams") > 0, 1 / mass).otherwise(0.0).alias("posterior"),
    )


def document_records(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """Documents as records: their source stands for the host."""
    nothing = F.lit(None).cast("string")
    return docs.select(*keep, "text", F.concat(F.lit("source:"), "source").alias("host"), nothing.alias("suffix"), nothing.alias("declared"))


def page_records(pages: DataFrame) -> DataFrame:
    """Web pages (page_id, url, html) as records: visible text, host, last label of the host, declared language."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z]+)""", 1))
    return pages.select(
        "page_id",
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ").alias("text"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(host, r"([^.]+)$", 1), F.lit("")).alias("suffix"),
        F.nullif(declared, F.lit("")).alias("declared"),
    )


def drop_unidentified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents with an identified language (posterior of ``least`` or more), all columns kept.

    Rows that repeat id and text are judged alike and leave one row. The
    languages are those of the ``lang`` labels in the documents.
    """
    judged = identify_languages(document_records(docs, *row_keys()), fit_languages(docs))
    named = judged.filter((F.col("language") != UNKNOWN) & (F.col("posterior") >= least)).select("key_a", "key_b").distinct()
    return keep_named(docs, named)


def languages_of_documents_and_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language, posterior and acceptance of every stored document and web page; one of doc_id and page_id is set."""
    docs, pages = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "pages"))
    nothing = F.lit(None).cast("long")
    documents = document_records(docs, "doc_id").withColumn("page_id", nothing)
    records = documents.unionByName(page_records(pages).withColumn("doc_id", nothing))
    judged = identify_languages(records, fit_languages(docs))
    return judged.select("doc_id", "page_id", "language", "posterior", ((F.col("language") != UNKNOWN) & (F.col("posterior") >= 0.5)).alias("kept"))
