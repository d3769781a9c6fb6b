from __future__ import annotations

import re
from collections import Counter

from data_paths import tables
from pyspark.sql import functions as F

from riskline.llm.line_cleaning import clean_documents, judge_documents, judged_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def measured(row) -> tuple:
    return row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed


def test_measures_match_plain_python(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(tables() + "/documents.parquet").collect()}
    got = judged_documents(spark, tables()).collect()
    assert len(got) == len(texts)
    assert all(measured(r) == measures(texts[r.doc_id]) for r in got)


def test_good_documents_stay_and_bad_ones_go(spark):
    labels = spark.read.parquet(tables("sf0.1") + "/labels.parquet").select("doc_id", "quality")
    judged = judged_documents(spark, tables("sf0.1")).filter(~F.col("base_failed")).join(labels, "doc_id")
    share = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.98
    assert share[0] < 0.5


def test_odd_rows(corpus):
    prose = " ".join(f"w{i}" for i in range(60)) + "."
    menu = "Home | News | Sport | Weather"
    texts = [None, "", " \t\n\x0b ", "a b c", "a a a a", prose, f"{prose}\n{menu}\n\nAll rights reserved.", "\n".join([f"Home {i} | News {i} | Sport {i} | Weather {i}" for i in range(9)] + [prose])]
    texts += ["x y z " * 20_000, "Ä ö \U0001f600.", prose, "a\rb\r\nb\r\n" * 40]
    docs = corpus([(i if i != 5 else None, t) for i, t in enumerate(texts)]).withColumns({"whole": F.lit(1), "n_words": F.lit("x")})
    got = judge_documents(docs).collect()
    assert sorted(map(measured, got)) == sorted(map(measures, texts))
    by_id = {r.doc_id: r for r in got}
    assert [i for i, r in by_id.items() if r.kept] and {i for i, r in by_id.items() if r.kept} == {None, 6, 10}
    assert by_id[6].clean_text == prose
    assert (by_id[6].n_navigation_lines, by_id[6].n_boilerplate_lines) == (1, 1)
    assert by_id[7].base_failed is False and by_id[7].lost_share > 0.5
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert [r.text for r in cleaned.collect()] == [prose] * 3
    assert judge_documents(docs.limit(0)).count() == 0
