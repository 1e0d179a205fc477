"""Removal of lines that many pages of one site share.

A line is boilerplate when the pages of a host that hold it make up more than a
given ratio of the host's pages.  On hosts of very few pages it must stand on all
or nearly all of them.  Near-duplicate pages of a host count as one, so
that content doesn't become boilerplate by being copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.llm.frames import free_name, table, with_row_key
from pavesafe.llm.near_duplicates import classify
from pavesafe.sources.workspace import stored


#: A line on fewer than ``min_pages`` pages is boilerplate if at least this share of the host's pages hold it.
NEARLY_ALL = 0.9


def _hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, host: str, text: str, ratio: float = 0.01, min_pages: int = 4) -> DataFrame:
    """Per host (``host``, null for pages without one) the hashes of its boilerplate ``lines``.

    Fewer than (mean lines per page) / ratio lines of a host can pass, so the
    array stays small however many pages the host has.  A line on fewer than
    ``min_pages`` pages counts only if it stands on two pages or more and on nearly
    all of the host.
    """
    page = pages.select(F.col(host).alias("host"), F.col(text).alias("text"))
    # A line hash of 0 stands for the page itself, so one pass counts lines and pages.
    lines = F.array_distinct(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _hash))
    counts = (
        page.select("host", F.explode(F.concat(F.array(F.lit(0).cast("long")), lines)).alias("line"))
        .filter(F.col("line") != F.xxhash64(F.lit("")))
        .groupBy("host", "line")
        .agg(F.count("*").alias("n"))
        .filter("n > 1")
    )
    # Lines are folded into one row per host in two steps: a host's frequent lines meet in one row only after the ratio has thinned them out.
    counts = stored(counts, "line-counts")
    totals = counts.filter("line = 0").select(F.col("host").alias("_host"), F.col("n").alias("pages"))
    frequent = counts.filter("line <> 0").join(totals, F.col("host").eqNullSafe(F.col("_host")))
    frequent = frequent.filter((F.col("n") > F.col("pages") * ratio) & ((F.col("n") >= min_pages) | (F.col("n") >= F.col("pages") * NEARLY_ALL)))
    return frequent.groupBy("host").agg(F.collect_list("line").alias("lines"))


def one_copy_per_host(pages: DataFrame, host: str, text: str, key: str) -> DataFrame:
    """``host`` and ``text`` of one page of each class of near-duplicates that a host holds."""
    rows, row = with_row_key(pages.select(*dict.fromkeys((key, host, text))), key)
    found, _, _ = classify(rows.select(row, text), row, text)
    copies = found.filter("n_links > 0").select(F.col("row").alias(row), "class_id")
    copies = stored(copies.join(rows.select(row, F.col(host).alias("_host")), row), "copied-pages")
    first = copies.groupBy("_host", "class_id").agg(F.min(row).alias(row))
    return rows.join(copies.select(row).join(first, row, "left_anti"), row, "left_anti").select(host, text)


def drop_boilerplate(
    pages: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.01, min_pages: int = 4, key: str = "doc_id"
) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text``; all other columns as they were.

    Lines count once per page and are compared without outer blanks; blank lines
    stay.  A page without any line of its own stays whole.  Null texts stay null.
    Further columns may have any names.
    """
    lines = stored(boilerplate_lines(one_copy_per_host(pages, host, text, key), host, text, ratio, min_pages), "boilerplate")
    of, common, own = (free_name(n, pages.columns) for n in ("_of", "_lines", "_left"))
    joined = pages.join(lines.select(F.col("host").alias(of), F.col("lines").alias(common)), pages[host].eqNullSafe(F.col(of)), "left")
    left = F.array_join(F.filter(F.split(pages[text], "\n"), lambda line: ~F.array_contains(F.col(common), _hash(line))), "\n")
    cut = joined.withColumn(own, F.when(F.col(common).isNotNull(), left))
    kept = F.when(F.col(own).rlike(r"\S"), F.col(own)).otherwise(pages[text])
    return cut.select(*(kept.alias(text) if c == text else pages[c] for c in pages.columns))


def document_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats, and how many characters went."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text", F.length("text").alias("chars_before"))
    return drop_boilerplate(docs).withColumn("chars_dropped", F.col("chars_before") - F.length("text")).drop("chars_before")
