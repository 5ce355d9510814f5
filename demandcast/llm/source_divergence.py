"""How far the vocabularies of sources differ, and which terms mark each source.

The terms that a language keeps are dealt over many tasks. Each task orders its terms so
that those with equal counts stand together, and stores every source's counts as runs.
The divergence of two sources is then summed over the stretches between their run
boundaries, not term by term. All sums are whole numbers, so the order of tasks is free.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.config import materialize
from demandcast.llm import corpus

# Documents that must have a term for its language to keep it.
MIN_DOCUMENTS = 10
# Terms listed for each source.
TOP_TERMS = 10
# Shares are counted in billionths: three digits at a time, so that no product outgrows 64 bits.
DIGITS = (1_000_000, 1_000, 1)
# Distinct terms that a task gathers before it passes their counts on.
GATHERED = 1_000_000
# Counts (sources x terms) that are laid out as a table at once.
CELLS = 2**22
# Letters A-Z become small; all bytes of ASCII but letters separate terms.
LETTERS = bytes(i if i >= 0x80 else ord(chr(i).lower()) if chr(i).isalpha() else 0x20 for i in range(256))


def _count_terms(numbers):
    """Occurrences and documents of each term in each source; languages and sources go by their numbers."""

    def passed_on(times: dict[tuple, Counter], documents: dict[tuple, Counter]):
        for (lang, source), counts in times.items():
            terms = list(counts)
            yield corpus.table_of(lang=np.full(len(terms), lang), source=np.full(len(terms), source),
                                  term=pa.array(terms, pa.binary()).cast(pa.string()),
                                  times=np.fromiter(counts.values(), np.int64, len(terms)),
                                  documents=np.fromiter(map(documents[lang, source].__getitem__, terms), np.int64, len(terms)))

    def run(batches):
        times, documents = {}, {}
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                group, terms = numbers.value[lang, source], text.as_py().encode().translate(LETTERS).split()
                times.setdefault(group, Counter()).update(terms)
                documents.setdefault(group, Counter()).update(set(terms))
            if sum(map(len, times.values())) > GATHERED:
                yield from passed_on(times, documents)
                times, documents = {}, {}
        yield from passed_on(times, documents)

    return run


def shares(counts: np.ndarray, total) -> np.ndarray:
    """Smoothed shares in billionths, one more than rounded down: ``1 + 10^9 (count + 2) // total``."""
    left, found = counts + 2, np.ones_like(counts)
    for digit in DIGITS:
        found += left * 1000 // total * digit
        left = left * 1000 % total
    return found


def _whole(a: Column, b: Column) -> Column:
    """Division without a rest; both columns are whole and not negative."""
    return F.call_function("div", a, b)


def _share(count: Column, total: Column) -> Column:
    """``shares`` as a column."""
    left, found = count + 2, F.lit(1).cast("long")
    for digit in DIGITS:
        found = found + _whole(left * 1000, total) * digit
        left = left * 1000 % total
    return found


def run_lengths(counts: np.ndarray, totals: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each source (row), where runs of equal counts start and the share that each run stands for.

    The terms (columns) must be in an order that brings equal counts together.
    """
    starts = [np.flatnonzero(np.diff(row, prepend=-1)) for row in counts]
    return [(start, shares(row[start], total)) for start, row, total in zip(starts, counts, totals)]


def divergences(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Divergence of every two sources, summed over the terms (columns) of ``counts``."""
    n, n_terms = counts.shape
    runs = run_lengths(counts[:, np.lexsort(counts)], totals)
    found = np.zeros((n, n), np.int64)
    for one, (starts, values) in enumerate(runs):
        for other in range(one + 1, n):
            other_starts, other_values = runs[other]
            cuts = np.union1d(starts, other_starts)
            p = values[np.searchsorted(starts, cuts, "right") - 1]
            q = other_values[np.searchsorted(other_starts, cuts, "right") - 1]
            found[one, other] = ((p - q) ** 2 // (p + q) * np.diff(cuts, append=n_terms)).sum()
    return found + found.T


def _compare_sources(totals):
    """Sums over a task's terms for every two sources of a language; a row without counts only names its language."""

    def table(lists: list[pa.ListArray], n: int) -> np.ndarray:
        counts, first = np.zeros((n, sum(map(len, lists))), np.int64), 0
        for rows in lists:
            source, times = (x.to_numpy() for x in rows.flatten().flatten())
            term = np.repeat(np.arange(first, first + len(rows)), rows.value_lengths().to_numpy())
            counts[source, term] = times
            first += len(rows)
        return counts

    def run(batches):
        sums, waiting = {}, {}
        for batch in batches:
            langs = batch["lang"].to_numpy()
            for lang in np.unique(langs).tolist():
                own = totals.value[lang]
                sums.setdefault(lang, np.zeros((len(own), len(own)), np.int64))
                rows = batch["counts"].filter(pa.array(langs == lang)).drop_null()
                step = max(1, CELLS // len(own))
                for start in range(0, len(rows), step):
                    waiting.setdefault(lang, []).append(rows.slice(start, step))
                    if sum(map(len, waiting[lang])) >= step:
                        sums[lang] += divergences(table(waiting.pop(lang), len(own)), own)
        for lang, found in sums.items():
            if lang in waiting:
                found += divergences(table(waiting[lang], len(found)), totals.value[lang])
            for source, values in enumerate(found):
                others = np.delete(np.arange(len(found)), source)
                yield corpus.table_of(lang=np.full(len(others), lang), source=np.full(len(others), source), other=others, value=values[others])

    return run


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language: ``lang, source, part, item, value, rank``.

    Terms are runs of letters, A-Z in lower case; a language keeps those that at
    least ``min_documents`` of its documents have. A term's share in a source is
    smoothed and counted in billionths, and two shares p and q differ by
    ``(p - q)^2 / (p + q)``, rounded down. Part ``pair`` has the sum over all kept terms
    for every other source of the language; part ``term`` the ``top_terms`` terms
    that are more frequent in the source than in its whole language. Higher
    values come first, then smaller items.

    Null texts, languages and sources count as empty. Every row is a document,
    repeated ones too. A source without terms is compared like any other, and
    where a language keeps no term all values are zero. The driver holds the
    names of all sources: the result, which lists them in pairs, is their square.
    """
    spark = docs.sparkSession
    rows = docs.select(*[F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source", "text")])
    names = sorted(tuple(x) for x in rows.select("lang", "source").distinct().collect())
    numbers, sources = {}, {}
    langs = {lang: i for i, lang in enumerate(dict.fromkeys(lang for lang, _ in names))}
    for lang, source in names:
        own = sources.setdefault(langs[lang], [])
        numbers[lang, source] = langs[lang], len(own)
        own.append(source)

    counted = rows.mapInArrow(_count_terms(spark.sparkContext.broadcast(numbers)), "lang long, source long, term string, times long, documents long")
    kept = materialize(
        counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))
        .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("times").alias("in_lang"),
                                     F.collect_list(F.struct("source", "times")).alias("counts"))
        .where(F.col("documents") >= min_documents).drop("documents"), "kept-terms")

    n_terms = {x.lang: x["count"] for x in kept.groupBy("lang").count().collect()}
    in_source = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("times").alias("times")).collect()
    totals = {lang: np.full(len(own), 2 * n_terms.get(lang, 0)) for lang, own in sources.items()}
    for x in in_source:
        totals[x.lang][x.source] += x.times
    whole = {lang: int(own.sum()) - 2 * n_terms.get(lang, 0) * (len(own) - 1) for lang, own in totals.items()}
    named = F.broadcast(spark.createDataFrame(
        [(*numbers[lang, source], lang, source, int(totals[langs[lang]][numbers[lang, source][1]]), whole[langs[lang]]) for lang, source in names],
        "lang long, source long, lang_name string, source_name string, total long, lang_total long"))

    every_lang = spark.createDataFrame([(i,) for i in sources], "lang long").select("lang", F.lit(None).cast(kept.schema["counts"].dataType).alias("counts"))
    summed = (kept.select("lang", "counts").unionByName(every_lang)
              .mapInArrow(_compare_sources(spark.sparkContext.broadcast(totals)), "lang long, source long, other long, value long")
              .groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))
    others = named.select("lang", F.col("source").alias("other"), F.col("source_name").alias("item"))
    pairs = summed.join(F.broadcast(others), ["lang", "other"]).join(named, ["lang", "source"])

    p, q = _share(F.col("times"), F.col("total")), _share(F.col("in_lang"), F.col("lang_total"))
    terms = (kept.select("lang", F.col("term").alias("item"), "in_lang", F.inline("counts")).join(named, ["lang", "source"])
             .select("lang_name", "source_name", "item", p.alias("p"), q.alias("q")).where("p > q")
             .withColumn("value", _whole((F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q"))))

    place = F.row_number().over(Window.partitionBy("lang_name", "source_name").orderBy(F.desc("value"), "item")).cast("int")
    parts = [rows.select("lang_name", "source_name", F.lit(part).alias("part"), "item", "value", place.alias("rank"))
             for part, rows in (("pair", pairs), ("term", terms))]
    found = parts[0].unionByName(parts[1].where(F.col("rank") <= top_terms))
    return found.withColumnsRenamed({"lang_name": "lang", "source_name": "source"})


def compared_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of all sources of the documents, and the terms that mark each."""
    return source_divergence(corpus.read_corpus(spark, data_dir))
