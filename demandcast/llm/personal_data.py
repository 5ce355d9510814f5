"""Personal data in documents: known formats, and further identifiers found by the words before them.

Everything here is a DataFrame expression. Formats give seed entities. The word before
an entity and the sort of its characters form a pattern; patterns that mostly lead to
known entities vouch for the others that they lead to, which may in turn support more
patterns. What trusted patterns find is added to the known formats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.config import materialize
from demandcast.llm import corpus

KINDS = ("email", "ip", "card", "phone")
# Formats as Java patterns. Look-behinds and possessive quantifiers only keep the search linear on long runs of
# characters: each match is what the plain pattern finds first.
LOCAL, LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
FORMATS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@{LABEL}++(?:\.{LABEL}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A character that every match of the format has.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
# A word without digits, a space, and a token with a digit or an at sign.
IN_CONTEXT = r"(?<!\S)[^\s0-9@]++ [^\s0-9@]*+[0-9@]\S*+"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Scores have settled when all confidences together grow by less than this.
SETTLED = 1e-6
# A pattern is trusted if so many different known entities follow it, and they make up this share of all it leads to.
MIN_SUPPORT, MIN_CONFIDENCE = 5, 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Double every second digit from the right; the sum of all digits is a multiple of ten."""
    digits = F.transform(F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), F.lit(0)), lambda x, i: x.cast("int") * (1 + i % 2))
    return F.aggregate(digits, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    return (F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
            .when(kind == "card", _passes_luhn(value))
            .when(kind == "phone", F.length(_digits(value)).between(9, 15)).otherwise(True))


def _matches(kind: str, pattern: str, needs: str | None) -> Column:
    """Every match with its number and the length of the text between it and the one before."""
    gaps = F.transform(F.split("text", pattern, -1), F.length)
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    found = F.transform(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), x["gap"].alias("gap"), x["value"].alias("value")))
    found = F.filter(found, lambda x: x["value"].isNotNull())
    return F.when(F.contains("text", F.lit(needs)), found).otherwise(F.array().cast(
        "array<struct<kind:string,nth:int,gap:int,value:string>>")) if needs else found


def _found(docs: DataFrame) -> DataFrame:
    """A row for each match of a format or token in context, with its place; documents without any have one empty row."""
    kinds = [_matches(kind, FORMATS[kind], NEEDS[kind]) for kind in KINDS] + [_matches("token", IN_CONTEXT, None)]
    rows = (corpus.id_and_text(docs).withColumn("row", F.monotonically_increasing_id())
            .select("row", "doc_id", F.explode_outer(F.flatten(F.array(*kinds))).alias("match")).select("row", "doc_id", "match.*"))
    order = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("value")).over(order)
    return rows.select("row", "doc_id", "kind", "value", (end - F.length("value")).alias("start"), end.alias("end"))


def _tokens_in_context(found: DataFrame) -> DataFrame:
    """Tokens without the marks around them; the word before and the token's sort are the pattern."""
    word, token = F.substring_index("value", " ", 1), F.substring_index("value", " ", -1)
    core = F.regexp_extract(token, r"^[^A-Za-z0-9+]*(.*?)[^A-Za-z0-9]*$", 1)
    start = F.col("start") + F.length(word) + 1 + F.length(F.regexp_extract(token, "^[^A-Za-z0-9+]*", 0))
    shape = (F.when(F.contains(core, F.lit("@")), "address").when(core.rlike(r"\p{L}"), "code")
             .when(F.startswith(core, F.lit("+")), "plus").when(F.contains(core, F.lit(".")), "dotted").otherwise("number"))
    return (found.where("kind = 'token'")
            .select("row", "doc_id", core.alias("token"), start.alias("start"), F.concat_ws(" ", F.lower(word), shape).alias("pattern"))
            .where("token <> ''").withColumn("end", F.col("start") + F.length("token")))


def trusted_patterns(tokens: DataFrame, entities: DataFrame) -> DataFrame:
    """Patterns (``pattern``, ``kind``, ``confidence``) that lead to known entities nearly always.

    ``tokens`` in context are linked to patterns; a token that starts a known
    entity is a seed. In each round, patterns are scored by the share of their
    tokens that are known, and then tokens by their best trusted pattern.
    """
    seeds = tokens.join(entities.select("row", "start", "kind"), ["row", "start"])
    links = materialize(tokens.groupBy("pattern", "token").count(), "pattern-links")
    known = seeds.select("token", "kind", F.lit(1.0).alias("score")).distinct()
    sizes = links.groupBy("pattern").agg(F.count("*").alias("size"))
    scores = known = materialize(known, "known-tokens")
    before = 0.0
    while True:
        patterns = (links.join(scores, "token").groupBy("pattern", "kind").agg(F.sum("score").alias("support"))
                    .join(sizes, "pattern").withColumn("confidence", F.col("support") / F.col("size"))
                    .where((F.col("support") >= MIN_SUPPORT) & (F.col("confidence") >= MIN_CONFIDENCE)))
        patterns = materialize(patterns.select("pattern", "kind", "confidence"), "patterns")
        total = patterns.agg(F.sum("confidence")).first()[0] or 0.0
        if total - before < SETTLED:
            return patterns
        before = total
        vouched = links.join(patterns, "pattern").select("token", "kind", F.col("confidence").alias("score"))
        scores = materialize(known.unionByName(vouched).groupBy("token", "kind").agg(F.max("score").alias("score")), "scores")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``base`` (known formats) and ``spans`` (these and what trusted patterns add) of each document.

    Both are arrays of (``start``, ``nth`` kind, ``kind``, ``end``) in order, in
    code points, the end exclusive. A null text counts as empty. Rows that share
    an id are searched one by one.
    """
    found = materialize(_found(docs), "matches")
    entities = found.where(F.col("kind").isin(*KINDS) & _valid(F.col("kind"), F.col("value")))
    tokens = _tokens_in_context(found)
    # A token may be trusted as several kinds: the surest counts.
    best = trusted_patterns(tokens, entities).groupBy("pattern").agg(F.max_by("kind", "confidence").alias("kind"))
    added = tokens.join(best, "pattern")
    nth = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct("start", nth.alias("nth"), "kind", "end")
    every = (found.select("row", "doc_id").distinct().withColumn("base", F.lit(None).cast("boolean")).withColumn(
        "span", F.lit(None).cast("struct<start:bigint,nth:int,kind:string,end:bigint>"))
        .unionByName(entities.select("row", "doc_id", F.lit(True).alias("base"), span.alias("span")))
        .unionByName(added.select("row", "doc_id", F.lit(False).alias("base"), span.alias("span"))))
    spans = every.groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("base"), F.col("span")))).alias("base"),
        F.collect_list(F.when(~F.col("base"), F.col("span"))).alias("more"))
    new = F.filter("more", lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    return spans.select(corpus.real_id().alias("doc_id"), "base", F.array_sort(F.concat("base", new)).alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of personal data in every document, and where it is."""
    found = find_personal_data(corpus.read_corpus(spark, data_dir))
    return found.select(
        "doc_id", *[_count("base", kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
