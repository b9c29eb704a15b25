"""Personal data in texts: patterns, and terms that give a protected entity away.

Contact and payment details are found by pattern.  Terms that share their documents with one
of them so often that they reveal it (measured over the whole corpus) are found too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.materialize import cut

# Possessive forms of: email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+, ip [0-9]+(\.[0-9]+){3},
# card [0-9]([\x20-]?[0-9])+ and phone \+[0-9][\x20().0-9-]+[0-9].  They match the same strings, but neither
# recurse on long runs nor try every start within one.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPANS = "array<struct<start:bigint,kind:int,end:bigint,found:string>>"
MIN_DISCLOSURE = 0.5
MIN_BITS = 3.0
#: An ordinary word reveals an entity from this many shared documents on; with fewer they may share them by chance.
ORDINARY_DOCUMENTS = 3
CHUNK = 64


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """The array ``use(value)``, with the array ``value`` worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), lambda v: use(v)), 1)


def totals_before(lengths: Column, levels: int = 3) -> Column:
    """For each entry of a named array, the sum of all entries before it.

    Entries are summed in chunks, and the chunks' sums likewise, so that the work follows the
    number of entries.  A running array, which is copied for each entry, is left for the last level.
    """
    if not levels:
        add = lambda state, n: F.struct((state["sum"] + n).alias("sum"), F.concat(state["before"], F.array(state["sum"])).alias("before"))
        return F.aggregate(lengths, F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("before")), add)["before"]
    part = lambda start, n: F.aggregate(F.slice(lengths, start + 1, n), F.lit(0).cast("long"), lambda a, b: a + b)
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / CHUNK).cast("int")), lambda c: part(c * CHUNK, F.lit(CHUNK)))
    earlier = named(chunks, lambda sums: totals_before(sums, levels - 1))
    return named(earlier, lambda before: F.transform(lengths, lambda n, i: before[F.floor(i / CHUNK).cast("int")] + part(i - i % CHUNK, i % CHUNK)))


def matches(text: Column, pattern: str | Column, kind: int) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end, found), in code points, end exclusive."""
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    parts = F.arrays_zip(F.split(text, regex, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("found"))
    width = lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["found"]), F.lit(0)).cast("long")

    def spans(parts: Column) -> Column:
        before = named(F.transform(parts, width), totals_before)
        return named(before, lambda before: F.transform(parts, lambda part, i: F.struct(
            (before[i] + F.length(part["gap"])).alias("start"), F.lit(kind).alias("kind"), (before[i] + width(part)).alias("end"), part["found"].alias("found"))))

    return F.filter(named(parts, spans), lambda s: s["found"].isNotNull())


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """True when every second digit from the right, doubled, and the others sum to a multiple of ten."""
    values = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.try_to_number(d, F.lit("9")).cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda s, v: s + F.coalesce(v - F.when(v > 9, 9).otherwise(0), F.lit(0))) % 10 == 0


VALID = {
    "email": lambda s: F.lit(True),
    "ip": lambda s: s.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"),
    "card": lambda s: F.length(digits(s)).between(14, 19) & passes_luhn(digits(s)),
    "phone": lambda s: F.length(digits(s)).between(10, 15),
}
#: A text without this has no match of the kind.
HINT = {"email": "@", "ip": ".", "phone": "+"}


def pattern_spans(text: Column) -> Column:
    """All valid pattern matches of a text, by start and kind."""
    found = []
    for kind, (name, pattern) in enumerate(PATTERNS.items()):
        spans = F.filter(matches(text, pattern, kind), lambda s: VALID[name](s["found"]))
        found.append(F.when(text.contains(HINT[name]), spans).otherwise(F.array().cast(SPANS)) if name in HINT else spans)
    return F.array_sort(F.concat(*found))


def words(text: Column) -> Column:
    """Distinct runs of two or more letters."""
    return F.filter(F.array_distinct(F.split(text, r"[^\p{L}]+")), lambda w: F.length(w) >= 2)


def in_same_rows(ids: str) -> tuple[Column, ...]:
    """Aggregates that are equal for groups holding the same set of ids."""
    return (F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(ids).cast("decimal(20,0)")).alias("sum"), F.bit_xor(F.xxhash64(ids, F.lit(1))).alias("xor"))


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Terms that give an entity away, by document that holds them: (doc_id, terms).

    A term reveals an entity (one address or number) when more than half of the documents with
    the term hold the entity too, and meeting the term makes the entity at least eight times
    (three bits) likelier than usual.  A name, written with a capital wherever it shares a document with
    an entity, can do so from its first occurrence on; any other word has to share three documents with it.

    Terms are counted by aggregation, and only those that may still reveal something are tied
    to documents.  Terms with the same documents are measured once, and so are entities.
    """
    holding = found.filter(F.size("spans") > 0)
    mentions = cut(holding.select("doc_id", F.explode(F.array_distinct(F.transform("spans", lambda s: F.lower(s["found"])))).alias("entity")).distinct())
    same = mentions.groupBy("entity").agg(*in_same_rows("doc_id")).withColumnRenamed("n", "with_entity")
    entities = cut(mentions.join(same, "entity").select("doc_id", "with_entity", F.struct("sum", "xor").alias("entity")).distinct())
    most = entities.agg(F.max("with_entity")).scalar()
    documents = docs.count()

    outside = F.regexp_replace("text", PATTERNS["email"], " ")
    near = cut(holding.select("doc_id", F.explode(words(outside)).alias("word"))
               .groupBy("doc_id", F.lower("word").alias("term")).agg(F.bool_and(F.col("word").rlike(r"^\p{Lu}")).alias("name")))
    beside = near.groupBy("term").agg(*in_same_rows("doc_id"), F.bool_and("name").alias("name"))
    every = docs.select(F.explode(words(F.lower("text"))).alias("term"))
    with_term = every.groupBy("term").agg(F.count(F.lit(1)).alias("with_term")).filter((F.col("with_term") <= documents / 2**MIN_BITS) & (F.col("with_term") * MIN_DISCLOSURE < most))
    able = cut(beside.join(with_term, "term").filter((F.col("n") > F.col("with_term") * MIN_DISCLOSURE) & (F.col("name") | (F.col("n") >= ORDINARY_DOCUMENTS)))
               .select("term", "name", "with_term", F.struct("sum", "xor", "name", "with_term").alias("like")))

    firsts = able.groupBy("like").agg(F.min("term").alias("term")).select("term", "like")
    together = (near.select("doc_id", "term").join(firsts, "term").join(entities, "doc_id")
                .groupBy("like", "entity", "with_entity").agg(F.count(F.lit(1)).alias("together")))
    share = F.col("together") / F.col("like.with_term")
    telling = (together.filter((share > MIN_DISCLOSURE) & (F.log2(share * documents / F.col("with_entity")) >= MIN_BITS)
                               & (F.col("like.name") | (F.col("together") >= ORDINARY_DOCUMENTS))).select("like").distinct())
    terms = cut(able.join(telling, "like", "left_semi").select("term"))
    return (docs.select("doc_id", F.explode(words(F.lower("text"))).alias("term")).join(terms, "term")
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("term")).alias("terms")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of (doc_id, text): (doc_id, text, base, spans).

    ``base`` holds the pattern matches and ``spans`` these and the revealing terms, sorted
    by start and kind.  A null text counts as empty and has none.  Each row gives one row;
    doc_id should tell documents apart, as terms are looked up by it.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = cut(docs.select("doc_id", pattern_spans(F.col("text")).alias("spans"), F.when(F.col("text").rlike("[0-9@]"), F.col("text")).alias("text")))
    terms = cut(revealing_terms(docs, base))
    regex = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    marked = docs.join(terms, "doc_id").select("doc_id", matches(F.col("text"), regex, len(PATTERNS)).alias("more")).dropDuplicates(["doc_id"])
    return (base.select("doc_id", F.col("spans").alias("base")).join(marked, "doc_id", "left")
            .select("doc_id", "base", F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(SPANS)))).alias("spans")))


def sanitise(docs: DataFrame) -> DataFrame:
    """Texts with personal data taken out: (doc_id, text).

    Pattern matches are generalised to their kind, as in ``[email]``; revealing terms are
    removed.  Of overlapping spans the first counts.  Null texts become empty.
    """
    kinds = F.array(*(F.lit(f"[{k}]") for k in PATTERNS), F.lit(""))

    def put(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        after = F.struct(s["end"].alias("at"), F.concat(state["out"], gap, F.element_at(kinds, s["kind"] + 1)).alias("out"))
        return F.when(s["start"] >= state["at"], after).otherwise(state)

    done = F.aggregate("spans", F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out")), put)
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(find_personal_data(docs).dropDuplicates(["doc_id"]), "doc_id")
            .withColumn("done", done).select("doc_id", F.concat("done.out", F.substring(F.col("text"), (F.col("done.at") + 1).cast("int"), F.length("text"))).alias("text")))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{base}/documents.parquet"))
    counts = (F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}") for k, name in enumerate(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
