"""Find personal identifiers, and learn from their surroundings to find more.

Fixed patterns find the seeds: e-mail addresses, IP addresses, card and phone numbers.
The two words before a seed form a lexical pattern.  Patterns and the values seen
after them make a graph that is scored in rounds: a pattern is as reliable as the share of
its values that are known identifiers, and a value after reliable patterns becomes known itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adrank.llm.common import bind, broadcast_if_small, join_by_key, materialize, record, text_hash

KINDS = ("email", "ip", "card", "phone")
KEYS = ["doc_id", "_text_hash"]
# The look-behinds and possessive quantifiers change no match; without them a very long word takes
# time with the square of its length.
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Letters and digits with a digit early on: what an unknown identifier may look like.
_TOKEN = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9](?:[A-Za-z0-9._-]*[A-Za-z0-9])?"
#: Such a token without letters, and several of them parted by single spaces or with one in brackets.
_NUMBER = r"(?![0-9._-]*+[A-Za-z])[0-9](?:[0-9._-]*[0-9])?+"
_BRACKETED = r"[(\[][0-9]++[)\]][\x20.-]?"
_GROUPS = (rf"(?<![A-Za-z0-9])(?<![0-9][._-])(?:{_BRACKETED})?+{_NUMBER}"
           rf"(?:(?:[\x20.-]?{_BRACKETED}|\x20){_NUMBER})*+")
_BYTE = r"^0*+(?:[0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"


def find_identifiers(docs: DataFrame, min_seeds: int = 5, confidence: float = 0.8, min_digits: int = 5) -> DataFrame:
    """Locate identifiers in every text.

    Returns a row per row of ``docs``: doc_id, ``base`` and ``spans``, arrays of
    (start, rank, end, kind) sorted by start and rank, the kind's place in KINDS;
    offsets count code points.  ``base`` has the matches of the fixed patterns, ``spans``
    also those learnt: tokens, or groups of digits such as (555) 123-4567, with
    ``min_digits`` digits or more after patterns that
    at least ``min_seeds`` different known values follow and whose reliability reaches
    ``confidence``.  Null and empty texts have none.  Rows equal in id and text get equal results.
    """
    docs = docs.select("doc_id", text_hash(F.col("text")).alias("_text_hash"),
                       F.coalesce("text", F.lit("")).alias("text"))
    mentions = materialize(
        docs.where(F.col("text").rlike("[0-9@]")).dropDuplicates(KEYS)
        .select(*KEYS, F.explode(_mentions(F.col("text"), min_digits)).alias("m")).select(*KEYS, "m.*"), "mentions")
    learnt = _bootstrap(mentions, min_seeds, confidence)
    span = F.struct("start", "rank", "end", "kind")
    base = mentions.where("kind is not null")
    more = (mentions.where("kind is null").drop("kind", "rank").join(broadcast_if_small(learnt), "value")
            .withColumn("rank", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1))
    marked = base.select(*KEYS, span.alias("span"), F.lit(True).alias("is_base")).union(
        more.select(*KEYS, span, F.lit(False)))
    spans = marked.groupBy(*KEYS).agg(
        F.sort_array(F.collect_list(F.when(F.col("is_base"), F.col("span")))).alias("base"),
        F.sort_array(F.collect_list("span")).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return join_by_key(docs.select(*KEYS), spans, KEYS).select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their offsets, which follow from the lengths of the text between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(values: Column) -> Column:
        parts = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(values)), values,
                           lambda gap, value: record(gap=F.length(gap), value=value))
        start = record(at=F.lit(0), done=F.array().cast("array<struct<start:int,end:int,value:string>>"))
        return F.aggregate(parts, start, lambda a, p: record(
            at=a.at + p.gap + F.length(p.value),
            done=F.concat(a.done, F.array(record(start=a.at + p.gap, end=a.at + p.gap + F.length(p.value),
                                                 value=p.value)))), lambda a: a.done)

    return bind(found, lambda values: F.when(F.size(values) > 0, place(values)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit is right."""
    total = bind(_digits(value), lambda d: F.aggregate(
        F.sequence(F.lit(1), F.length(d)), F.lit(0), lambda a, k: a + F.when(k % 2 == 1, F.substr(d, -k, F.lit(1)).cast("int"))
        .otherwise(bind(2 * F.substr(d, -k, F.lit(1)).cast("int"), lambda x: F.when(x > 9, x - 9).otherwise(x)))))
    return total % 10 == 0


def _mentions(text: Column, min_digits: int) -> Column:
    """Seeds and other tokens that may be identifiers, each with the two words before it."""
    length = lambda m: F.length(_digits(m.value))
    checks = {
        "email": (F.contains(text, F.lit("@")), _EMAIL, lambda m: F.lit(True)),
        "ip": (text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), _IP,
               lambda m: F.forall(F.split(m.value, r"\."), lambda part: part.rlike(_BYTE))),
        "card": (text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"), _CARD,
                 lambda m: length(m).between(14, 19) & _luhn(m.value)),
        "phone": (F.contains(text, F.lit("+")), _PHONE, lambda m: length(m).between(10, 15)),
    }
    empty = F.array().cast("array<struct<start:int,end:int,value:string,rank:int,kind:string>>")
    named = lambda spans, rank, kind: F.transform(spans, lambda m: record(
        start=m.start, end=m.end, value=m.value, rank=F.lit(rank).cast("int"), kind=F.lit(kind).cast("string")))
    seeds = F.concat(*[F.when(possible, named(F.filter(_matches(text, pattern), check), rank, kind)).otherwise(empty)
                       for rank, (kind, (possible, pattern, check)) in enumerate(checks.items())])
    candidates = lambda pattern: named(F.filter(_matches(text, pattern), lambda m: length(m) >= min_digits), None, None)
    groups = F.when(text.rlike(r"[0-9][\x20.()\[\]-]{1,3}[0-9]"), candidates(_GROUPS)).otherwise(empty)
    free = lambda found, taken: F.filter(found, lambda m: ~F.exists(taken, lambda b: (b.start < m.end) & (m.start < b.end)))
    # Where a run of groups touches a seed, its tokens still count one by one.
    add = lambda taken, found: bind(taken, lambda t: F.concat(t, free(found, t)))
    before = lambda m: F.regexp_extract(
        F.substr(text, F.greatest(m.start - 63, F.lit(1)), F.least(m.start, F.lit(64))), r"(\S+\s+\S+)\s*$", 1)
    pattern = lambda m: F.regexp_replace(F.regexp_replace(F.lower(before(m)), "[0-9]", "0"), r"\s+", " ")
    return bind(add(add(seeds, groups), candidates(_TOKEN)), lambda found: F.transform(found, lambda m: record(
        start=m.start, end=m.end, value=m.value, rank=m.rank, kind=m.kind, pattern=pattern(m))))


def _bootstrap(mentions: DataFrame, min_seeds: int, confidence: float) -> DataFrame:
    """Values learnt to be identifiers: value and kind."""
    edges = materialize(mentions.where("pattern <> ''").groupBy("pattern", "value").agg(F.max("kind").alias("seed")), "edges")
    values = edges.groupBy("pattern").agg(F.count("*").alias("values"))
    seeds = edges.where("seed is not null").select("pattern", "value", F.col("seed").alias("kind"), F.lit(1.0).alias("score"))
    unknown = edges.where("seed is null").select("pattern", "value")
    best = Window.partitionBy("value").orderBy(F.desc("score"), "kind")
    learnt = materialize(seeds.select("value", "kind", "score").limit(0), "learnt")
    size, grown = -1, 0
    while grown > size:  # until a round adds no value
        size = grown
        known = seeds.union(unknown.join(learnt, "value").select("pattern", "value", "kind", "score"))
        reliable = (known.groupBy("pattern", "kind").agg(F.sum("score").alias("sum"), F.count("*").alias("known"))
                    .where(F.col("known") >= min_seeds).join(values, "pattern")
                    .select("pattern", "kind", (F.col("sum") / F.col("values")).alias("score"))
                    .where(F.col("score") >= confidence))
        learnt = materialize(
            unknown.join(reliable, "pattern").groupBy("value", "kind").agg(F.max("score").alias("score"))
            .withColumn("place", F.row_number().over(best)).where("place = 1").drop("place"), "learnt")
        grown = learnt.count()
    return learnt.select("value", "kind")
