"""Personal data in texts, with Spark's built-in functions only.

Fixed patterns find email addresses, IP addresses, card numbers and phone numbers. These entities are the seeds of a
bootstrap: the words around them, alone and together with the form of the value, become lexical patterns. Values and
patterns form a graph, on which confidence passes back and forth: a pattern is trusted if most of its values are, and a
value if trusted patterns surround it. Values of identifier-like form that end up with a high confidence are new findings.
Known values are also found where a fixed pattern misses them, such as a card number with another number behind it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxsurv.llm.common import saved, split_by_hash

# What each kind looks like. The guards at the start only save time: no match can begin inside such a run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
# Anything else that looks like an identifier: a run of letters, digits and joining signs with at least five digits. It ends
# at its last letter or digit, so a full stop behind it is no part of it.
_SIGNS = r"A-Za-z@._%+/-"
CANDIDATE = rf"(?<![0-9{_SIGNS}])(?=(?:[{_SIGNS}]*+[0-9]){{5}})[0-9{_SIGNS}]*(?<=[0-9A-Za-z])"
ROUNDS = 3
MIN_SUPPORT = 3  # different seed values that a pattern needs
MIN_CONFIDENCE = 0.9
_KEY = ["id", "text_hash", "text_chars"]


def _spaced(text: Column) -> Column:
    """``text`` with spaces for other white space and none at its ends."""
    return F.trim(F.translate(text, "\t\n\v\f\r", "     "))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Every match with the characters since the match before it and the whole words at its sides."""
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zipped = F.arrays_zip(pieces.alias("piece"), F.slice(pieces, 2, F.greatest(F.size(found), F.lit(1))).alias("next"), found.alias("value"))
    rows = F.transform(zipped, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("place"), F.length(x["piece"]).alias("gap"), x["value"].alias("value"),
        F.substring_index(_spaced(x["piece"]), " ", -1).alias("left"), F.substring_index(_spaced(x["next"]), " ", 1).alias("right")))
    none = F.expr("cast(array() as array<struct<kind:string,place:int,gap:int,value:string,left:string,right:string>>)")
    return F.when(text.rlike(pattern), F.filter(rows, lambda x: x["value"].isNotNull())).otherwise(none)


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(kind == "email", True).when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(8, 15)).otherwise(False))


def _inner_cards(runs: DataFrame) -> DataFrame:
    """Card numbers written with spaces inside longer runs of numbers, as candidates. ``runs`` holds located matches."""
    ahead = F.transform(F.sequence(F.lit(1), F.length("value") - 15), lambda at: F.struct(
        at.alias("at"), F.col("value").substr(at, F.lit(38)).alias("text"),
        F.when(at > 1, F.col("value").substr(at - 1, F.lit(1))).otherwise(" ").alias("last")))
    ahead = F.filter(ahead, lambda x: x["last"].isin(" ", "-") & x["text"].rlike("^[0-9]"))
    cut = F.array(*(F.regexp_extract("ahead.text", rf"^[0-9](?:[\x20-]?[0-9]){{{size - 1}}}(?![0-9])", 0) for size in range(16, 20)))
    return (runs.where(F.length("value") > 16).withColumn("ahead", F.explode(ahead)).withColumn("value", F.explode(cut))
            .where(F.col("value").contains(" ")).where(_valid(F.lit("card"), F.col("value")))
            .withColumn("start", F.col("start") + F.col("ahead.at") - 1).withColumn("end", F.col("start") + F.length("value")).drop("ahead"))


def _plain(value: Column) -> Column:
    """A number without spaces and hyphens; other values as they are."""
    return F.when(value.rlike(r"^[0-9\x20-]+$"), F.regexp_replace(value, "[^0-9]", "")).otherwise(value)


def _located(found: DataFrame) -> DataFrame:
    """Add where each match starts and ends, in characters."""
    so_far = Window.partitionBy(*_KEY, "kind").orderBy("place")
    return (found.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far).cast("long"))
            .withColumn("start", F.col("end") - F.length("value")))


def _word(text: Column, pattern: str) -> Column:
    return F.lower(F.regexp_extract(text, pattern, 1))


def _discovered(spans: DataFrame) -> DataFrame:
    """(value, kind) of the identifiers that trusted patterns surround. ``spans`` holds seeds and candidates."""
    form = F.regexp_replace(F.regexp_replace("value", "[0-9]", "9"), "[A-Za-z]+", "a")
    context = F.explode(F.array(F.concat(F.lit("< "), _word(F.col("left"), r"([^\s]+)\s*$")),
                                F.concat(F.lit("> "), _word(F.col("right"), r"^\s*([^\s]+)"))))
    # The words alone carry confidence to values of other forms; punctuation alone says too little for that.
    patterns = F.array(F.concat_ws(" ", "words", "form"), F.when(F.col("words").rlike(r"\p{L}"), F.col("words")))
    edges = saved(spans.select("value", context.alias("words"), F.sha2(form, 256).alias("form")).where("length(words) > 2")
                  .select("value", "words", F.explode(patterns).alias("pattern")).where("pattern is not null").distinct())
    seeds = saved(spans.where("seed").select("value", "kind").distinct().withColumn("trust", F.lit(1.0)))
    sizes = saved(edges.groupBy("pattern").agg(F.count("*").alias("values")).where(F.col("values") > MIN_SUPPORT))
    useful = saved(edges.join(sizes, "pattern"))
    trusted = seeds
    for _ in range(ROUNDS):
        patterns = saved(useful.join(trusted, "value").groupBy("pattern", "kind").agg(
            (F.sum("trust") / F.first("values")).alias("confidence"), F.count("*").alias("support"))
            .where(F.col("support") >= MIN_SUPPORT).select("pattern", "kind", "confidence"))
        doubt = F.exp(F.sum(F.log(1.0001 - F.col("confidence"))))
        # Both patterns of the same words are one piece of evidence.
        sides = useful.select("value", "words", "pattern").join(patterns, "pattern").groupBy("value", "kind", "words").agg(
            F.max("confidence").alias("confidence"))
        reached = sides.groupBy("value", "kind").agg(
            F.greatest(F.lit(0.0), 1 - doubt).alias("trust"))
        trusted = saved(reached.join(seeds.select("value").distinct(), "value", "left_anti").unionByName(
            seeds.select("value", "kind", "trust")))
    best = trusted.where(F.col("trust") >= MIN_CONFIDENCE).join(seeds.select("value").distinct(), "value", "left_anti")
    return best.groupBy("value").agg(F.max(F.struct("trust", "kind")).getField("kind").alias("new_kind"))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every document: its key (id, text_hash, text_chars), ``copies`` and ``spans``.

    ``spans`` lists kind, start, end (in characters, end exclusive) and ``found_by`` in the order of the kinds and of the
    text: "pattern", "known" for a value that a pattern found elsewhere, or "context" for a discovered one. Only spans
    found by a pattern may overlap each other; the other two never overlap these. Null texts are
    empty. Equal rows share one result row, which counts them in ``copies``; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = {**PATTERNS, "candidate": CANDIDATE}
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.length(text).alias("text_chars"),
                       F.explode_outer(F.concat(*(_matches(text, kind, p) for kind, p in kinds.items()))).alias("found"))
    scanned = saved(rows.select(*_KEY, "found.*"))
    counts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.length(text).alias("text_chars")) \
        .groupBy(*_KEY).agg(F.count("*").alias("copies"))
    located = _located(scanned.where("kind is not null").dropDuplicates([*_KEY, "kind", "place"]))
    judged = saved(located.withColumn("seed", _valid(F.col("kind"), F.col("value"))).where("seed or kind in ('candidate', 'card')"))
    spans = judged.where("seed or kind = 'candidate'")
    known = spans.where("seed").groupBy(_plain(F.col("value")).alias("plain")).agg(F.min("kind").alias("new_kind"))
    others = judged.where("kind = 'candidate'").unionByName(_inner_cards(judged.where("not seed and kind = 'card'")))
    again = others.withColumn("plain", _plain(F.col("value"))).join(known, "plain").drop("plain").withColumn("found_by", F.lit("known"))
    fresh = _discovered(spans).join(known.select("plain"), _plain(F.col("value")) == F.col("plain"), "left_anti")
    new = spans.where("not seed").join(fresh, "value").withColumn("found_by", F.lit("context"))
    new = again.unionByName(new).withColumn("kind", F.col("new_kind")).drop("new_kind")
    both = spans.where("seed").withColumn("found_by", F.lit("pattern")).unionByName(new)
    # A new span must lie between the seeds before and after it; a seed comes before a new span at the same place.
    before = Window.partitionBy(*_KEY).orderBy("start", "end", F.desc("seed")).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*_KEY).orderBy(F.desc("start"), F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    both = (both.withColumn("last_end", F.max(F.when(F.col("seed"), F.col("end"))).over(before))
            .withColumn("next_start", F.min(F.when(F.col("seed"), F.col("start"))).over(after))
            .where("seed or (coalesce(last_end, 0) <= start and coalesce(next_start, end) >= end)"))
    order = reduce(lambda c, k: c.when(F.col("kind") == k, KINDS.index(k)), KINDS[1:], F.when(F.col("kind") == KINDS[0], 0))
    listed = both.groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct(
        order.alias("kind_no"), "start", "end", "kind", "found_by")))
        .alias("spans"))
    same = reduce(lambda a, b: a & b, (F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")) for c in _KEY))
    empty = F.expr("cast(array() as array<struct<kind_no:int,start:bigint,end:bigint,kind:string,found_by:string>>)")
    return counts.alias("d").join(listed.alias("s"), same, "left").select(
        *(F.col(f"d.{c}") for c in _KEY), "copies", F.coalesce("s.spans", empty).alias("spans"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets; all rows and columns stay."""
    key = {c: f"_{uuid.uuid4().hex}" for c in [*_KEY, "spans"]}  # no column of docs has such a name
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = personal_spans(docs, id_col, text_col).where(F.size("spans") > 0)
    found = saved(found.select(*(F.col(c).alias(key[c]) for c in _KEY), ordered.alias(key["spans"])))
    text = F.col(f"`{text_col}`")
    docs, clean_docs = split_by_hash(docs, F.xxhash64(text), found.select(key["text_hash"]))
    same = docs[f"`{id_col}`"].eqNullSafe(found[key["id"]]) & (F.xxhash64(docs[f"`{text_col}`"]) == found[key["text_hash"]]) & (
        F.length(docs[f"`{text_col}`"]) == found[key["text_chars"]])

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.when(span["start"] < done["at"], F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))) \
            .otherwise(F.struct(span["end"].alias("at"), F.concat(done["out"], between, F.lit("<"), span["kind"], F.lit(">")).alias("out")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(key["spans"], start, step, lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    joined = docs.join(found, same, "left").withColumn(text_col, F.when(F.col(key["spans"]).isNull(), text).otherwise(clean))
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns)).unionByName(clean_docs)
