"""Personal data in texts, and the words around it that give it away.

Emails, IP addresses, card and phone numbers are found by pattern.  Masking them is not
enough when a neighbouring word points to the same person: if an address always stands next
to one rare name, the name reveals it.  How strongly a term t reveals an entity e is

    log2(N n(e,t) / (n(e) n(t))) / log2(N / n(e))

the information that t gives about e as a share of all the information in e.  All counts are
of different texts, so copies count once; texts that share the context of an entity, such as a
common footer, count as often as there are different contexts.
Terms above one threshold are generalised, above a higher one removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablevet.llm.common import stored, text_or_empty

#: A match may start where no character of its kind stands before it, or where the last one
#: ended, and repeats never give back: long runs of text are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
WORD = r"[\p{L}\p{N}]++"
#: Characters on either side of an entity in which terms can reveal it.
CONTEXT = 80
#: Different contexts in which a term must accompany an entity before it counts.
MIN_CONTEXTS = 2
GENERALISE, REMOVE = 0.7, 0.9
#: Terms or repeated texts up to which each executor gets a copy of the list.
BROADCAST_ROWS = 1_000_000


def matches(text: str, pattern: str, found: str) -> F.Column:
    """(start, end, value) of all matches; `found` names the column with the matched strings.

    Offsets follow from the lengths of the matches and of the pieces between them.
    """
    gaps = F.split(F.col(text), pattern, -1)
    sizes = F.zip_with(F.slice(gaps, 1, F.size(found)), F.col(found), lambda g, v: F.struct(F.length(g).alias("gap"), v.alias("value")))
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    return F.when(F.size(found) > 0, F.aggregate(
        sizes, F.struct(F.lit(0).alias("at"), none.alias("out")),
        lambda s, x: F.struct(
            (s["at"] + x["gap"] + F.length(x["value"])).alias("at"),
            F.array_append(s["out"], F.struct(
                (s["at"] + x["gap"]).alias("start"), (s["at"] + x["gap"] + F.length(x["value"])).alias("end"),
                x["value"].alias("value"))).alias("out")),
        lambda s: s["out"])).otherwise(none)


def _digits(value: F.Column) -> F.Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: F.Column) -> F.Column:
    digits = F.reverse(_digits(value))
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda n, i: n + F.when(
        i % 2 == 1, F.substring(digits, i, F.lit(1)).cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), F.substring(digits, i, F.lit(1)).cast("int") + 1)))
    return total % 10 == 0


def _valid(kind: str, value: F.Column) -> F.Column:
    count = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(count.between(14, 19), _luhn(value)).otherwise(False)
    return count.between(10, 15) if kind == "phone" else F.lit(True)


def entities(docs: DataFrame) -> DataFrame:
    """`docs` with the column `entities`: (start, kind, end, value) by start, then kind.

    `kind` is a position in KINDS; offsets count code points, the end is exclusive.
    """
    rows = docs.withColumn("_text", text_or_empty())
    for kind, pattern in PATTERNS.items():
        rows = rows.withColumn(f"_{kind}", F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)))

    def of_kind(kind: str) -> F.Column:
        good = F.filter(matches("_text", PATTERNS[kind], f"_{kind}"), lambda m: _valid(kind, m["value"]))
        return F.transform(good, lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))

    return rows.withColumn("entities", F.array_sort(F.concat(*map(of_kind, PATTERNS)))).drop("_text", *[f"_{k}" for k in PATTERNS])


def _contexts(rows: DataFrame) -> DataFrame:
    """One row per entity mention and neighbouring term, with the term's place."""
    base = rows.select("doc_id", "text_hash", "text", "entities", F.explode("entities").alias("e"))
    sides = base.select("doc_id", "text_hash", "entities", F.concat(F.col("e.kind"), F.lit(":"), F.lower("e.value")).alias("entity"), F.explode(F.array(
        F.struct(F.greatest(F.col("e.start") - CONTEXT, F.lit(0)).alias("at"),
                 F.expr(f"substring(text, greatest(e.start - {CONTEXT}, 0) + 1, least(e.start, {CONTEXT}))").alias("piece"),
                 F.lit(True).alias("left")),
        F.struct(F.col("e.end").alias("at"), F.expr(f"substring(text, e.end + 1, {CONTEXT})").alias("piece"),
                 F.lit(False).alias("left")))).alias("s")).select("doc_id", "text_hash", "entities", "entity", "s.*")
    sides = sides.withColumn("context", F.xxhash64("piece")).withColumn("_word", F.regexp_extract_all("piece", F.lit(WORD), F.lit(0)))
    terms = sides.select("doc_id", "text_hash", "entities", "entity", "context", "left", "at", F.length("piece").alias("size"),
                         F.explode(matches("piece", WORD, "_word")).alias("m"))
    # A word that the context cuts is no term.
    cut = F.expr(f"size = {CONTEXT} and ((left and at > 0 and m.start = 0) or (not left and m.end = size))")
    terms = terms.where(~cut).select(
        "doc_id", "text_hash", "entity", "context", "entities", F.lower("m.value").alias("term"),
        (F.col("at") + F.col("m.start")).alias("start"), (F.col("at") + F.col("m.end")).alias("end"))
    return terms.where(~F.exists("entities", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))).drop("entities")


def _small(rows: DataFrame) -> DataFrame:
    """`rows`, copied to each executor if they are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def revealing_terms(docs: DataFrame, contexts: DataFrame, copies: DataFrame) -> DataFrame:
    """(entity, term, disclosure) of the pairs that occur together in several contexts.

    `copies` has one row per distinct text, with the number of its copies.
    """
    texts, once = F.count_distinct("text_hash"), F.least(F.count_distinct("context"), F.count_distinct("text_hash"))
    pairs = stored(contexts.groupBy("entity", "term").agg(
        F.count_distinct("context").alias("contexts"), texts.alias("texts"), once.alias("n_pair")), "pii-pairs")
    close = pairs.where(F.col("contexts") >= MIN_CONTEXTS)
    terms = _small(close.select("term").distinct())
    of_entity = contexts.groupBy("entity").agg(once.alias("n_entity"))
    # Texts in which the term stands by some entity, and the same with shared contexts counted once.
    beside = contexts.join(terms, "term").groupBy("term").agg(texts.alias("texts_beside"))
    beside = beside.join(pairs.groupBy("term").agg(F.sum("n_pair").alias("n_beside")), "term")
    held = docs.join(_small(copies.where("copies > 1")), "text_hash", "left").select(
        F.coalesce(1 / F.col("copies"), F.lit(1.0)).alias("part"),
        F.explode(F.array_distinct(F.split(F.lower(text_or_empty()), r"[^\p{L}\p{N}]++"))).alias("term"))
    of_term = held.join(terms, "term").groupBy("term").agg(F.round(F.sum("part")).alias("texts_held"))
    total = float(max(2, copies.count()))
    n_term = "(n_pair + least(n_beside - n_pair, texts_beside - texts) + greatest(texts_held - texts_beside, 0))"
    # The formula above, written so that a term found only by its entity gets 1 however common both are.
    share = F.expr(f"1 - log2({n_term} / n_pair) / greatest(log2({total} / n_entity), 1e-9)")
    return (close.join(of_term.join(beside, "term"), "term").join(of_entity, "entity")
            .select("entity", "term", share.alias("disclosure")))


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, entities, terms): personal data of every document and what reveals it.

    `terms` lists (start, kind, end, value, disclosure) of the words near an entity whose
    disclosure reaches GENERALISE, without overlaps with entities.  A null text counts as
    empty and has neither.  Repeated rows return repeated, with equal findings.
    """
    texts = docs.select("doc_id", "text", F.xxhash64(text_or_empty()).alias("text_hash"))
    rows = entities(texts)
    found = stored(rows.select("doc_id", "text_hash", "entities", F.when(F.size("entities") > 0, F.col("text")).alias("text")), "pii-entities")
    having = found.where("size(entities) > 0")
    contexts = stored(_contexts(having), "pii-contexts")
    copies = found.groupBy("text_hash").agg(F.count("*").alias("copies"))
    telling = revealing_terms(texts, contexts, copies).where(F.col("disclosure") >= GENERALISE)
    terms = (contexts.join(telling, ["entity", "term"]).groupBy("doc_id", "text_hash", "start", "end", "term")
             .agg(F.max("disclosure").alias("disclosure")).groupBy("doc_id", "text_hash")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "start", F.lit(len(PATTERNS)).alias("kind"), "end", F.col("term").alias("value"), "disclosure"))).alias("terms")))
    joined = found.drop("text").alias("f").join(terms.alias("t"), F.expr("f.doc_id <=> t.doc_id and f.text_hash = t.text_hash"), "left")
    return joined.select("f.doc_id", "f.text_hash", "entities", F.coalesce("terms", F.expr(
        "cast(array() as array<struct<start:int,kind:int,end:int,value:string,disclosure:double>>)")).alias("terms"))


def sanitised(text: str, entities: str, terms: str) -> F.Column:
    """The text with entities replaced by their kind and revealing terms generalised or removed.

    A generalised term keeps only whether it is a word or a number.  Of overlapping entities
    the first one names the kind, and all of their characters go.
    """
    kinds = F.array(*[F.lit(f"[{k}]") for k in PATTERNS])
    plan = F.array_sort(F.concat(
        F.transform(entities, lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"), F.element_at(kinds, e["kind"] + 1).alias("by"))),
        F.transform(terms, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.when(
            t["disclosure"] >= REMOVE, "").when(t["value"].rlike("^[0-9]+$"), "[number]").otherwise("[word]").alias("by")))))
    whole = F.coalesce(F.col(text), F.lit(""))
    return F.aggregate(
        plan, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, p: F.struct(
            F.greatest(s["at"], p["end"]).alias("at"),
            F.when(p["start"] < s["at"], s["out"]).otherwise(F.concat(
                s["out"], F.substring(whole, s["at"] + 1, p["start"] - s["at"]), p["by"])).alias("out")),
        lambda s: F.concat(s["out"], F.substring(whole, s["at"] + 1, F.length(whole))))


def listed(spans: F.Column) -> F.Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
