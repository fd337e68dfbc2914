"""Personal data, and the terms that give its owner away.

Four kinds of values are found by their form: mail addresses, IP addresses, payment card numbers
and phone numbers. Hiding only those is not enough when a word stands beside one owner's data
time and again: whoever reads the word can tell whose data was hidden. How much a term reveals
of a value is measured as information. With ``p(term)`` the chance of meeting the term in any
stretch of the corpus and ``p(term | value)`` that chance beside the value, the term reveals
``log2(p(term | value) / p(term))`` bits of the ``-log2 p(value)`` bits that the value itself is worth.
A term that reveals too large a share is generalised to its shape beside the value, and removed if
the share is larger still. Terms elsewhere, and texts without personal data, are left alone.

Everything is a DataFrame expression. Patterns are written so that none backtracks over a long run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import settled

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
CONTEXT = 60            # characters on either side of a value in which terms are weighed
CONTEXT_WORDS = 16      # words in such a context, about
SUPPORT = 3             # different contexts a term must share with a value to count as evidence
GENERALISE = 0.5        # share of a value's information from which a term is generalised
REMOVE = 0.8            # ... and from which it is removed

JOIN, MARK, NEUTRAL = "\ufffe", "\uffff", "\ufffd"
LOCAL, LABEL = r"A-Za-z0-9._%+-", "A-Za-z0-9-"
NOT_TERM = r"[^\p{L}\p{N}]"

# A character that joins two parts of a value, and the value with such characters marked by JOIN.
JOINS = {"email": rf"(?<=[{LABEL}])\.(?=[{LABEL}])", "card": r"(?<=[0-9])[\x20-](?=[0-9])"}
PATTERNS = {
    "email": rf"(?:\G|(?<![{JOIN}{LOCAL}]))[{JOIN}{LOCAL}]++@[{LABEL}]++{JOIN}[{JOIN}{LABEL}]++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": rf"[0-9][0-9{JOIN}]++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold to be searched for a kind at all.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits meet the check sum of payment cards."""
    reverse = F.transform(F.split(F.reverse(_digits(value)), ""), lambda c: F.try_to_number(c, F.lit("9")).cast("int"))
    weighed = F.transform(reverse, lambda n, k: F.when(k % 2 == 1, n * 2 - F.when(n > 4, 9).otherwise(0)).otherwise(n))
    return F.aggregate(weighed, F.lit(0), lambda a, n: a + F.coalesce(n, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    length = F.length(_digits(value))
    if kind == "ip":
        number = lambda part: F.ltrim(part, F.lit("0"))
        return F.forall(F.split(value, r"\."), lambda p: (F.length(number(p)) < 3) | (F.length(number(p)) == 3) & (number(p) <= "255"))
    if kind == "card":
        return F.when(length.between(13, 19), _luhn(value)).otherwise(False)
    return length.between(9, 15) if kind == "phone" else F.lit(True)


def _pieces(text: Column, kind: str) -> Column:
    """The text cut at every match of a kind: every second piece is a match. Null without any."""
    joined = F.regexp_replace(text, JOINS[kind], JOIN) if kind in JOINS else text
    pieces = F.split(F.regexp_replace(joined, PATTERNS[kind], f"{MARK}$0{MARK}"), MARK)
    needed = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else F.lit(True)
    return F.when(needed, F.when(F.size(pieces) > 1, pieces))


def find_values(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Rows (row, doc_id, text), one per document, where the text is null if it holds no value; and the
    values found in them as (row, kind, order, start, end, value), positions in code points."""
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), JOIN + MARK, NEUTRAL * 2)
    cut = docs.select(F.col(ident).alias("doc_id"), plain.alias("text")).select(
        "doc_id", "text", *[_pieces(F.col("text"), kind).alias(kind) for kind in KINDS]
    )
    some = F.coalesce(*[F.col(kind) for kind in KINDS]).isNotNull()
    rows = settled(
        cut.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.when(some, F.col("text")).alias("text"), *KINDS), "personal-data"
    )
    matches = [
        rows.where(F.col(kind).isNotNull()).select("row", F.lit(kind).alias("kind"), F.lit(order).alias("order"), F.posexplode(kind).alias("at", "value"))
        for order, kind in enumerate(KINDS)
    ]
    placed = Window.partitionBy("row", "kind").orderBy("at")
    every = matches[0]
    for more in matches[1:]:
        every = every.unionByName(more)
    every = every.withColumn("end", F.sum(F.length("value")).over(placed).cast("int"))
    valid = F.lit(False)
    for kind in KINDS:
        valid = F.when(F.col("kind") == kind, _valid(kind, F.col("value"))).otherwise(valid)
    found = every.where((F.col("at") % 2 == 1) & valid)
    name = F.when(F.col("kind").isin("card", "phone"), _digits(F.col("value"))).otherwise(F.lower(F.translate("value", JOIN, ".")))
    return rows.select("row", "doc_id", "text"), found.select(
        "row", "kind", "order", (F.col("end") - F.length("value")).alias("start"), "end", name.alias("value")
    )


def _terms(context: Column, offset: Column) -> Column:
    """The words of a context, lower-cased, with their positions in the text. ``offset`` is where the context starts."""
    words = F.split(F.regexp_replace(context, NOT_TERM, " "), " ")
    start = F.struct(offset.cast("int").alias("at"), F.array().cast("array<struct<term:string,start:int,end:int>>").alias("terms"))
    return F.aggregate(
        words, start,
        lambda s, word: F.struct(
            (s["at"] + F.length(word) + 1).alias("at"),
            F.when(word == "", s["terms"]).otherwise(F.concat(s["terms"], F.array(F.struct(
                F.lower(word).alias("term"), s["at"].alias("start"), (s["at"] + F.length(word)).alias("end")
            )))).alias("terms"),
        ),
        lambda s: s["terms"],
    )


def revealing_terms(
    docs: DataFrame, rows: DataFrame, values: DataFrame, text: str = "text", support: int = SUPPORT, threshold: float = GENERALISE,
) -> DataFrame:
    """Terms beside values that reveal at least ``threshold`` of them: (row, start, end, term, share).

    Copies of one context count once. A term cut by the edge of a context is not weighed.
    """
    near = values.join(rows.select("row", "text"), "row")
    left = F.greatest(F.lit(0), F.col("start") - CONTEXT)
    before = F.expr("substring(text, left + 1, start - left)")
    contexts = near.withColumn("left", left).withColumn("before", before).withColumn("after", F.expr(f"substring(text, end + 1, {CONTEXT})"))
    edge = (F.col("found.start") > F.col("left")) | (F.col("left") == 0)
    whole = edge & ((F.col("found.end") < F.col("end") + CONTEXT) | (F.col("found.end") == F.length("text")))
    beside = settled(
        contexts.select(
            "row", "value", "left", "end", "text", F.xxhash64("before", "after").alias("context"),
            F.explode(F.concat(_terms(F.col("before"), F.col("left")), _terms(F.col("after"), F.col("end")))).alias("found"),
        ).where(whole).select("row", "value", "context", "found.term", "found.start", "found.end"),
        "contexts",
    )
    together = beside.select("value", "term", "context").distinct().groupBy("value", "term").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= support)
    alone = beside.select("value", "context").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("contexts"))
    spoken = docs.select(F.explode(F.split(F.lower(F.col(text)), NOT_TERM)).alias("term")).where("term != ''")
    often = spoken.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    total = often.agg(F.sum("n").alias("words"))
    candidates = together.select("term").distinct()
    known = often.join(candidates, "term").crossJoin(F.broadcast(total))  # the total is one row
    term_chance = F.least(F.lit(1.0), F.col("n") * CONTEXT_WORDS / F.col("words"))
    value_chance = F.least(F.lit(1.0), F.col("contexts") * CONTEXT_WORDS / F.col("words"))
    share = F.log2(F.col("shared") / F.col("contexts") / term_chance) / F.greatest(F.lit(1.0), -F.log2(value_chance))
    flagged = together.join(alone, "value").join(known, "term").select("value", "term", share.alias("share")).where(F.col("share") >= threshold)
    return beside.join(flagged, ["value", "term"]).groupBy("row", "start", "end").agg(F.max_by("term", "share").alias("term"), F.max("share").alias("share"))


def personal_data(
    docs: DataFrame, ident: str = "doc_id", text: str = "text", support: int = SUPPORT, generalise: float = GENERALISE, remove: float = REMOVE,
) -> DataFrame:
    """Personal data in every text, and the texts without it.

    Returns one row per input row: ``doc_id``, ``found`` (all spans as structs of kind, start and
    end in code points, end exclusive, by kind in the order of ``KINDS``, terms last, then by start)
    and ``sanitised``: the text with every value replaced by its kind in brackets, revealing terms
    by ``[word]`` or ``[number]`` or by nothing. It is null where there is nothing to replace. Null
    counts as an empty text; repeated rows are each reported. No rows give no rows.
    """
    rows, values = find_values(docs, ident, text)
    terms = revealing_terms(docs, rows, values, text, support, generalise)
    shape = F.when(F.col("term").rlike("[0-9]"), "[number]").otherwise("[word]")
    spans = values.select("row", "kind", "order", "start", "end", F.concat(F.lit("["), "kind", F.lit("]")).alias("label")).unionByName(
        terms.select("row", F.lit(TERM).alias("kind"), F.lit(len(KINDS)).alias("order"), "start", "end", F.when(F.col("share") < remove, shape).otherwise("").alias("label"))
    )
    covered = F.max("end").over(Window.partitionBy("row").orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1))
    by_row = spans.withColumn("covered", F.coalesce(covered, F.lit(0))).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("order", "start", "end", "kind"))).alias("found"),
        F.sort_array(F.collect_list(F.struct("start", "order", "covered", "label", "end"))).alias("cuts"),
        F.max("end").alias("last"),
    )
    kept = "substring(text, c.covered + 1, greatest(0, c.start - c.covered))"
    clean = F.expr(f"array_join(transform(cuts, c -> concat({kept}, if(c.start >= c.covered, c.label, ''))), '') || substring(text, last + 1)")
    return rows.join(by_row, "row", "left").select(
        "doc_id",
        F.coalesce(F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))),
                   F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("found"),
        clean.alias("sanitised"),
    )
