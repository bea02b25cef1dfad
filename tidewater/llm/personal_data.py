"""Personal data, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. Removing them isn't enough where other words point at the same
person, so the corpus itself says which do: a term t discloses an entity e if
their pointwise mutual information reaches ``disclosure`` times the
information of e,

    log2(p(e|t) / p(e)) >= disclosure * log2(1 / p(e))
    p(e) = n_e / N,  p(e|t) = (n_et + PRIOR * p(e)) / (n_t + PRIOR)

with n_e, n_t and n_et the documents holding e, t and both, and N all documents.
The prior stands for what is known of a term before it is seen, so one shared
document says less than many, yet people named only once are covered too. Such terms
are removed like the data itself. All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import own_names, stored
from tidewater.operators.grid import maybe_broadcast
from tidewater.session import cut_lineage

# Possessive repeats and the look-behinds only spare the search hopeless starts within a run of characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LETTER = r"[\p{L}\p{M}]"
DISCLOSURE = 0.9
PRIOR = 0.5  # documents' worth of weight on a term being unrelated
SMALL_TERMS = 300_000
RUN = 256
SPAN = "struct<kind: string, start: int, end: int, value: string>"


def _accepted(kind: str) -> str:
    """SQL condition on ``x.m``, a match of the kind's pattern."""
    digits = "regexp_replace(x.m, '[^0-9]', '')"
    if kind == "ip":
        return "forall(split(x.m, '[.]'), p -> length(ltrim('0', p)) <= 3 and cast(right(p, 3) as int) <= 255)"
    if kind == "phone":
        return f"length({digits}) between 9 and 15"
    if kind == "card":
        # Luhn: from the right, every second digit counts twice, less 9 if that exceeds 9.
        total = (f"aggregate(sequence(1, length({digits})), 0, (s, i) -> s + "
                 f"(cast(substring(reverse({digits}), i, 1) as int) * (2 - i % 2) "
                 f"- if(i % 2 = 0 and substring(reverse({digits}), i, 1) >= '5', 9, 0)))")
        return f"length({digits}) between 13 and 19 and {total} % 10 = 0"
    return "true"


def _runs(items: str) -> str:
    """SQL: the array ``items`` cut into arrays of ``RUN`` elements.

    Adding to an array or a string copies it, so results grow within a run only and runs are put together once.
    """
    return f"""transform(array({items}), z -> transform(
        sequence(0, greatest(size(z) - 1, 0) div {RUN}), i -> slice(z, i * {RUN} + 1, {RUN})))[0]"""


def spans_of(text: str, pattern: str, kind: str, condition: str = "true") -> Column:
    """Spans of all matches of ``pattern`` (SQL) in the column ``text`` for which ``condition`` on ``x.m`` holds.

    The text between matches and the matches take turns, so their lengths add up to positions.
    """
    matches = f"regexp_extract_all({text}, {pattern}, 0)"
    parts = f"zip_with(slice(split({text}, {pattern}), 1, size({matches})), {matches}, (gap, m) -> struct(gap, m))"
    return F.expr(f"""
        if({text} rlike {pattern}, aggregate({_runs(parts)},
            named_struct('at', 0, 'runs', cast(array() as array<array<{SPAN}>>)),
            (a, run) -> transform(array(aggregate(run,
                named_struct('at', a.at, 'found', cast(array() as array<{SPAN}>)),
                (s, x) -> named_struct(
                    'at', s.at + length(x.gap) + length(x.m),
                    'found', if({condition}, concat(s.found, array(named_struct('kind', '{kind}', 'start', s.at + length(x.gap),
                        'end', s.at + length(x.gap) + length(x.m), 'value', x.m))), s.found)))),
                r -> named_struct('at', r.at, 'runs', concat(a.runs, array(r.found))))[0],
            a -> flatten(a.runs)), cast(array() as array<{SPAN}>))""")


@own_names
def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: data found by form, in the order of ``PATTERNS``, then by position.

    Positions are in characters, ends exclusive. A null or empty text has no spans.
    """
    held = docs
    for kind, pattern in PATTERNS.items():
        quoted = "r'" + pattern + "'"
        held = held.withColumn(f"_{kind}", spans_of("text", quoted, kind, _accepted(kind)))
    return held.withColumn("spans", F.concat(*[F.coalesce(f"_{k}", F.expr(f"cast(array() as array<{SPAN}>)")) for k in PATTERNS])) \
        .drop(*[f"_{k}" for k in PATTERNS])


def _replaced(shown: str) -> str:
    """SQL: ``text`` with every one of its ``spans`` replaced by ``shown``, an expression on the span ``s``.

    Each run of spans works on its own piece of the text, as finding a position takes a walk from the start.
    """
    return f"""
        if(size(spans) = 0, text, aggregate(
            {_runs("array_sort(transform(spans, s -> struct(s.start, s.end, s.kind)))")},
            named_struct('at', 0, 'outs', cast(array() as array<string>)),
            (a, run) -> transform(array(aggregate(run,
                named_struct('at', a.at, 'piece', substring(text, a.at + 1, array_max(transform(run, s -> s.end)) - a.at), 'out', ''),
                (p, s) -> if(s.start < p.at, p, named_struct('at', s.end, 'piece', p.piece,
                    'out', concat(p.out, substring(p.piece, p.at - a.at + 1, s.start - p.at), {shown}))))),
                r -> named_struct('at', r.at, 'outs', concat(a.outs, array(r.out))))[0],
            a -> concat(array_join(a.outs, ''), substring(text, a.at + 1))))"""


def disclosing_terms(found: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """The words of each text that disclose an entity of the corpus: ``row, terms``, one row per text with any.

    ``found`` has ``row, text, spans``, with a ``row`` of its own for every document. Terms are whole words
    outside the spans, anywhere in the text, whatever their case; they are returned as written.
    """
    rest = _replaced("' '")
    words = F.explode(F.expr(f"array_distinct(regexp_extract_all(lower({rest}), r'{LETTER}+', 0))")).alias("term")
    holders = found.filter("size(spans) > 0")
    entities = cut_lineage(holders.select("row", F.explode(F.expr("array_distinct(transform(spans, s -> lower(s.value)))")).alias("entity")))
    p_e = F.col("n_e") / F.lit(max(found.count(), 1))
    enough = F.pow(p_e, F.lit(1 - disclosure))  # the least p(e|t) that discloses e
    # No term in more than ``most`` documents can disclose the entity, as at most n_e of them hold it.
    n_e = entities.groupBy("entity").agg(F.count("*").alias("n_e")).filter(p_e < 1).withColumn(
        "most", (F.col("n_e") + PRIOR * p_e) / enough - PRIOR)
    n_e, _ = maybe_broadcast(cut_lineage(n_e), SMALL_TERMS)
    most = n_e.agg(F.max("most")).first()[0] or 0.0
    n_t, _ = maybe_broadcast(cut_lineage(
        found.select(words).groupBy("term").agg(F.count("*").alias("n_t")).filter(F.col("n_t") <= most)), SMALL_TERMS)
    together = (
        holders.select("row", words).join(n_t, "term")
        .join(entities.join(n_e, "entity"), "row").filter("n_t <= most")
        .groupBy("entity", "term", "n_e", "n_t").agg(F.count("*").alias("n_et"))
    )
    chosen = together.filter((F.col("n_et") + PRIOR * p_e) / (F.col("n_t") + PRIOR) >= enough).select("term").distinct()
    chosen, _ = maybe_broadcast(cut_lineage(chosen), SMALL_TERMS)
    written = found.select("row", F.explode(F.expr(f"array_distinct(regexp_extract_all({rest}, r'{LETTER}+', 0))")).alias("word"))
    return written.withColumn("term", F.lower("word")).join(chosen, "term", "left_semi").groupBy("row").agg(
        F.sort_array(F.collect_set("word")).alias("terms"))


def sanitise(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Find personal data and disclosing terms, and a text without them.

    Returns ``doc_id, spans, sanitised``, one row per input row. ``spans`` has the data
    found by form first, then ``term`` spans that touch none of it. In
    ``sanitised`` every span is replaced by its kind in brackets. A null text is
    an empty one. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Written once: the search by form is the dearest step, and the row numbers must stay.
    found = stored(find_personal_data(docs).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    terms = cut_lineage(disclosing_terms(found, disclosure))
    if (terms.agg(F.sum(F.size("terms"))).first()[0] or 0) <= SMALL_TERMS:
        terms = F.broadcast(terms)
    joined = found.join(terms, "row", "left").withColumn(
        "_p", F.concat(F.lit(f"(?<!{LETTER})(?:"), F.array_join("terms", "|"), F.lit(f")(?!{LETTER})")))
    # Terms are looked for beside the data found by form, so they can't touch it.
    joined = joined.withColumn("_rest", F.when(F.col("_p").isNotNull(), F.expr(_replaced("repeat(' ', s.end - s.start)"))))
    joined = joined.withColumn("spans", F.concat("spans", F.coalesce(spans_of("_rest", "_p", "term"), F.slice("spans", 1, 0))))
    return joined.select("doc_id", "spans", F.expr(_replaced("'[', s.kind, ']'")).alias("sanitised"))
