"""Quality rules for documents and for the hosts they come from.

A document fails by itself if it is too short or mostly repeats itself. Hosts
that fail often are rejected as a whole: failures are counted per host, and the
rates of hosts with few documents are drawn towards those of all hosts by a
beta prior fitted to them, so that one bad page doesn't condemn a small host.
Everything here is Spark SQL; no text leaves its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import own_names
from tidewater.operators.grid import maybe_broadcast
from tidewater.session import cut_lineage

SMALL_ROWS = 1_000_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
HOST_LIMIT = 0.5
WINDOW = 5


@own_names
def measure_documents(docs: DataFrame) -> DataFrame:
    """Add the measures that the rules use to ``docs``, in columns starting with ``q_``.

    ``q_words``; ``q_word_chars``, characters in words; ``q_symbols``;
    ``q_dup_lines``, lines with a word that equal an earlier one; and
    ``q_repeat_words``, words in five-word windows that the text has more than
    once. A null text is an empty one: all are 0. ``q_failed`` is the rules' verdict.
    """
    words = docs.withColumn("_w", F.expr(r"array_remove(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), '')"))
    hashed = words.select(
        *docs.columns,
        F.size("_w").cast("long").alias("q_words"),
        F.length(F.array_join("_w", "")).cast("long").alias("q_word_chars"),
        F.expr("transform(_w, x -> xxhash64(x))").alias("_h"),
        F.expr(r"filter(split(coalesce(text, ''), '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')").alias("_lines"),
    )
    window = ", ".join(f"_h[i + {k}]" for k in range(WINDOW))
    windows = hashed.select(
        *docs.columns, "q_words", "q_word_chars",
        F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("q_symbols"),
        F.expr("cast(size(_lines) - size(array_distinct(_lines)) as long)").alias("q_dup_lines"),
        F.expr(f"if(q_words < {WINDOW}, array(), transform(sequence(0, cast(q_words as int) - {WINDOW}), i -> xxhash64({window})))")
        .alias("_g"),
    )
    kept = [*docs.columns, "q_words", "q_word_chars", "q_symbols", "q_dup_lines"]
    # Only texts that repeat a window are sorted to find where.
    ordered = windows.select(*kept, F.expr("if(size(array_distinct(_g)) < size(_g), _g, null)").alias("_g"))
    ordered = ordered.select(*kept, F.expr("sort_array(transform(_g, (g, i) -> struct(g, i as at)))").alias("_s"))
    repeated = ordered.select(*kept, F.expr("""
        sort_array(transform(
            filter(_s, (e, i) -> (i > 0 and _s[greatest(i - 1, 0)].g = e.g) or (i < size(_s) - 1 and _s[least(i + 1, size(_s) - 1)].g = e.g)),
            e -> e.at))""").alias("_at"))
    counted = repeated.select(*kept, F.expr(f"""
        if(_at is null or size(_at) < 2, 0L,
           {WINDOW} + aggregate(sequence(1, size(_at) - 1), 0L, (n, i) -> n + least({WINDOW}, _at[i] - _at[i - 1])))
        """).alias("q_repeat_words"))
    return counted.withColumn("q_failed", F.expr(
        f"q_words < {MIN_WORDS} or 100 * q_repeat_words > {MAX_REPEAT_PERCENT} * q_words"))


def judge_hosts(measured: DataFrame, host: str = "source", limit: float = HOST_LIMIT) -> DataFrame:
    """Failures per host, the rate drawn towards all hosts, and whether the host is rejected.

    The prior beta(a, b) has the mean and variance of the hosts' own rates. If
    these don't vary, or there is one host only, the prior counts as one
    document at the mean rate. Returns ``host, docs, failures, rate, rejected``;
    documents without a host form one of their own.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("docs"), F.sum(F.col("q_failed").cast("long")).alias("failures"))
    prior = hosts.agg(
        (F.sum("failures") / F.sum("docs")).alias("mean"), F.var_samp(F.col("failures") / F.col("docs")).alias("spread")
    ).select("mean", F.expr("greatest(1, coalesce(mean * (1 - mean) / nullif(spread, 0) - 1, 1))").alias("strength"))
    return (
        hosts.join(F.broadcast(prior))  # one row
        .withColumn("rate", (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("docs") + F.col("strength")))
        .select("host", "docs", "failures", "rate", (F.col("rate") > limit).alias("rejected"))
    )


def with_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """Add ``q_host_rate`` and ``q_kept`` to measured documents: kept are those that neither fail nor have a rejected host."""
    hosts = judge_hosts(measured, host).select(
        F.col("host").alias("_host"), F.col("rate").alias("q_host_rate"), F.col("rejected").alias("_rejected"))
    return (
        measured.join(hosts, F.col(host).eqNullSafe(F.col("_host")), "left")
        .withColumn("q_kept", ~F.col("q_failed") & ~F.col("_rejected")).drop("_host", "_rejected")
    )


@own_names
def apply_quality_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` with the ``q_`` measures, ``q_failed``, ``q_host_rate`` and ``q_kept``.

    Repeated rows are judged alike and stay; other columns stay, unless they
    start with ``q_``. An empty table gives an empty result. The measured rows
    are written before hosts are judged: a filter pushed below the measures
    would take them again for every word.
    """
    return with_verdicts(cut_lineage(measure_documents(docs.select(*[c for c in docs.columns if not c.startswith("q_")]))), host)


@own_names
def remove_failing(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without the documents that ``apply_quality_rules`` doesn't keep; no text is written or shuffled for it."""
    row = F.xxhash64("doc_id", "text", host)
    measured = cut_lineage(measure_documents(docs.select(row.alias("row"), "text", host)).drop("text"))
    failing = cut_lineage(with_verdicts(measured, host).filter("not q_kept").select(F.col("row").alias("_row")).distinct())
    failing, _ = maybe_broadcast(failing, SMALL_ROWS)
    return docs.join(failing, row == F.col("_row"), "left_anti")
