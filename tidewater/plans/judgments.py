"""Jobs over saved judgment pages (table ``judgment_pages``: ``path, html``).

Extraction is one narrow stage per page (a Python HTML step, then column
rules). The corpus analyses count each case once: records sharing a case key
(the document id, or the path without one) are reduced to the one with the
smallest path, by a keyed aggregation that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import full_match
from tidewater.operators import judgments as J
from tidewater.session import new_output_path, read_table
from tidewater.sources.pages import report_lines, write_case_report

PAGES = "judgment_pages"
FIRM_PATTERN = r"\S*律师事务所\S*"
QUANTILES = (0.5, 0.9, 0.99)
# Chinese numerals of written years, 〇 to 九, standing for the digits 0 to 9.
CHINESE_DIGITS = "〇一二三四五六七八九"


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAGES).select("path", "html")


def docs(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that hold the judgment element, with their tokens."""
    return J.tokenize_pages(pages(spark, folder)).filter(F.col(J.TOKENS).isNotNull()).drop("html", "text")


# ------------------------------------------------------------------ page level
def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Document id of every page, from its file name."""
    return pages(spark, folder).select("path", J.document_id(F.col("path")).alias("doc_id"))


def page_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered tokens of the judgment text of every page that has it."""
    return docs(spark, folder).select("path", J.TOKENS, F.size(J.TOKENS).cast("int").alias("n_tokens"))


def token_matches(spark: SparkSession, folder: str, pattern: str = FIRM_PATTERN) -> DataFrame:
    """Every token fully matching ``pattern``, with its position."""
    exploded = docs(spark, folder).select("path", F.posexplode(J.TOKENS).alias("position", "token"))
    return exploded.filter(full_match(F.col("token"), pattern)).select(
        "path", F.col("position").cast("int").alias("position"), "token")


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return J.with_rule_inputs(docs(spark, folder))


def fee_clauses(spark: SparkSession, folder: str) -> DataFrame:
    """Ruling and interest marker positions and the court-fee clause of every judgment."""
    return _staged(spark, folder).select("path", "k1", "k2", "fee_clause")


def text_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Yuan amounts of each court-fee clause, in order."""
    s = _staged(spark, folder).filter(F.col("fee_clause").isNotNull())
    return s.select("path", J.amounts(F.col("fee_clause")).alias("amounts"))


def court_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Nominal and charged court fee of each judgment with a fee clause."""
    s = _staged(spark, folder).filter(F.col("fee_clause").isNotNull())
    return s.select("path", "nominal_fee", "charged_fee")


def first_instance_civil(spark: SparkSession, folder: str) -> DataFrame:
    """First case number and whether the judgment is a first-instance civil one."""
    s = _staged(spark, folder)
    return s.select("path", J.first(F.col("case_numbers")).alias("first_case_number"),
                    F.col("first_instance_civil").alias("flag"))


def dispute_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Cause, dispute category and whether outcome rates apply."""
    return _staged(spark, folder).select("path", "cause", F.col("category").cast("int").alias("category"),
                                         "eligible")


def awarded_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Sum awarded by each judgment's ruling section."""
    s = _staged(spark, folder)
    return s.select("path", J.award(F.col("k1"), F.col("k2")).alias("award"))


# ---------------------------------------------------------------- case records
def case_records(spark: SparkSession, folder: str, analysis_columns: bool = False) -> DataFrame:
    records, _ = J.extract(pages(spark, folder), analysis_columns=analysis_columns)
    return records


def judgment_case_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Case records of every page; rejected pages are quarantined and the text report written.

    Side outputs go to a new folder per run: ``quarantine`` (rejected pages
    with their reason) and ``report`` (the ';'-separated text report).
    """
    records, rejected = J.extract(pages(spark, folder), materialize=True)
    root = out or new_output_path(spark, "judgment_case_report")
    rejected.write.mode("errorifexists").parquet(f"{root}/quarantine")
    write_case_report(records, f"{root}/report")
    return records


def landing_report(spark: SparkSession, pages: DataFrame, out: str | None = None) -> DataFrame:
    """What each landing folder brought, from ``path, html`` pages: pages, records, rejected pages and resaved ones.

    A page is resaved if a folder that comes earlier holds its document id too. The text report and
    the quarantine of rejected pages go to a new folder.
    """
    records, rejected = J.extract(pages, materialize=True)
    root = out or new_output_path(spark, "landing_report")
    rejected.write.mode("errorifexists").parquet(f"{root}/quarantine")
    write_case_report(records, f"{root}/report")
    found = records.select("path", F.lit(None).cast("string").alias("reason")).unionByName(rejected).select(
        F.regexp_extract("path", r"(?s)\A(.*)/", 1).alias("folder"), J.document_id(F.col("path")).alias("doc_id"), "reason")
    first = found.filter("doc_id is not null").groupBy("doc_id").agg(F.min("folder").alias("first"))
    counted = {"pages": F.lit(True), "records": F.col("reason").isNull(), "no_content": F.col("reason") == "no_content",
               "no_case_number": F.col("reason") == "no_case_number", "resaved": F.col("folder") > F.col("first")}
    return found.join(first, "doc_id", "left").groupBy("folder").agg(*[F.count_if(c).alias(name) for name, c in counted.items()])


def rejected_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that cannot be extracted, with the first reason that applies."""
    _, rejected = J.extract(pages(spark, folder))
    return rejected


def case_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text report as numbered lines, header first."""
    return report_lines(case_records(spark, folder))


def duplicate_judgments(spark: SparkSession, folder: str) -> DataFrame:
    """Document ids saved under more than one path, with how many distinct page texts they have."""
    p = pages(spark, folder).select(
        "path", J.document_id(F.col("path")).alias("doc_id"), F.sha2(F.col("html"), 256).alias("_digest"))
    g = p.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("pages"), F.count_distinct("_digest").alias("distinct_html"),
        F.min("path").alias("first_path"))
    return g.filter(F.col("pages") >= 2)


# ------------------------------------------------------------------ analyses
def unique_cases(records: DataFrame) -> DataFrame:
    """One record per case key (document id, else path): the one with the smallest path."""
    keyed = records.withColumn("case_key", F.coalesce(F.col("doc_id"), F.col("path")))
    cols = [c for c in keyed.columns if c != "case_key"]
    picked = keyed.groupBy("case_key").agg(F.min_by(F.struct(*cols), F.col("path")).alias("r"))
    return picked.select("case_key", "r.*")


def _cases(spark: SparkSession, folder: str) -> DataFrame:
    return unique_cases(case_records(spark, folder, analysis_columns=True))


def _side_rows(cases: DataFrame, plaintiff_col: str, defendant_col: str, name: str,
               extra: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per case, side and distinct cleaned value of the side's array column (one pass)."""
    def side(array_col: str, label: str, pick: int):
        values = F.array_distinct(F.transform(F.col(array_col), lambda v: F.translate(v, "。", "")))
        return F.transform(values, lambda v: F.struct(
            F.lit(label).alias("side"), v.alias(name),
            *[F.col(cols[pick]).alias(dst) for dst, cols in extra.items()]))

    both = F.concat(side(plaintiff_col, "plaintiff", 0), side(defendant_col, "defendant", 1))
    return cases.select("case_key", F.explode(both).alias("_r")).select("case_key", "_r.*")


def law_firm_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Cases and average win rate of each law firm, per side represented."""
    rows = _side_rows(_cases(spark, folder), "plaintiff_firms", "defendant_firms", "law_firm",
                      {"win": ("plaintiff_win_pct", "defendant_win_pct")})
    return rows.groupBy("law_firm", "side").agg(
        F.count(F.lit(1)).alias("cases"), F.count("win").alias("rated_cases"), F.avg("win").alias("avg_win_pct"))


def agent_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Cases, average win rate and average support or defence rate of each agent, per side."""
    rows = _side_rows(_cases(spark, folder), "plaintiff_agents", "defendant_agents", "agent",
                      {"win": ("plaintiff_win_pct", "defendant_win_pct"),
                       "support": ("claim_support_pct", "defence_success_pct")})
    return rows.groupBy("agent", "side").agg(
        F.count(F.lit(1)).alias("cases"), F.count("win").alias("rated_cases"),
        F.avg("win").alias("avg_win_pct"), F.avg("support").alias("avg_support_pct"))


def court_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Caseload, first-instance share, average rates and total claimed per court."""
    c = _cases(spark, folder).withColumn("court", J.first(F.col("courts")))
    return c.groupBy("court").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count(F.when(F.col("trial_level") == "一审", 1)).alias("first_instance"),
        F.count("plaintiff_win_pct").alias("rated"),
        F.avg("plaintiff_win_pct").alias("avg_plaintiff_win_pct"),
        F.avg("claim_support_pct").alias("avg_claim_support_pct"),
        F.sum("claim_amount").alias("total_claim"),
    )


def category_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Caseload, eligibility and average outcomes per dispute category (0: none)."""
    c = _cases(spark, folder).withColumn("category", F.coalesce(F.col("category"), F.lit(0)).cast("int"))
    return c.groupBy("category").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count(F.when(F.col("eligible"), 1)).alias("eligible_cases"),
        F.avg("claim_support_pct").alias("avg_claim_support_pct"),
        F.avg("plaintiff_win_pct").alias("avg_plaintiff_win_pct"),
        F.avg("claim_amount").alias("avg_claim_amount"),
    )


def judge_name(token: str | F.Column) -> F.Column:
    """Presiding judge's name: the token without its title and the wide spaces after it."""
    t = F.col(token) if isinstance(token, str) else token
    name = F.regexp_replace(F.regexp_replace(t, r"^审\S*?判\S*?长", ""), "^[　 ]+", "")
    return F.when(name != "", name)


def judge_caseload(spark: SparkSession, folder: str) -> DataFrame:
    """Cases, distinct courts and average claim per presiding judge."""
    c = _cases(spark, folder)
    rows = c.select(
        "case_key", J.first(F.col("courts")).alias("court"), "claim_amount",
        F.explode(F.array_distinct(F.transform(F.col("presiding_judges"), judge_name))).alias("presiding_judge"))
    return rows.groupBy("presiding_judge").agg(
        F.count(F.lit(1)).alias("cases"), F.count_distinct("court").alias("courts"),
        F.avg("claim_amount").alias("avg_claim_amount"))


def written_year(date: F.Column) -> F.Column:
    """Year of a date written in Chinese numerals ('二〇一四年…' is 2014); NULL if unreadable."""
    head = F.substring(date, 1, 4)
    digits = F.translate(head, CHINESE_DIGITS, "0123456789")
    return F.when(head.rlike(f"^[{CHINESE_DIGITS}]{{4}}$"), digits.cast("int"))


def yearly_case_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cases and total claimed per year of decision and trial level."""
    c = _cases(spark, folder).withColumn("year", written_year(J.first(F.col("judgment_dates"))))
    return c.groupBy("year", "trial_level").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("claim_amount").alias("claimed"))


def claim_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of claimed amounts (rank error below N / accuracy)."""
    c = _cases(spark, folder).filter(F.col("claim_amount").isNotNull())
    agg = c.agg(F.percentile_approx("claim_amount", list(QUANTILES), accuracy).alias("q"),
                F.count(F.lit(1)).alias("n"))
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    out = agg.filter(F.col("n") > 0).select(F.arrays_zip(ps.alias("p"), F.col("q").alias("claim_amount")).alias("z"),
                                           "n")
    return out.select(F.explode("z").alias("z"), "n").select(
        F.col("z.p").alias("p"), F.col("z.claim_amount").alias("claim_amount"), "n")


INCREMENTAL_COLUMNS = ["path", "doc_id", "cause", "trial_level", "plaintiff_win_pct", "defendant_win_pct",
                       "claim_support_pct", "defence_success_pct", "claim_amount"]


def incremental_case_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract case records from the pages table read as a stream; returns all records so far.

    Progress is kept per input folder, so a second run resumes and adds nothing twice.
    """
    import hashlib
    import os

    from tidewater.session import output_dir
    from tidewater.streaming.pages import PAGE_SCHEMA, CaseExtractionStream

    key = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    stream = CaseExtractionStream(spark, os.path.join(output_dir(spark), "case_stream", key))
    stream.run(os.path.join(folder, f"{PAGES}.parquet"))
    records = stream.records()
    if records is None:
        records, _ = J.extract(spark.createDataFrame([], PAGE_SCHEMA))
    return records.select(*INCREMENTAL_COLUMNS)


# Page-level queries that need no HTML parsing, as plain SQL statements (DuckDB dialect), used by the tests.
DOCUMENT_IDS_SQL = r"""
SELECT path, nullif(replace(regexp_extract(regexp_extract(path, '[^/]*$'), 't\S+\.'), '.', ''), '') AS doc_id
FROM judgment_pages
"""

DUPLICATE_JUDGMENTS_SQL = r"""
WITH ids AS (""" + DOCUMENT_IDS_SQL + r""")
SELECT i.doc_id, count(*) AS pages, count(DISTINCT p.html) AS distinct_html, min(p.path) AS first_path
FROM ids i JOIN judgment_pages p USING (path)
WHERE i.doc_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""
