"""Field and outcome rules of Chinese civil court judgments, as column expressions.

Input is a DataFrame with ``tokens array<string>``: the judgment text split
at ASCII spaces (see ``tokenize_pages``). Every rule below is a projection
(array higher-order functions, regexes, ``when`` chains), so a whole corpus is
extracted in one narrow stage with no shuffle.

Conventions:

- Patterns match a **whole** token (Java regex, anchored at both ends). ``\\S``
  and ``\\d`` are ASCII classes, so U+3000 and U+00A0 count as non-space.
- ``pos(t)`` is the 0-based position of the first token equal to ``t``; a
  repeated token takes the position of its first occurrence.
- "After the last X" is the text following the last X, or the whole text when
  X does not occur.
- A value that cannot be determined is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import full_match
from tidewater.functions.html_text import element_text
from tidewater.session import cut_lineage

TOKENS = "tokens"

# Whole-token patterns of the extraction rules.
CASE_NUMBER = r"（\d{4}）\S*"
PLAINTIFF = r"原告\S*。"
DEFENDANT = r"被告\S*。"
BODY_START = r"\S*案\S*。"
AGENT = r"\S{0,4}委托代理人\S*"
PRESIDING_JUDGE = r"审\S*判\S*长\S*"
JUDGE = r"审\S*判\S*员\S*"
ACTING_JUDGE = r"代理审判员\S*"
CLERK = r"书\S*记\S*员\S*"
JUDGMENT_DATE = r"二〇\S*"
COURT = r"\S*法院"
TITLE_CAUSE = r"\S*纠纷\S*书"
BODY_CAUSE = r"\S*纠纷一案\S*"
RULING_MARKER = r"\S*判决如下："
INTEREST_MARKER = r"\S*未按\S*判决\S*。"
FEE_TOKEN = r"\S*案件受理费\S*"
CIVIL_FIRST_INSTANCE_TITLE = r"\S*一审民事判决书"
FIRST_INSTANCE_NUMBER = r"\S*（?民）?\S初字\S*"
# A yuan amount: digits with at most one full-width comma, then 元.
AMOUNT = r"\d*，?\d+\.?\d+元"
# Party tokens holding any of these characters carry personal details after the first '，'.
PERSONAL_DETAIL_CHARS = "住男因地女"
# Without a body marker, party tokens are taken from the first 1000 tokens.
NO_MARKER_POSITION = 1000

# Dispute categories in the order they are tried, with their keywords.
# A judgment's cause belongs to the first category one of whose keywords it contains.
DISPUTE_CATEGORIES = {
    1: ["婚约财产纠纷", "离婚纠纷", "离婚后财产纠纷", "离婚后损害责任纠纷", "婚姻无效纠纷", "撤销婚姻纠纷",
        "夫妻财产约定纠纷", "同居关系纠纷", "抚养纠纷", "扶养纠纷", "赡养纠纷", "收养关系纠纷", "监护权纠纷",
        "探望权纠纷", "分家析产纠纷"],
    2: ["生命权", "健康权", "身体权纠纷", "姓名权纠纷", "肖像权纠纷", "名誉权纠纷", "荣誉权纠纷", "隐私权纠纷",
        "婚姻自主权纠纷", "人身自由权纠纷", "一般人格权纠纷"],
    3: ["劳动合同纠纷", "福利待遇纠纷", "社会保险纠纷", "人事争议"],
    4: ["著作权合同纠纷", "商标合同纠纷", "专利合同纠纷", "植物新品种合同纠纷", "集成电路布图设计合同纠纷",
        "商业秘密合同纠纷", "技术合同纠纷", "特许经营合同纠纷", "企业名称（商号）合同纠纷", "特殊标志合同纠纷",
        "网络域名合同纠纷", "知识产权质押合同纠纷", "著作权权属、侵权纠纷", "商标权权属、侵权纠纷",
        "专利权权属、侵权纠纷", "植物新品种权权属、侵权纠纷", "集成电路布图设计专有权权属、侵权纠纷",
        "侵害企业名称（商号）权纠纷", "侵害特殊标志专有权纠纷", "网络域名权属、侵权纠纷", "发现权纠纷", "发明权纠纷",
        "其他科技成果权纠纷", "确认不侵害知识产权纠纷", "因申请知识产权临时措施损害责任纠纷",
        "因恶意提起知识产权诉讼损害责任纠纷", "专利权宣告无效后返还费用纠纷"],
}
# Least nominal court fee for outcome rates to apply, per category (None: never).
CATEGORY_MIN_FEE = {1: 2000.0, 2: 1000.0, 3: None, 4: 2500.0}

# Court-fee schedule, inverted to estimate the sum claimed from the nominal fee:
# (upper fee bound, fee base, rate, claim base); claim = (fee - fee base) / rate + claim base.
FEE_BANDS = [
    (2250.0, 0.0, 0.025, 10000.0),
    (4250.0, 2250.0, 0.02, 100000.0),
    (8750.0, 4250.0, 0.015, 200000.0),
    (13750.0, 8750.0, 0.01, 500000.0),
    (22750.0, 13750.0, 0.009, 1000000.0),
    (46750.0, 22750.0, 0.008, 2000000.0),
    (81750.0, 46750.0, 0.007, 5000000.0),
    (141750.0, 81750.0, 0.006, 10000000.0),
    (None, 141750.0, 0.005, 20000000.0),
]

# Report header: the field names of the case record, in order.
REPORT_HEADER = [
    "文件名", "原告", "被告", "委托代理人（原告方）", "委托代理人（被告方）", "主审法官", "审判员", "代理审判员",
    "书记员", "律师事务所", "判决日期", "案由", "案号", "审理法院", "审级", "原告胜率/原告委托代理人胜率",
    "被告胜率/被告委托代理人胜率", "原告/原告委托代理人主要诉请获支持率", "被告/被告委托代理人主要抗辩论成功率",
    "诉讼标的／案值",
]
# Record columns in report order, with the separator used to join array fields.
REPORT_FIELDS = [
    ("doc_id", None), ("plaintiffs", ","), ("defendants", ","), ("plaintiff_agents", ","),
    ("defendant_agents", ","), ("presiding_judges", ""), ("judges", ""), ("acting_judges", ""),
    ("clerks", ""), ("law_firms", ","), ("judgment_dates", ""), ("cause", None), ("case_numbers", ""),
    ("courts", ""), ("trial_level", None), ("plaintiff_win_pct", "%"), ("defendant_win_pct", "%"),
    ("claim_support_pct", "%"), ("defence_success_pct", "%"), ("claim_amount", "number"),
]
RECORD_COLUMNS = ["path"] + [name for name, _ in REPORT_FIELDS]


# --------------------------------------------------------------------------- basics
def _tokens() -> Column:
    return F.col(TOKENS)


def matching(pattern: str, tokens: Column | None = None) -> Column:
    """The tokens that fully match ``pattern``, in order, repeats kept."""
    return F.filter(_tokens() if tokens is None else tokens, lambda t: full_match(t, pattern))


def position_of(value: Column) -> Column:
    """``pos(value)``: 0-based position of the first token equal to it, NULL when absent."""
    p = F.array_position(_tokens(), value)
    return F.when(p > 0, (p - 1).cast("int"))


def first(arr: Column) -> Column:
    """First element of an array, NULL when empty."""
    return F.get(arr, 0)


def after_last(text: Column, sep: str) -> Column:
    """Text after the last ``sep``, or the whole text when ``sep`` does not occur."""
    return F.substring_index(text, sep, -1)


def amounts(text: Column) -> Column:
    """Yuan amounts in ``text``, in order, as doubles ('2，250元' is 2250.0)."""
    found = F.regexp_extract_all(text, F.lit(AMOUNT), 0)
    return F.transform(found, lambda s: F.translate(s, "，元", "").cast("double"))


def first_amount(text: Column) -> Column:
    """The first yuan amount in ``text``, NULL when there is none."""
    return first(amounts(text))


def document_id(path: Column) -> Column:
    """Document id from a saved file name: first ``t\\S+\\.`` of the base name, dots removed."""
    base = F.regexp_extract(path, r"[^/]*$", 0)
    found = F.regexp_extract(base, r"t\S+\.", 0)
    return F.when(found != "", F.translate(found, ".", ""))


def tokenize_pages(pages: DataFrame, html: str = "html", element_id: str = "wenshu") -> DataFrame:
    """Add ``text`` (NULL when the page has no such element) and ``tokens`` (NULL likewise)."""
    with_text = pages.withColumn("text", element_text(html, element_id))
    return with_text.withColumn(
        TOKENS,
        F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(F.split(F.col("text"), " ", -1)),
    )


# --------------------------------------------------------------------------- fields
def case_numbers() -> Column:
    return matching(CASE_NUMBER)


def body_start() -> Column:
    """Position of the first body-marker token, or 1000 without one."""
    return F.coalesce(position_of(first(matching(BODY_START))), F.lit(NO_MARKER_POSITION))


def parties(pattern: str, start: Column) -> Column:
    """Party tokens named before ``start`` (see ``body_start``), personal details cut at the first '，'.

    ``start`` should be a staged column: an expression used inside an array
    lambda is evaluated once per element.
    """
    kept = F.filter(_tokens(), lambda t: full_match(t, pattern) & (position_of(t) < start))
    personal = "[" + PERSONAL_DETAIL_CHARS + "]"
    return F.transform(kept, lambda t: F.when(t.rlike(personal), F.substring_index(t, "，", 1)).otherwise(t))


def defendant_position() -> Column:
    """Position of the first defendant token anywhere, or 1000 without one."""
    return F.coalesce(position_of(first(matching(DEFENDANT))), F.lit(NO_MARKER_POSITION))


def _agent_value(t: Column) -> Column:
    return F.when(t.contains("律师"), F.substring_index(t, "，", 1)).otherwise(t)


def _agent_firm(t: Column) -> Column:
    # Trailing empty segments do not count, as with Java's String.split.
    segs = F.split(F.regexp_replace(t, "，+$", ""), "，", -1)
    return F.when(t.contains("律师") & (F.size(segs) > 1), F.get(segs, 1))


def agents(defendant_side: bool, boundary: Column) -> Column:
    """Agent tokens on one side: after ``boundary`` (see ``defendant_position``) is the defendant's side."""

    def on_side(t):
        after = position_of(t) > boundary
        return after if defendant_side else ~after

    return F.transform(F.filter(F.col("_agent_tokens"), on_side), _agent_value)


def side_firms(defendant_side: bool, boundary: Column) -> Column:
    """Firms of the lawyer agents of one side, in order, repeats kept."""

    def on_side(t):
        after = position_of(t) > boundary
        return after if defendant_side else ~after

    firms = F.transform(F.filter(F.col("_agent_tokens"), on_side), _agent_firm)
    return F.filter(firms, lambda f: f.isNotNull())


def law_firms() -> Column:
    """Firms of lawyer agents of both sides, first-seen order, no repeats."""
    firms = F.transform(F.col("_agent_tokens"), _agent_firm)
    return F.array_distinct(F.filter(firms, lambda f: f.isNotNull()))


def cause() -> Column:
    """Cause of action: from the title, else from the '…纠纷一案' sentence; up to the first '纠纷'."""
    source = F.coalesce(first(matching(TITLE_CAUSE)), first(matching(BODY_CAUSE)))
    return F.when(source.isNotNull(), F.concat(F.substring_index(source, "纠纷", 1), F.lit("纠纷")))


def trial_level(numbers: Column) -> Column:
    """'一审' when the first case number contains '初', else '二审'; NULL without a number."""
    n = first(numbers)
    return F.when(n.isNotNull(), F.when(n.contains("初"), F.lit("一审")).otherwise(F.lit("二审")))


def first_instance_civil(numbers: Column) -> Column:
    """A first-instance civil judgment by its title and first case number."""
    titled = F.exists(_tokens(), lambda t: full_match(t, CIVIL_FIRST_INSTANCE_TITLE))
    numbered = F.coalesce(full_match(first(numbers), FIRST_INSTANCE_NUMBER), F.lit(False))
    return titled & numbered


def marker_position(pattern: str) -> Column:
    """``pos`` of the concatenation of all tokens matching ``pattern``; NULL if none or not a token."""
    found = matching(pattern)
    return F.when(F.size(found) > 0, position_of(F.array_join(found, "")))


def fee_clause(k1: Column) -> Column:
    """Court-fee tokens after the ruling marker (all of them without one), concatenated."""
    after = F.coalesce(k1, F.lit(-1))
    picked = F.filter(matching(FEE_TOKEN), lambda t: position_of(t) > after)
    return F.when(F.size(picked) > 0, F.array_join(picked, ""))


def nominal_fee(clause: Column) -> Column:
    """The first amount after the last '受理费'."""
    return first_amount(after_last(clause, "受理费"))


def charged_fee(clause: Column, nominal: Column) -> Column:
    """The only amount; else the first after the last '减半' when halved; else the nominal fee."""
    found = amounts(clause)
    return (
        F.when(F.size(found) == 1, first(found))
        .when(clause.contains("减半"), first_amount(after_last(clause, "减半")))
        .otherwise(nominal)
    )


def dispute_category(cause_col: Column) -> Column:
    """1-4 for the first category with a keyword contained in the cause, else NULL."""
    expr = None
    for category, words in DISPUTE_CATEGORIES.items():
        hit = F.lit(False)
        for w in words:
            hit = hit | cause_col.contains(w)
        expr = F.when(hit, F.lit(category)) if expr is None else expr.when(hit, F.lit(category))
    return expr


def eligible(category: Column, nominal: Column) -> Column:
    """Whether outcome rates apply for this category and nominal fee (NULL fee counts as 0)."""
    fee = F.coalesce(nominal, F.lit(0.0))
    expr = F.when(category.isNull(), F.lit(True))
    for cat, least in CATEGORY_MIN_FEE.items():
        expr = expr.when(category == cat, F.lit(False) if least is None else fee >= least)
    return expr.otherwise(F.lit(True))


def claim_from_fee(nominal: Column) -> Column:
    """Sum claimed, estimated by inverting the fee schedule at the nominal fee."""
    expr = None
    for upper, fee_base, rate, claim_base in FEE_BANDS:
        value = (nominal - fee_base) / rate + claim_base
        if upper is None:
            expr = expr.otherwise(value)
        else:
            fits = (nominal - fee_base) <= (upper - fee_base)
            expr = F.when(fits, value) if expr is None else expr.when(fits, value)
    return F.when(nominal.isNotNull(), expr)


def award(k1: Column, k2: Column) -> Column:
    """Sum awarded by the tokens strictly between the two markers (0 when k2 is NULL)."""
    start = F.coalesce(k1, F.lit(-1))
    length = F.greatest(k2 - start - 1, F.lit(0))

    def contribution(t):
        subtotal = F.coalesce(first_amount(after_last(t, "计")), F.lit(0.0))
        summed = F.aggregate(amounts(t), F.lit(0.0), lambda acc, x: acc + x)
        return F.when(t.contains("计"), subtotal).otherwise(summed)

    section = F.when(k2.isNotNull(), F.slice(_tokens(), start + 2, length)).otherwise(
        F.array().cast("array<string>"))
    return F.aggregate(F.transform(section, contribution), F.lit(0.0), lambda acc, x: acc + x)


def win_rates(clause: Column, charged: Column, applies: Column) -> tuple[Column, Column]:
    """Plaintiff and defendant win percentages from how the court fee is shared."""
    nominal_seen = first_amount(after_last(clause, "受理费")).isNotNull()
    halved_seen = first_amount(after_last(clause, "减半")).isNotNull()
    has_amounts = clause.isNotNull() & (F.size(amounts(clause)) > 0) & nominal_seen & halved_seen
    both_named = clause.contains("被告") & clause.contains("原告")
    shares = F.filter(amounts(after_last(clause, "原告")), lambda a: a < charged)
    share = first(shares)
    lost = charged - share
    plaintiff_share = lost * 100 / charged
    capped = plaintiff_share > 100
    plaintiff = F.when(capped, F.lit(100.0)).otherwise(plaintiff_share)
    defendant = F.when(capped, F.lit(0.0)).otherwise((1 - lost / charged) * 100)
    by_plaintiff = clause.contains("由原告")
    ok = has_amounts & applies

    def rate(shared, when_plaintiff_pays, otherwise):
        return F.when(
            ok,
            F.when(both_named, F.when(share.isNotNull(), shared))
            .when(by_plaintiff, F.lit(when_plaintiff_pays))
            .otherwise(F.lit(otherwise)),
        )

    return rate(plaintiff, 0.0, 100.0), rate(defendant, 100.0, 0.0)


def support_rates(nominal: Column, claim: Column, awarded: Column, applies: Column,
                  k1: Column, k2: Column) -> tuple[Column, Column]:
    """Share of the claim awarded (capped at 100) and its complement."""
    capped = F.least(awarded, claim)
    ok = nominal.isNotNull() & applies & (k1.isNotNull() | k2.isNotNull())
    return F.when(ok, capped * 100 / claim), F.when(ok, (1 - capped / claim) * 100)


# --------------------------------------------------------------------------- records
def with_rule_inputs(docs: DataFrame) -> DataFrame:
    """Stage the values several rules share as columns, so each is computed once."""
    numbers = case_numbers()
    staged = docs.withColumn("case_numbers", numbers).withColumn("cause", cause())
    staged = staged.withColumn("k1", marker_position(RULING_MARKER)).withColumn(
        "k2", marker_position(INTEREST_MARKER))
    staged = staged.withColumn("_body_start", body_start()).withColumn("_defendant_at", defendant_position())
    staged = staged.withColumn("_agent_tokens", matching(AGENT))
    staged = staged.withColumn("fee_clause", fee_clause(F.col("k1")))
    staged = staged.withColumn("nominal_fee", nominal_fee(F.col("fee_clause")))
    staged = staged.withColumn("charged_fee", charged_fee(F.col("fee_clause"), F.col("nominal_fee")))
    staged = staged.withColumn("first_instance_civil", first_instance_civil(F.col("case_numbers")))
    staged = staged.withColumn("category", dispute_category(F.col("cause")))
    staged = staged.withColumn("eligible", eligible(F.col("category"), F.col("nominal_fee")))
    return staged


def case_records(docs: DataFrame, analysis_columns: bool = False) -> DataFrame:
    """One typed case record per tokenised judgment (columns ``RECORD_COLUMNS``).

    ``analysis_columns`` adds ``plaintiff_firms``, ``defendant_firms``,
    ``category`` and ``eligible`` for the corpus analyses.
    """
    s = with_rule_inputs(docs)
    applies = F.col("first_instance_civil") & F.col("eligible")
    s = s.withColumn("_award", award(F.col("k1"), F.col("k2")))
    s = s.withColumn("claim_amount", claim_from_fee(F.col("nominal_fee")))
    pw, dw = win_rates(F.col("fee_clause"), F.col("charged_fee"), applies)
    cs, ds = support_rates(F.col("nominal_fee"), F.col("claim_amount"), F.col("_award"), applies,
                           F.col("k1"), F.col("k2"))
    return s.select(
        "path",
        document_id(F.col("path")).alias("doc_id"),
        parties(PLAINTIFF, F.col("_body_start")).alias("plaintiffs"),
        parties(DEFENDANT, F.col("_body_start")).alias("defendants"),
        agents(False, F.col("_defendant_at")).alias("plaintiff_agents"),
        agents(True, F.col("_defendant_at")).alias("defendant_agents"),
        matching(PRESIDING_JUDGE).alias("presiding_judges"),
        matching(JUDGE).alias("judges"),
        matching(ACTING_JUDGE).alias("acting_judges"),
        matching(CLERK).alias("clerks"),
        law_firms().alias("law_firms"),
        matching(JUDGMENT_DATE).alias("judgment_dates"),
        "cause",
        "case_numbers",
        matching(COURT).alias("courts"),
        trial_level(F.col("case_numbers")).alias("trial_level"),
        pw.alias("plaintiff_win_pct"),
        dw.alias("defendant_win_pct"),
        cs.alias("claim_support_pct"),
        ds.alias("defence_success_pct"),
        "claim_amount",
        *([side_firms(False, F.col("_defendant_at")).alias("plaintiff_firms"),
           side_firms(True, F.col("_defendant_at")).alias("defendant_firms"),
           "category", "eligible"] if analysis_columns else []),
    )


def rejection_reason() -> Column:
    """'no_content' without the element, 'no_case_number' without a case number, else NULL."""
    return F.when(F.col(TOKENS).isNull(), F.lit("no_content")).when(
        ~F.exists(_tokens(), lambda t: full_match(t, CASE_NUMBER)), F.lit("no_case_number"))


def extract(pages: DataFrame, html: str = "html", element_id: str = "wenshu",
            analysis_columns: bool = False, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Case records and rejected pages (``path, reason``) of a table of ``path, html`` pages.

    ``materialize`` checkpoints the tokenised pages (far smaller than the
    HTML), for callers that use both results or write several outputs, so the
    Python parsing step runs once.
    """
    docs = tokenize_pages(pages.select("path", html), html, element_id).withColumn("_reason", rejection_reason())
    if materialize:
        docs = cut_lineage(docs.drop(html, "text"))
    records = case_records(docs.filter(F.col("_reason").isNull()), analysis_columns)
    rejected = docs.filter(F.col("_reason").isNotNull()).select("path", F.col("_reason").alias("reason"))
    return records, rejected


# --------------------------------------------------------------------------- report
def _report_value(name: str, how: str | None) -> Column:
    c = F.col(name)
    if how is None:
        text = c
    elif how == "%":
        text = F.concat(c.cast("string"), F.lit("%"))
    elif how == "number":
        text = c.cast("string")
    else:
        text = F.array_join(c, how)
    return F.coalesce(text, F.lit(""))


def report_line(records: DataFrame) -> Column:
    """The ';'-joined report line of a record, every '。' removed."""
    parts = [_report_value(name, how) for name, how in REPORT_FIELDS]
    return F.translate(F.concat_ws(";", *parts), "。", "")


def report_header() -> str:
    return ";".join(REPORT_HEADER)
