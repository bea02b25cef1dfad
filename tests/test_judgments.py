"""Judgment extraction on small pages built here (all names and courts are made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.html_text import text_of_element
from tidewater.operators import judgments as J
from tidewater.plans import judgments as plans

WS = "　"
BASE_LINES = [
    "甲公司与李某买卖合同纠纷一审民事判决书",
    "某市某区人民法院",
    "（2014）某民一（民）初字第12号",
    "原告甲公司，住所地某市。",
    "委托代理人王某，某某律师事务所律师。",
    "被告李某，男，1970年生。",
    "委托代理人赵某。",
    "原告甲公司诉被告李某买卖合同纠纷一案，本院已审理终结。",
    "依照有关规定，判决如下：",
    "一、被告李某支付货款40，000元及违约金10，000元；",
    "如果未按本判决指定的期间履行义务，应加倍支付利息。",
    "案件受理费2，250元，减半收取1，125元，由原告负担225元，被告负担900元。",
    f"审{WS}判{WS}长{WS}周某",
    f"审{WS}判{WS}员{WS}吴某",
    f"代理审判员{WS}郑某",
    "二〇一四年三月五日",
    f"书{WS}记{WS}员{WS}孙某",
]


def page(lines, wrap=True):
    body = "".join(f"<p>{line}</p>" for line in lines)
    return f'<html><body><div id="wenshu">{body}</div></body></html>' if wrap else f"<html>{body}</html>"


def records_of(spark, pages):
    df = spark.createDataFrame(pages, "path string, html string")
    records, rejected = J.extract(df)
    return {r["path"]: r for r in records.collect()}, {r["path"]: r["reason"] for r in rejected.collect()}


def test_element_text_rules():
    html = ('<html><script>var a="</p>"</script><div id="wenshu"><P>a  b<p>c&nbsp;d<br>e'
            '<script>x</p>y</script>f</div><p>outside</p>')
    assert text_of_element(html, "wenshu") == "a b c d e f"
    assert text_of_element('<div id="wenshu"></div>', "wenshu") == ""
    assert text_of_element('<div id="Wenshu">x</div>', "wenshu") is None
    assert text_of_element(f'<div id="wenshu"><p>审{WS}判{WS}长{WS}某</p></div>', "wenshu") == f"审{WS}判{WS}长{WS}某"


def test_worked_example(spark):
    recs, rejected = records_of(spark, [("/x/batch01/t20013_231231.htm", page(BASE_LINES))])
    assert rejected == {}
    r = recs["/x/batch01/t20013_231231.htm"]
    assert r["doc_id"] == "t20013_231231"
    assert r["plaintiffs"] == ["原告甲公司"]
    assert r["defendants"] == ["被告李某"]
    assert r["plaintiff_agents"] == ["委托代理人王某"]
    assert r["defendant_agents"] == ["委托代理人赵某。"]
    assert r["law_firms"] == ["某某律师事务所律师。"]
    assert r["cause"] == "甲公司与李某买卖合同纠纷"
    assert r["trial_level"] == "一审"
    assert r["courts"] == [BASE_LINES[1]]
    assert r["case_numbers"] == [BASE_LINES[2]]
    assert r["presiding_judges"] == [BASE_LINES[12]]
    assert r["judges"] == [BASE_LINES[13]]
    assert r["acting_judges"] == [BASE_LINES[14]]
    assert r["judgment_dates"] == [BASE_LINES[15]]
    assert r["clerks"] == [BASE_LINES[16]]
    assert round(r["plaintiff_win_pct"], 6) == 80.0
    assert round(r["defendant_win_pct"], 6) == 20.0
    assert r["claim_amount"] == 100000.0
    assert r["claim_support_pct"] == 50.0
    assert r["defence_success_pct"] == 50.0


def variant(index, line):
    lines = list(BASE_LINES)
    if line is None:
        del lines[index]
    else:
        lines[index] = line
    return lines


@pytest.mark.parametrize(
    "lines, expected",
    [
        (variant(2, "（2014）某民初字第12号"), (None, None, None, None, 100000.0)),
        (variant(0, "甲公司与李某劳动合同纠纷一审民事判决书"), (None, None, None, None, 100000.0)),
        (variant(11, "案件受理费2，250元，由原告负担。"), (0.0, 100.0, 50.0, 50.0, 100000.0)),
        (variant(11, "案件受理费2，250元，由被告负担。"), (100.0, 0.0, 50.0, 50.0, 100000.0)),
        (variant(9, "一、被告李某支付货款40，000元及违约金10，000元，合计50，000元；"), (80.0, 20.0, 50.0, 50.0, 100000.0)),
        (variant(9, "一、被告李某支付货款40，000元及违约金10，000元，利息另行计算；"), (80.0, 20.0, 0.0, 100.0, 100000.0)),
        (variant(10, None), (80.0, 20.0, 0.0, 100.0, 100000.0)),
        (variant(11, None), (None, None, None, None, None)),
    ],
)
def test_outcome_variants(spark, lines, expected):
    recs, _ = records_of(spark, [("/x/t1_1.htm", page(lines))])
    r = recs["/x/t1_1.htm"]
    got = tuple(None if r[c] is None else round(r[c], 6) for c in
                ["plaintiff_win_pct", "defendant_win_pct", "claim_support_pct", "defence_success_pct", "claim_amount"])
    assert got == expected


def test_rejections(spark):
    pages = [
        ("/a/t1_1.htm", page(variant(2, None))),
        ("/a/t2_2.htm", page(BASE_LINES, wrap=False)),
        ("/a/t3_3.htm", '<html><div id="wenshu"></div></html>'),
        ("/a/t4_4.htm", page(BASE_LINES)),
    ]
    recs, rejected = records_of(spark, pages)
    assert rejected == {"/a/t1_1.htm": "no_case_number", "/a/t2_2.htm": "no_content", "/a/t3_3.htm": "no_case_number"}
    assert set(recs) == {"/a/t4_4.htm"}


def test_amounts_and_document_ids(spark):
    df = spark.createDataFrame(
        [("案件受理费2，250元，4万元，5元，1,200元，40000.00元",)], "t string")
    assert df.select(J.amounts(F.col("t"))).first()[0] == [2250.0, 200.0, 40000.0]
    paths = spark.createDataFrame(
        [("/landing/t1/batch/t20013_231231.htm",), ("/x/doc_1.htm",), ("/x/t20120119_41.html",)], "p string")
    ids = [r[0] for r in paths.select(J.document_id(F.col("p"))).collect()]
    assert ids == ["t20013_231231", None, "t20120119_41"]


def test_report_line_layout(spark):
    recs = spark.createDataFrame([("/x/t20013_231231.htm", page(BASE_LINES))], "path string, html string")
    records, _ = J.extract(recs)
    line = records.select(J.report_line(records)).first()[0]
    fields = line.split(";")
    assert len(fields) == 20
    assert "。" not in line
    assert fields[0] == "t20013_231231" and fields[14] == "一审"
    assert fields[15] == "80.0%" and fields[19] == "100000.0"
    assert J.report_header().count(";") == 19


def test_corpus_analyses_count_each_case_once(spark, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    rows = [("/a/batch01/t20013_1.htm", page(BASE_LINES)), ("/a/batch02/t20013_1.htm", page(BASE_LINES)),
            ("/a/batch01/t20013_2.htm", page(variant(11, "案件受理费2，250元，由被告负担。")))]
    spark.createDataFrame(rows, "path string, html string").write.parquet(str(folder / "judgment_pages.parquet"))
    firms = {(r["law_firm"], r["side"]): r for r in plans.law_firm_win_rates(spark, str(folder)).collect()}
    r = firms[("某某律师事务所律师", "plaintiff")]
    assert (r["cases"], r["rated_cases"]) == (2, 2)
    assert round(r["avg_win_pct"], 6) == 90.0
    dup = plans.duplicate_judgments(spark, str(folder)).collect()
    assert [(d["doc_id"], d["pages"], d["distinct_html"]) for d in dup] == [("t20013_1", 2, 1)]
    years = plans.yearly_case_counts(spark, str(folder)).collect()
    assert [(y["year"], y["trial_level"], y["cases"]) for y in years] == [(2014, "一审", 2)]


def test_pages_are_parsed_once_and_in_small_batches(spark, capsys):
    """Parsing every page again for a filter on its text doubles the time; Arrow batches hold thousands of whole pages."""
    pages = spark.createDataFrame([("t1.htm", "<p id='wenshu'>made up</p>")], "path string, html string")
    records, _ = J.extract(pages)
    records.select("claim_amount").explain()
    plan = capsys.readouterr().out
    assert plan.count("BatchEvalPython") == 1 and "ArrowEvalPython" not in plan
