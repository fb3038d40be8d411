"""Claim check: every figure that a report states must occur in the evidence it was given.

A text is read word by word.  A word is a figure if it is a number of two digits or more,
perhaps with a sign before it and a unit after it.  Dates, times, ranges and ids are words of
other shapes, and single digits count as prose.  Figures are compared by value, so 16.70 in
a report is supported by 16.7.  The report must also discuss as many causes as were found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.sources import Tables

BETWEEN_WORDS = r"""[\s,;()\[\]{}"'“”„!?=≈~–—]+"""
UNIT = r"(?:%|\p{L}*(?:/\p{L}+)?)"
FIGURE = rf"^[+-]?(\d+(?:\.\d+)?){UNIT}[.:]*$"


def figures(text: Column, digits: int = 2) -> Column:
    """Distinct figures written with so many digits at least, without zeros that don't change their value."""
    in_groups = F.regexp_replace(text, r"(?<=\d),(?=\d{3}(?!\d))", "")
    numbers = F.transform(F.split(in_groups, BETWEEN_WORDS), lambda word: F.regexp_extract(word, FIGURE, 1))
    told = F.filter(numbers, lambda n: F.length(F.translate(n, ".", "")) >= digits)
    plain = F.transform(told, lambda n: F.regexp_replace(F.regexp_replace(n, r"(\.\d*?)0+$", "$1"), r"^0+(?=\d)|\.$", ""))
    return F.array_distinct(plain)


def evidence_figures(evidence: Column) -> Column:
    """Figures anywhere in a JSON document, in its numbers as well as its texts."""
    values = F.regexp_replace(evidence, r'"\s*:|,', " ")  # names end, and lists never group digits
    return figures(values, digits=1)


def claim_check(reports: DataFrame, causes: str = "causes") -> DataFrame:
    """Per report: figures stated, those missing from the evidence, and the cause-count verdict.

    ``reports`` has ``report`` (prose), ``cause_texts`` (array, one entry per cause discussed) and
    ``evidence`` (a struct or JSON text) with a list named by ``causes``, which may be missing.
    All other columns are kept.
    """
    evidence = F.col("evidence") if dict(reports.dtypes)["evidence"] == "string" else F.to_json("evidence")
    found = F.coalesce(F.json_array_length(F.get_json_object(evidence, f"$.{causes}")), F.lit(0))
    discussed = F.coalesce(F.size("cause_texts"), F.lit(0))
    about = [c for c in reports.columns if c not in ("report", "cause_texts", "evidence")]
    checked = reports.select(
        *about, F.array_sort(figures(F.concat_ws("\n", "report", "cause_texts"))).alias("stated_numbers"),
        evidence_figures(evidence).alias("_known"), (found == discussed).alias("cause_count_ok"))
    unsupported = F.array_except("stated_numbers", F.coalesce("_known", F.array().cast("array<string>")))
    return checked.select(*about, "stated_numbers", unsupported.alias("unsupported_numbers"), "cause_count_ok").withColumn(
        "passed", (F.size("unsupported_numbers") == 0) & F.col("cause_count_ok"))


def claim_check_at(spark, root: str) -> DataFrame:
    reports = Tables(spark, root).reports
    prose = F.concat_ws("\n", "what_changed", "summary", "action", "limitations")
    return claim_check(reports.select("report_id", "tenant_id", "machine_id", prose.alias("report"),
                                      F.col("causes").alias("cause_texts"), "evidence"), "root_causes")
