"""Answers to every question put to the fleet assistant, in one batch, with an audit trail.

A question about one machine gets that machine's risk, causes, recommendation and cited passages;
one about the fleet gets the machines that need attention.  All others are refusals.  Machines are
investigated once, however many questions name them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators.documents import Corpus
from fleetspark.operators.questions import question_targets
from fleetspark.operators.retrieval import LexicalIndex, evidence_retrieval
from fleetspark.operators.risk import Evidence, fleet_investigation
from fleetspark.plans.storage import run_dir, write_table
from fleetspark.session import materialize
from fleetspark.sources import Tables

TM = ["tenant_id", "machine_id"]


def cited(hits: DataFrame, key: list[str], index: LexicalIndex) -> DataFrame:
    """``key`` and ``citations``: the sources of the hits, each once, in order of its first rank."""
    sources = hits.join(index.chunks.select("tenant_id", "chunk_id", "citation"), ["tenant_id", "chunk_id"])
    first = sources.groupBy(*key, "citation").agg(F.min("rank").alias("rank"))
    ranked = F.array_sort(F.collect_list(F.struct("rank", "citation")))
    return first.groupBy(*key).agg(F.transform(ranked, lambda c: c["citation"]).alias("citations"))


def question_citations(asked: DataFrame, index: LexicalIndex, floors: DataFrame) -> DataFrame:
    """Citations found by a question's own words, first with the machine's id and else without."""
    named = asked.select("question_id", "tenant_id", F.concat_ws(" ", "machine_id", "question").alias("text"))
    first = materialize(index.search(named, ["question_id"], floors))
    rest = asked.join(first.select("question_id"), "question_id", "left_anti")
    second = index.search(rest.select("question_id", "tenant_id", F.col("question").alias("text")), ["question_id"], floors)
    return cited(first.unionByName(second), ["question_id"], index)


def question_answers(t: Tables) -> DataFrame:
    """One row per question: verdict, target, and what is known about it."""
    ev = Evidence(t)
    causes = materialize(ev.causes)
    index = LexicalIndex(Corpus(t.maint_docs).chunks)
    floors = ev.calibration.select("tenant_id", "coverage_floor")
    targets = materialize(question_targets(t.questions, t.tenant_settings, ev.detection.machines))
    known = materialize(fleet_investigation(ev, targets).select(*TM, "risk_level", "recommendation", "causes", "fleet_rank"))
    by_machine = cited(evidence_retrieval(causes, index, ev.calibration), TM, index)

    asked = (targets.where("verdict = 'machine'").select("question_id", "tenant_id", F.col("target").alias("machine_id"))
             .join(known.drop("fleet_rank"), TM).join(t.questions.select("question_id", "question"), "question_id"))
    without = asked.join(causes.select(*TM).distinct(), TM, "left_anti")
    by_question = question_citations(without, index, floors)
    about_one = (asked.join(by_machine, TM, "left")
                 .join(by_question.withColumnRenamed("citations", "own"), "question_id", "left")
                 .select("question_id", F.array("machine_id").alias("machines"), "risk_level", "causes",
                         F.coalesce("citations", "own").alias("citations"), "recommendation"))
    flagged = known.where("risk_level != 'LOW'").groupBy("tenant_id").agg(
        F.array_sort(F.collect_list(F.struct("fleet_rank", "machine_id"))).alias("fleet"))
    answers = targets.join(about_one, "question_id", "left").join(flagged, "tenant_id", "left")
    fleet = F.when(F.col("verdict") == "fleet", F.transform("fleet", lambda m: m["machine_id"]))

    def filled(*values: Column | str) -> Column:
        return F.coalesce(*values, F.array().cast("array<string>"))

    return answers.select("question_id", "tenant_id", "verdict", "target", filled("machines", fleet).alias("machines"),
                          "risk_level", filled("causes").alias("causes"), filled("citations").alias("citations"),
                          "recommendation")


def answer_questions(spark: SparkSession, t: Tables, out_root: str | None = None) -> DataFrame:
    """Write all answers by tenant, with an audit table of answered and a list of refused questions."""
    answers = materialize(question_answers(t))
    base = out_root or run_dir(spark, "question_answers")
    write_table(answers, os.path.join(base, "answers"), ["tenant_id"], ["question_id"])
    answered = (F.col("verdict") == "fleet") | (F.size("machines") > 0)
    log = answers.join(t.questions.select("question_id", "question", "asked_at"), "question_id")
    write_table(log.where(answered).select("question_id", "tenant_id", F.col("target").alias("machine_id"), "verdict",
                                           "risk_level", "question", "asked_at"), os.path.join(base, "audit"))
    write_table(log.where(~answered).select("question_id", "tenant_id", "verdict", "question", "asked_at"),
                os.path.join(base, "refused"))
    return answers


# --- entry points over a folder of input tables -------------------------------------------

def question_answers_at(spark, root: str) -> DataFrame:
    return answer_questions(spark, Tables(spark, root))
