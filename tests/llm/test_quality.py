"""Which documents the quality model may judge; all texts are made up for these tests."""

from __future__ import annotations

import random

from fleetspark.llm import quality


def test_languages_without_trusted_text_are_kept(spark):
    rng = random.Random(9)
    good = [(i, " ".join(rng.choices("the cat sat on a mat and saw".split(), k=40)), "en") for i in range(60)]
    greek = "η γάτα κάθισε στο χαλί και είδε " * 5
    noise = "@@!! ## %% XQ!! ZZ&&& " * 9
    table = spark.createDataFrame([*good, (90, greek, "el"), (91, noise, "en"), (92, noise, None)],
                                  "doc_id long, text string, lang string")
    found = {r.document.doc_id: r.accepted for r in quality.classify(table, table.where("doc_id < 40")).collect()}
    assert sorted(i for i, accepted in found.items() if not accepted) == [91, 92] and len(found) == 63
