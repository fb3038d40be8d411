"""Choice of training texts for language identification; all texts are made up for these tests."""

from __future__ import annotations

from fleetspark.llm import langid


def test_every_language_is_in_the_sample_without_copies(spark):
    rows = [(f"common text {i}", "aa") for i in range(3000)] + [("one text many times", "aa")] * 3000
    rows += [(f"rare text {i}", "bb") for i in range(10)]
    table = spark.createDataFrame(rows, "text string, lang string")
    sample = langid.labelled_sample(table, max_rows=50)
    assert len(sample) == 50 and not sample.duplicated().any()
    assert (sample["lang"] == "bb").sum() == 10
    assert langid.labelled_sample(table)["lang"].value_counts().to_dict() == {"aa": 1000, "bb": 10}
