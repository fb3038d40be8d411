"""Licence scan: TF-IDF cosine to known notices, then inheritance along directories.

Licence files and the comments that open a file are compared as wholes with notices and full
licence texts, then every paragraph and every line that names a licence term.  The file's
licence is the best match at or above the threshold among the largest of these parts that
have one, as only larger parts tell a version or a clause more.  A file without one takes the
licence of the nearest directory above it that holds a licence file.  Among documents, which have
no file names, a text that is a full licence is the licence file of its source.

Defined cases: a null or empty text has no licence of its own; ties go to the licence that
sorts first; a GNU licence named without a version is any version of it; several licence files in one directory count as the best-scoring one; a null
path inherits nothing; repeated rows get equal results.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.session import materialize

# Short notices by SPDX id.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License"),
    ("GPL-1.0-or-later", "GNU General Public License"),
    ("GPL-1.0-or-later", "it under the terms of the GNU General Public License as published by"),
    ("LGPL-2.0-or-later", "GNU Lesser General Public License"),
    ("LGPL-2.0-or-later", "it under the terms of the GNU Lesser General Public License as published by"),
    ("ISC", "Released under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC0-1.0", "This work is released under CC0 1.0 Universal Public Domain Dedication"),
]
GNU = [("GPL-2.0", "", "2", "June 1991"), ("GPL-3.0", "", "3", "29 June 2007"), ("AGPL-3.0", "Affero ", "3", "19 November 2007"),
       ("LGPL-2.1", "Lesser ", "2.1", "February 1999"), ("LGPL-3.0", "Lesser ", "3", "29 June 2007")]
for _id, _kind, _version, _date in GNU:
    _name = f"GNU {_kind}General Public License"
    NOTICES += [(_id, f"This work is licensed under the {_name}, version {_version}"), (_id, f"{_name} Version {_version}, {_date}"),
                (_id, f"This program is free software: you can redistribute it and/or modify it under the terms of the {_name} as "
                      f"published by the Free Software Foundation, either version {_version} of the License, or (at your option) "
                      "any later version.")]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _code, _name in CREATIVE_COMMONS.items():
    for _version, _scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        NOTICES += [(f"CC-{_code}-{_version}", text) for text in (
            f"Licensed under CC {_code} {_version}", f"Creative Commons {_name} {_version} {_scope} Public License",
            f"This work is licensed under a Creative Commons {_name} {_version} {_scope} License")]
NOTICES += [(_id, f"SPDX-License-Identifier: {_id}") for _id in sorted({n for n, _ in NOTICES})]
NAMES_A_LICENCE = r"(?i)licen[cs]e|permission|redistribution|copyright"
HAS_TERMS = r"(?i)warrant|conditions"  # as every full text has
COMMENT = r"^\s*(#|//|--|;|%|\*|$)"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def full_texts() -> list[tuple[str, str]]:
    """Full licence texts by SPDX id."""
    files = sorted((resources.files("fleetspark.llm") / "licence_texts").iterdir(), key=lambda f: f.name)
    full = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt")]
    # The Affero licence is version 3 of the GPL under its own name, but for one section.
    return full + [("AGPL-3.0", text.replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL"))
                   for name, text in full if name == "GPL-3.0"]


def notice_weights(spark: SparkSession) -> DataFrame:
    """Unit-length TF-IDF vectors of notices and full texts: ``licence``, ``notice``, ``term``, ``idf``, ``weight``.

    Full texts have negative numbers as ``notice``.
    """
    known = [(i, *n) for i, n in enumerate(NOTICES)] + [(-i, *n) for i, n in enumerate(full_texts(), 1)]
    rows = spark.createDataFrame(known, "notice int, licence string, text string")
    terms = rows.select("notice", "licence", F.explode(_terms(F.col("text"))).alias("term")).groupBy(
        "notice", "licence", "term").agg((1 + F.log(F.count("*"))).alias("tf"))
    idf = terms.groupBy("term").agg((1 + F.log(F.lit(len(known)) / F.count("*"))).alias("idf"))
    terms = terms.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    norm = terms.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return terms.join(norm, "notice").select("licence", "notice", "term", "idf", (F.col("w") / F.col("norm")).alias("weight"))


def own_licences(files: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Best match per distinct part of a text that names a licence: ``line`` (its hash), ``whole``, ``licence``, ``score``.

    Only whole files and opening comments are compared with full texts, which are much like any long prose.
    """
    notices = materialize(notice_weights(files.sparkSession))
    lines = files.select(F.explode(licence_parts(F.col("path"), F.col("text"))).alias("part")).select("part.line", (F.col("part.size") == 3).alias("whole")).distinct()
    terms = (lines.select(F.xxhash64("line").alias("line"), "whole", F.explode(_terms(F.col("line"))).alias("term"))
             .groupBy("line", "whole", "term").agg((1 + F.log(F.count("*"))).alias("tf"))
             .join(notices.select("term", "idf").distinct(), "term", "left")
             .withColumn("w", F.col("tf") * F.coalesce("idf", F.lit(1.0))))
    norm = terms.groupBy("line", "whole").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    cosine = (terms.join(notices.drop("idf"), "term").where("whole or notice >= 0").groupBy("line", "whole", "notice", "licence")
              .agg(F.sum(F.col("w") * F.col("weight")).alias("dot")).join(norm, ["line", "whole"])
              .withColumn("score", F.least(F.col("dot") / F.col("norm"), F.lit(1.0))).where(F.col("score") >= threshold))
    best = F.min(F.struct((-F.col("score")).alias("s"), "licence")).alias("b")
    return cosine.groupBy("line", "whole").agg(best).select("line", "whole", "b.licence", (-F.col("b.s")).alias("score"))


def licence_parts(path: Column, text: Column) -> Column:
    """Parts of a text that name a licence, as (``size``, ``line``): 3 a whole file or its opening comment, 2 a
    paragraph, 1 a line."""
    lines = F.split(text, r"\r?\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(COMMENT)), False)
    opening = F.array_join(F.when(code > 0, F.slice(lines, 1, F.greatest(code - 1, F.lit(0)).cast("int"))).otherwise(F.array()), "\n")
    whole = F.when(path.rlike(LICENCE_FILE), text).when(
        text.rlike(r"^\s*/\*"), F.regexp_extract(text, r"(?s)^\s*/\*.*?\*/", 0)).otherwise(opening)
    paragraphs = F.split(text, r"\n[^\p{L}\p{N}]*\n")

    def sized(size: int, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda part: part.rlike(NAMES_A_LICENCE)),
                           lambda part: F.struct(F.lit(size).alias("size"), part.alias("line")))

    return F.when(text.rlike(NAMES_A_LICENCE), F.concat(sized(3, F.array(whole)), sized(2, paragraphs), sized(1, lines)))


def scan(files: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Licence of every distinct ``path`` and text hash: ``licence``, ``score``, ``inherited_from``."""
    keyed = files.select("path", F.xxhash64("text").alias("text_hash"), "text")
    matches = materialize(own_licences(files, threshold))
    best = F.min(F.struct((-F.col("score")).alias("s"), "licence")).alias("b")
    first = F.struct((-F.col("size")).alias("z"), (-F.col("score")).alias("s"), "licence")
    own = (keyed.select("path", "text_hash", F.explode_outer(licence_parts(F.col("path"), F.col("text"))).alias("part"))
           .select("path", "text_hash", "part.size", F.xxhash64("part.line").alias("line"), (F.col("part.size") == 3).alias("whole"))
           .join(matches, ["line", "whole"], "left").groupBy("path", "text_hash")
           .agg(F.min(F.when(F.col("score").isNotNull(), first)).alias("b"))
           .select("path", "text_hash", "b.licence", (-F.col("b.s")).alias("score")))
    own = materialize(own)  # read three times below
    parent = F.regexp_replace("path", r"/?[^/]*$", "")
    holders = (own.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull())
               .groupBy(parent.alias("folder")).agg(best)
               .select("folder", F.col("b.licence").alias("above"), (-F.col("b.s")).alias("above_score")))
    parts = F.split(parent, "/")
    folders = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)),
                                                      lambda i: F.array_join(F.slice(parts, 1, i), "/")))
    nearest = (own.where("licence is null and path is not null").select("path").distinct()
               .select("path", F.explode(F.array_distinct(folders)).alias("folder")).join(holders, "folder")
               .groupBy("path").agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "above", "above_score")).alias("n")))
    return own.join(nearest, "path", "left").select(
        "path", "text_hash", F.coalesce("licence", "n.above").alias("licence"),
        F.coalesce("score", "n.above_score").alias("score"),
        F.when(F.col("licence").isNull(), F.col("n.folder")).alias("inherited_from"))


def licence_documents(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Documents that serve as the licence file of their ``source``: ``source``, ``text_hash``.

    Documents have no file names, so these are texts that are a full licence and little else.  Where a source
    holds the texts of several licences, it is a collection of them and none covers its other documents.
    """
    worded = materialize(docs.where(F.col("text").rlike(NAMES_A_LICENCE) & F.col("text").rlike(HAS_TERMS)).select("source", "text"))
    known = (own_licences(worded.select(F.lit("LICENSE").alias("path"), "text"), threshold).where("whole")
             .select(F.col("line").alias("text_hash"), F.col("licence").alias("found")))
    held = materialize(worded.where("source <> ''").select("source", F.xxhash64("text").alias("text_hash")).distinct()
                       .join(known, "text_hash"))
    single = held.groupBy("source").agg(F.min("found").alias("a"), F.max("found").alias("b")).where("a = b")
    return materialize(held.join(single, "source", "left_semi").select("source", "text_hash"))


def document_licences_at(spark: SparkSession, root: str) -> DataFrame:
    """The licence of every document, its source taken as the directory it lies in."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "source", "text")
    holders = licence_documents(docs).withColumn("holds", F.lit(True))
    path = F.concat_ws("/", "source", F.col("doc_id").cast("string"))
    files = (docs.withColumn("text_hash", F.xxhash64("text")).join(holders, ["source", "text_hash"], "left")
             .withColumn("file", F.when(F.col("holds"), F.concat("source", F.lit("/LICENSE"))).otherwise(path)))
    found = scan(files.select(F.col("file").alias("path"), "text")).withColumnRenamed("path", "file")
    return (files.select("doc_id", path.alias("path"), "file", "text_hash")
            .join(found, ["file", "text_hash"], "left").drop("file", "text_hash"))
