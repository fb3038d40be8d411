"""Licences by notice, header and full text; the files are made up for these tests."""

from __future__ import annotations

import re

from fleetspark.llm import licences

GPL_HEADER = """/* tool.c
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }
"""


def test_usual_notices_headers_and_files(spark):
    full = dict(licences.full_texts())
    expected = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Some prose.\nLicensed under CC BY-SA 3.0.\nMore prose.": "CC-BY-SA-3.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "GNU GENERAL PUBLIC LICENSE": "GPL-1.0-or-later", "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "# SPDX-License-Identifier: ISC\nimport os": "ISC", GPL_HEADER: "GPL-2.0", "Ask for permission first.": None,
        "Copyright 2020 by the author": None}
    files = [(f"{i}.txt", text) for i, text in enumerate(expected)]
    names = ["BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-3.0", "Apache-2.0"]
    files += [(f"{name}/LICENSE", full[name].replace("<year>", "2021").replace("<copyright holders>", "A. Writer")) for name in names]
    found = {r.path: r.licence for r in licences.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {text: found[path] for path, text in files[:len(expected)]} == expected
    assert [found[f"{name}/LICENSE"] for name in names] == names


def test_documents_inherit_from_the_licence_text_of_their_source(spark, tmp_path):
    """The sources and documents are made up for this test."""
    full = {name: text.replace("<year>", "2021").replace("<copyright holders>", "A. Writer") for name, text in licences.full_texts()}
    assert all(re.search(licences.HAS_TERMS, text) for text in full.values())
    rows = [(1, "tools", full["MIT"]), (2, "tools", "A plain text."), (3, "tools", "Prose.\nReleased under the ISC License."),
            (4, "tools/docs", "A guide."), (5, "mixed", full["MIT"]), (6, "mixed", full["GPL-3.0"]), (7, "mixed", "A plain text."),
            (8, None, full["MIT"]), (9, None, "A plain text."), (10, "other", None)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: (r.path, r.licence, r.inherited_from) for r in licences.document_licences_at(spark, str(tmp_path)).collect()}
    assert found == {
        1: ("tools/1", "MIT", None), 2: ("tools/2", "MIT", "tools"), 3: ("tools/3", "ISC", None), 4: ("tools/docs/4", "MIT", "tools"),
        5: ("mixed/5", "MIT", None), 6: ("mixed/6", "GPL-3.0", None), 7: ("mixed/7", None, None), 8: ("8", "MIT", None),
        9: ("9", None, None), 10: ("other/10", None, None)}
