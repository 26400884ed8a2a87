"""Licence families are told apart, and mere talk of licences is not one."""

from __future__ import annotations

import os
import textwrap

from lumenlake.llm.licences import document_licences, licence_statements

STATED = {
    "Released under the MIT License.": "mit", "MIT License: Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache", "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Licensed under CC BY 4.0": "cc-by", "(Licensed under CC BY-SA 4.0)": "cc-by-sa",
    "Licensed under the GNU Affero General Public License version 3": "agpl", "Subject to the terms of the Mozilla Public License, Version 2.0, see below": "mpl",
    "He lost his driving license in May.": "unknown", "Copyright 2024, all rights reserved.": "unknown", "Released under licence to nobody.": "unknown",
}

#: Headers as the licences' publishers word them.
GNU = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
HEADERS = [
    (GNU.format("program", "", "2"), "gpl"), (GNU.format("program", "", "3"), "gpl"), (GNU.format("library", "Lesser ", "2.1"), "lgpl"),
    (GNU.format("library", "Library ", "2"), "lgpl"), (GNU.format("program", "Lesser ", "3"), "lgpl"), (GNU.format("program", "Affero ", "3"), "agpl"),
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.', "apache"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", "bsd"),
    ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software', "mit"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa"),
    ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "cc0"),
]


def test_published_headers_wrapped_or_not(spark):
    ways = [lambda t: t, lambda t: textwrap.fill(t, 72), lambda t: textwrap.fill(t, 50, initial_indent=" * ", subsequent_indent=" * "),
            lambda t: "\n".join(f"call{i}(value{i}, other{i})" for i in range(100)) + "\n" + textwrap.fill(t, 72)]
    docs = spark.createDataFrame([(i * 10 + k, way(t)) for i, (t, _) in enumerate(HEADERS) for k, way in enumerate(ways)], "doc_id long, text string")
    rows = licence_statements(docs).collect()
    assert sorted((r.doc_id, r.family) for r in rows) == [(i * 10 + k, family) for i, (_, family) in enumerate(HEADERS) for k in range(len(ways))]


def test_statements_on_lines_of_their_own_stay_apart(spark):
    text = "Code\nReleased under the MIT License\nLicensed under CC BY 4.0\nText and pictures were released by us under the GPL, version 2.\nLicensed under the MPL 2.0"
    rows = licence_statements(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.paragraph, r.family) for r in rows][:2] == [(1, "mit"), (2, "cc-by")] and (rows[-1].paragraph, rows[-1].family) == (4, "mpl")


def test_families(spark):
    texts = [None, "", "No such statement here.\nNor here.", "\n\n".join(["filler"] * 20_000) + "\nReleased under the MIT License.", *STATED]
    docs = spark.createDataFrame([(i, t, "clash", "x") for i, t in enumerate(texts)], "doc_id long, text string, words string, features string")
    rows = licence_statements(docs).collect()
    assert {r.text: r.family for r in rows} == STATED
    assert [(r.doc_id, r.paragraph) for r in rows if r.doc_id < 4] == [(3, 39_999)]
    assert licence_statements(docs.limit(0)).count() == 0


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    wanted = {"MIT": "mit", "Apache": "apache", "GNU General": "gpl", "BY-NC": "cc-by-nc"}
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("text").collect()
    lines = [line for r in texts for line in r.text.split("\n") if "icense" in line]
    rows = document_licences(spark, folder).collect()
    assert len(rows) == len(lines) > 0
    assert all(r.family == next(f for k, f in wanted.items() if k in r.text) for r in rows)


def test_long_paragraphs_and_version_numbers(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    docs = spark.createDataFrame([(1, "license " + "1." * 100_000 + "1"), (2, "the quick license of words goes on,\n" * 10_000 + notice)], "doc_id long, text string")
    assert {r.doc_id for r in licence_statements(docs).collect()} == {1, 2}
