import re

from tidemark.llm.license_scan import NOTICES, document_licenses, find_licenses


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def named(text, least=0.8):
    out = {}
    for passage in {*text.split("\n"), *re.split(r"\n\s*\n", text)}:
        own = bigrams(passage)
        best = max((2 * len(own & b) / (len(own) + len(b)), k) for k, texts in NOTICES.items() for b in map(bigrams, texts))
        if best[0] >= least:
            out[best[1]] = max(out.get(best[1], 0), best[0])
    return out


def test_odd_rows(spark):
    """Made-up texts around real notices: broken over lines, in capitals, one word changed, none at all."""
    bsd = NOTICES["BSD-3-Clause"][1].replace("binary ", "binary\n")
    texts = [None, "", "word", "no notice here\nat all", f"Intro\n\n{bsd}\n\nmore", "RELEASED under the MIT license!!\nLicensed under CC BY-NC 4.0", NOTICES["ISC"][0].replace("fee", "charge"), "Released under the MIT License. " * 2]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, words string, size int")
    got = {(r.doc_id, r.license_id): round(r.similarity, 9) for r in find_licenses(docs).collect()}
    # The last text has the whole notice twice on one line.
    assert got == {(i, k): round(v, 9) for i, t in enumerate(texts) for k, v in named(t or "").items()} | {(7, "MIT"): 1.0}
    assert {k for _, k in got} == {"BSD-3-Clause", "MIT", "CC-BY-NC-4.0", "ISC"}
    assert find_licenses(docs.limit(0)).count() == 0


def test_similarity_at_the_limit(spark):
    """The second text has two of the notice's three bigrams: exactly 0.8."""
    docs = spark.createDataFrame([(1, "Acme 2024. Released under the MIT License."), (2, "Released under MIT.")], "doc_id long, text string")
    notices = {"MIT": ["Released under the MIT License."], "short": ["Released under MIT License."]}
    assert {(r.doc_id, r.license_id, r.similarity) for r in find_licenses(docs, notices, 0.8).collect()} == {(1, "MIT", 1.0), (2, "short", 0.8)}


def test_notices_within_longer_lines(spark):
    """Made-up lines around real notices."""
    long = "Copyright 2024 Acme Inc. and contributors. Released under the MIT License. See LICENSE for details."
    texts = ["(c) 2024 Acme. Released under the MIT License.", long, "some words " * 200 + long * 2 + " Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0." + " more words" * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license_id, r.similarity, r.passages) for r in find_licenses(docs).collect()}
    assert got == {(0, "MIT", 1.0, 1), (1, "MIT", 1.0, 1), (2, "MIT", 1.0, 2), (2, "CC-BY-4.0", 1.0, 1), (2, "CC-BY-SA-4.0", 1.0, 1)}


def test_headers_and_full_texts(spark):
    """Openings of real licence texts and headers, broken over lines as usual."""
    header = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""
    texts = {
        "GPL-3.0-or-later": header.format("", 3),
        "GPL-2.0-or-later": header.format("", 2).replace("software:", "software;"),
        "AGPL-3.0-or-later": header.format("Affero ", 3),
        "LGPL-3.0-or-later": header.format("Lesser ", 3),
        "GPL-3.0-only": "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc.",
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
        "in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
        "copies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert sorted((r.doc_id, r.license_id) for r in find_licenses(docs).collect()) == sorted((k, k) for k in texts)


def test_given_documents(spark, tables):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    got = {(r.doc_id, r.license_id) for r in document_licenses(spark, tables).collect()}
    assert got == {(d, k) for d, t in texts.items() for k in named(t)}


def test_other_versions_and_denials_are_no_notice(spark):
    """Made-up lines that differ from a known notice in the version, or by a "not"."""
    texts = [
        "This work is licensed under the GNU General Public License, version 1.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 International License.",
        'Licensed under the Apache License, Version 1.1 (the "License"); you may not use this file except in compliance with the License.',
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.",
        "This work is not licensed under the GNU General Public License, version 2.",
        "word " * 500 + "This work is not licensed under the GNU General Public License, version 2.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.license_id) for r in find_licenses(docs).collect()} == {(6, "Apache-2.0")}
