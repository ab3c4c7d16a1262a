"""Find licence notices in texts: word bigrams of each passage against those of known notices."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import read_documents

_GNU_HEADER = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation, "
    "either version {2} of the License, or (at your option) any later version."
)

# Usual notices of common licences, by SPDX identifier: short mentions, standard headers, and the
# passages by which a full text is known (its title where that has a paragraph of its own, or its grant).
NOTICES = {
    "AGPL-3.0-only": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "AGPL-3.0-or-later": [_GNU_HEADER.format("This program", "Affero General Public License", "3")],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0.", "Boost Software License - Version 1.0 - August 17th, 2003"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2.", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-2.0-or-later": [_GNU_HEADER.format("This program", "General Public License", "2")],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "GPL-3.0-or-later": [_GNU_HEADER.format("This program", "General Public License", "3")],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1-only": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-2.1-or-later": [_GNU_HEADER.format(x, "Lesser General Public License", "2.1") for x in ("This library", "This program")],
    "LGPL-3.0-only": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-3.0-or-later": [_GNU_HEADER.format(x, "Lesser General Public License", "3") for x in ("This library", "This program")],
    # No licence, but a statement that there is none.
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [
        "Released under the MIT License.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _bigrams(words: str) -> Column:
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b))


def _apart(kept: Column, new: Column) -> Column:
    """Add a passage to those kept, unless it overlaps one of them."""
    overlaps = F.exists(kept, lambda k: (k["first"] <= new["last"]) & (new["first"] <= k["last"]))
    return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(new)))


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, similarity: float = 0.8) -> DataFrame:
    """Licences named in ``docs``: ``doc_id``, ``license_id``, best ``similarity`` and number of ``passages``.

    A passage is any run of words, within a line or over several, whose word
    bigrams have a Dice coefficient of at least ``similarity`` with those of a
    notice, if it has the notice's numbers, above all its version, and no "not" that the notice lacks,
    within it or just before it.  Of passages that overlap, the most similar counts; among equals
    the longest, then the last by name.  A null or empty text names none; rows
    that share a ``doc_id`` count as one document.  ``notices`` are broadcast
    and compared one by one with texts that share a rare part of any, so they
    should number hundreds at most.
    """
    # A passage has at least this share of a notice's bigrams, and at most as many more; the margins are for rounding.
    share = similarity / (2 - similarity)
    reach = int(max((len(re.findall(r"[^\W_]+", t)) for texts in notices.values() for t in texts), default=0) / share) + 2
    known = docs.sparkSession.createDataFrame([(k, t) for k, texts in notices.items() for t in texts], "license_id string, notice string")
    known = known.select("license_id", _words(F.col("notice")).alias("words")).select("license_id", _bigrams("words").alias("all"))
    known = known.select("license_id", F.array_distinct("all").alias("notice"), (F.size("all") / share + 1).alias("most")).where("size(notice) > 0")
    known = known.withColumn("least", F.ceil(F.size("notice") * share - 1e-6).cast("int"))
    known = known.withColumn("numbers", F.filter("notice", lambda x: x.rlike(r"\p{N}")))
    # Each passage has one of these, as it lacks fewer; long bigrams are rare ones.
    by_length = F.reverse(F.array_sort(F.transform("notice", lambda x: F.struct(F.length(x).alias("length"), x.alias("bigram")))))
    rare = known.select(F.explode(F.slice(by_length, F.lit(1), F.size("notice") - F.col("least") + 1)["bigram"]).alias("x")).agg(F.collect_set("x").alias("rare"))

    texts = docs.where("text is not null").select("doc_id", _words(F.col("text")).alias("words")).select("doc_id", _bigrams("words").alias("bigrams"))
    texts = texts.join(F.broadcast(rare), F.arrays_overlap("bigrams", "rare")).select("doc_id", F.monotonically_increasing_id().alias("place"), "bigrams")
    # Blocks overlap, so that each passage lies whole in the block in whose first half it starts.
    cut = F.transform(F.sequence(F.lit(0), F.size("bigrams") - 1, F.lit(reach)), lambda i: F.struct(i.alias("offset"), F.slice("bigrams", i + 1, F.lit(2 * reach)).alias("block"), F.get("bigrams", i - 1).alias("before")))
    blocks = texts.select("doc_id", "place", F.explode(cut).alias("b")).select("doc_id", "place", "b.*")
    hits = F.filter(F.sequence(F.lit(0), F.size("block") - 1), lambda i: F.array_contains("notice", F.get("block", i)))
    alike = (F.size(F.array_intersect("block", "notice")) >= F.col("least")) & (F.size(F.array_except("numbers", "block")) == 0)
    near = blocks.join(F.broadcast(known), alike).withColumn("hits", hits)

    def passage(first: Column, last: Column) -> Column:
        run = F.slice("block", first + 1, last - first + 1)
        shared = F.size(F.array_intersect(run, "notice"))
        dice = shared * 2 / (F.size(F.array_distinct(run)) + F.size("notice"))
        denied = F.exists(F.array_except(F.concat(F.array(F.when(first > 0, F.get("block", first - 1)).otherwise(F.col("before"))), run), "notice"), lambda x: F.coalesce(x, F.lit("")).startswith("not "))
        dice = F.when((F.size(F.array_except("numbers", run)) > 0) | denied, 0.0).otherwise(dice)
        return F.struct(dice.alias("similarity"), shared.alias("shared"), F.col("license_id"), (F.col("offset") + first).alias("first"), (F.col("offset") + last).alias("last"))

    ends = lambda first: F.filter("hits", lambda last: (last - first + 1 >= F.col("least")) & (last - first + 1 <= F.col("most")))
    starts = F.filter("hits", lambda i: i < reach)
    best = F.transform(starts, lambda first: F.array_max(F.transform(ends(first), lambda last: passage(first, last))))
    found = near.select("doc_id", "place", F.explode(best).alias("passage")).where(F.col("passage.similarity") >= similarity)
    found = found.groupBy("doc_id", "place").agg(F.reverse(F.array_sort(F.collect_list("passage"))).alias("passages"))
    kept = F.aggregate("passages", F.slice("passages", 1, 1), _apart)
    return (
        found.select("doc_id", F.explode(kept).alias("best"))
        .groupBy("doc_id", "best.license_id")
        .agg(F.max("best.similarity").alias("similarity"), F.count("*").alias("passages"))
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document names."""
    return find_licenses(read_documents(spark, tables))
