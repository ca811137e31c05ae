"""License notices in documents, with built-in Spark functions only.

Texts and notices are compared as sets of five-word shingles; a notice of fewer words
is one shingle of its own length, and is found only word for word.  Overlapping
windows as long as a notice slide over each text; a window that agrees with a
notice on a band of MinHash values is a candidate, and the share of the
notice's shingles that the window holds decides.  A notice lies inside some
window by at least nine tenths of its shingles.  Sets that share four fifths of
them have a similarity of two thirds or more; with 24 bands of two values such a
pair meets in some band with a probability above 0.999999.

A window can agree with a notice only if it holds the notice's minimum
shingle, so windows without any are never built.  That leaves out most texts
before the costly part, and changes no result.

A changed word costs up to five shingles.  Notices of about 40 words and more are found
with one changed word anywhere, shorter ones where it costs few shingles.

Defined cases: a NULL or empty text, or one shorter than the shingles of a notice,
does not hold it; rows that repeat a ``doc_id`` give one result; other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BANDS = 24
ROWS = 2
CONTAINED_FROM = 0.8
SHINGLE_WORDS = 5

# Notices as license texts and their publishers word them, some with the phrase that names the license.
NOTICES: dict[str, str | tuple[str, ...]] = {
    "MIT": ("Released under the MIT License.", "under the MIT License"),
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy "
                 "of this software and associated documentation files",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                "furnished to do so",
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0"),
    "Apache-text": "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or "
                   "agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
                   "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "GNU General Public License, version 3"),
    "GPL-grant": "This program is free software: you can redistribute it and/or modify it under "
                 "the terms of the GNU General Public License",
    "GPL-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version.",
    "BSD-grant": "Redistribution and use in source and binary forms, with or without "
                 "modification, are permitted provided that the following conditions are met",
    "BSD-text": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                "and the following disclaimer in the documentation and/or other materials provided with the "
                "distribution.",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                "in all copies.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, "
               "v. 2.0.",
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "under CC BY 4.0"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "under CC BY-SA 4.0"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "under CC BY-NC 4.0"),
    "CC-BY-4.0-long": ("This work is licensed under a Creative Commons Attribution 4.0 International License.",
                       "Creative Commons Attribution 4.0 International License"),
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and "
               "related or neighboring rights to this work.",
    "reserved-short": "All rights reserved.",
    "reserved": "All rights reserved. No part of this publication may be reproduced",
    "SPDX-MIT": "SPDX-License-Identifier: MIT",
    "SPDX-Apache-2.0": "SPDX-License-Identifier: Apache-2.0",
    "SPDX-GPL-3.0": "SPDX-License-Identifier: GPL-3.0",
    "SPDX-BSD-3-Clause": "SPDX-License-Identifier: BSD-3-Clause",
    "SPDX-MPL-2.0": "SPDX-License-Identifier: MPL-2.0",
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text in order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def word_shingles(hashes: Column, size: int) -> Column:
    """Hashes of every run of ``size`` words in order; empty for shorter texts."""
    return _let(hashes, lambda h: F.when(F.size(h) >= size, F.transform(
        F.sequence(F.lit(0), F.size(h) - size),
        lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(size)])))
        .otherwise(F.array().cast("array<long>")))


def _band_keys(shingles: Column) -> Column:
    """One key per band: the hash of the band's minima over the shingles."""
    def keys(piece: Column) -> Column:
        def least(seed: int) -> Column:
            return F.array_min(F.transform(piece, lambda h: F.xxhash64(h, F.lit(seed))))
        return F.array(*[F.xxhash64(*[least(band * ROWS + row) for row in range(ROWS)])
                         for band in range(BANDS)])
    return _let(shingles, keys)


def notice_table(spark: SparkSession, notices: dict[str, str | tuple[str, ...]]) -> DataFrame:
    """``license``, ``shingles`` and their ``size`` in words for every wording of a notice."""
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
                     for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)])
    words = spark.range(1).select(F.inline(rows)).select("license", word_hashes(F.col("text")).alias("words"))
    shingles = F.lit(None).cast("array<long>")
    for size in range(1, SHINGLE_WORDS + 1):
        shingles = F.when(F.least(F.size("words"), F.lit(SHINGLE_WORDS)) == size,
                          word_shingles(F.col("words"), size)).otherwise(shingles)
    return (words.where(F.size("words") > 0)
            .select("license", shingles.alias("shingles"),
                    F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("size")))


def find_licenses(documents: DataFrame, notices: dict[str, str | tuple[str, ...]] = NOTICES) -> DataFrame:
    """Notices found in each document.

    Returns ``doc_id``, ``license``, ``containment`` (share of the notice's
    shingles in the best window, 0.8 or more) and ``first_word`` (position of
    the first such window).  A notice may have several wordings, each enough.  ``notices`` is a short list that becomes part of
    the plan.
    """
    known = notice_table(documents.sparkSession, notices)
    least = F.array_distinct(F.array(*[
        F.array_min(F.transform("shingles", lambda h, s=seed: F.struct(
            F.xxhash64(h, F.lit(s)).alias("value"), h.alias("shingle"))))["shingle"]
        for seed in range(BANDS * ROWS)]))
    minima: dict[int, set[int]] = {}
    sizes = set()
    for size, length, hashes in known.select("size", F.size("shingles"), least).collect():
        sizes.add(size)
        minima.setdefault(length, set()).update(hashes)
    any_minimum = sorted(set().union(*minima.values()))

    texts = (documents.select(F.col("doc_id").cast("long"), word_hashes(F.col("text")).alias("words"))
             .select("doc_id", F.explode(F.array(*[
                 word_shingles(F.col("words"), size) for size in sorted(sizes)])).alias("shingles"))
             .where(F.exists("shingles", lambda h: h.isin(any_minimum))))

    def windows(length: int) -> Column:
        """Starts of the windows of this length that hold a minimum."""
        step = max(1, length // 10)
        positions = F.filter(F.sequence(F.lit(0), F.size("shingles") - 1),
                             lambda i: F.get("shingles", i).isin(sorted(minima[length])))
        around = F.transform(positions, lambda p: F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(length // step)),
                        lambda k: (F.floor(p / step) - k).cast("int") * step),
            lambda start: (start >= 0) & (start + length > p)))
        return F.struct(F.lit(length).alias("length"),
                        F.array_distinct(F.flatten(around)).alias("starts"))

    pieces = (texts.withColumn("found", F.explode(F.array(*[windows(n) for n in sorted(minima)])))
              .select("doc_id", "shingles", "found.length",
                      F.explode("found.starts").alias("first_word"))
              .select("doc_id", "length", "first_word",
                      F.slice("shingles", F.col("first_word") + 1, F.col("length")).alias("piece")))
    keyed = pieces.select("*", F.posexplode(_band_keys(F.col("piece"))).alias("band", "key"))
    known_keys = known.select("license", "shingles", F.size("shingles").alias("length"),
                              F.posexplode(_band_keys(F.col("shingles"))).alias("band", "key"))
    share = (F.size(F.array_intersect("piece", "shingles"))
             / F.size(F.array_distinct("shingles")))
    return (keyed.join(F.broadcast(known_keys), ["length", "band", "key"])
            .withColumn("containment", share).where(F.col("containment") >= CONTAINED_FROM)
            .groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word")))
