"""Find licence texts and notices in documents.

Windows that slide over the words of a text are compared with the passages of
known licences by the Dice coefficient of their word pairs: twice the pairs in
common, over the pairs of both.  The coefficient bounds how many pairs of a
passage a window must hold, and how long it may be, so only windows around
enough known pairs are looked at.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, floor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_DICE = 0.8

_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT "
    "HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
    "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
#: Passages by which licences are known: the operative paragraphs, and the notices that name them.
PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
        "the following conditions:",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD": [
        _DISCLAIMER,
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may "
        "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0.",
    ],
    "GPL-2.0": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU General Public License, version 2.",
    ],
    "GPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU General Public License, version 3.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    ],
    "LGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU Affero General Public License, version 3.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0.",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "CC0-1.0": ["Licensed under CC0 1.0.", "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal Public Domain Dedication."],
    "all-rights-reserved": ["All rights reserved."],
}


def _pairs(text: Column) -> Column:
    """Hashes of the pairs of adjacent words, in order; case and punctuation don't count."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return _with(words, lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` mentions it."""
    return F.transform(F.array(value), body)[0]


def _templates(spark: SparkSession, passages: dict[str, list[str]]) -> list[tuple[str, list[int]]]:
    rows = spark.createDataFrame([(name, p) for name, ps in passages.items() for p in ps], "name string, passage string")
    return [(r["name"], r["pairs"]) for r in rows.select("name", F.array_distinct(_pairs(F.col("passage"))).alias("pairs")).collect()]


def _windows(template: Column, known: Column, pairs: Column, least: float) -> Column:
    """For each known pair that a window can begin with, the window most like ``template``, if its coefficient is ``least``.

    The best window always begins and ends with pairs of the template.
    """
    def best(own: Column, first: Column, i: Column) -> Column:
        near = F.filter(F.slice(own, i + 1, template["longest"]), lambda k: k["at"] < first["at"] + template["longest"])

        def ending(near: Column, last: Column, n: Column) -> Column:
            common = F.size(F.array_distinct(F.transform(F.slice(near, 1, n + 1), lambda k: k["pair"])))
            held = F.size(F.array_distinct(F.slice(pairs, first["at"] + 1, last["at"] - first["at"] + 1)))
            return F.when(n + 1 >= template["fewest"], F.struct(
                (2 * common / (template["n"] + held)).alias("dice"), common.alias("common"), template["license"].alias("license"),
                first["at"].alias("start"), last["at"].alias("end")))

        enough = F.get(own, i + template["fewest"] - 1)["at"] < first["at"] + template["longest"]
        return F.when(enough, _with(near, lambda near: F.array_max(F.transform(near, lambda last, n: ending(near, last, n)))))

    found = _with(F.filter(known, lambda k: F.array_contains(template["pairs"], k["pair"])), lambda own: F.transform(own, lambda first, i: best(own, first, i)))
    return F.filter(found, lambda w: w["dice"] >= least)


def _best_of_each_place(windows: Column) -> Column:
    """The best of the windows that overlap, so that one notice isn't taken for several versions of a licence."""
    kind = "struct<start:int,end:int,dice:double,common:int,license:string>"
    ordered = F.array_sort(F.transform(windows, lambda w: F.struct(w["start"], w["end"], w["dice"], w["common"], w["license"]).cast(kind)))

    def step(acc: Column, w: Column) -> Column:
        last = acc["last"]
        better = F.struct(w["dice"], w["common"]) > F.struct(last["dice"], last["common"])
        apart = last.isNull() | (w["start"] > last["end"])
        return F.struct(
            F.when(apart & last.isNotNull(), F.concat(acc["kept"], F.array(last))).otherwise(acc["kept"]).alias("kept"),
            F.when(apart | better, w).otherwise(last).alias("last"))

    start = F.struct(F.array().cast(f"array<{kind}>").alias("kept"), F.lit(None).cast(kind).alias("last"))
    return F.aggregate(ordered, start, step, lambda acc: F.filter(F.concat(acc["kept"], F.array(acc["last"])), lambda w: w.isNotNull()))


def licenses(docs: DataFrame, text: str = "text", least: float = LEAST_DICE, passages: dict[str, list[str]] = PASSAGES) -> DataFrame:
    """Add ``licenses`` to ``docs``: an array of license and dice, one entry per licence found, by name.

    ``dice`` is the best coefficient of any run of words with any passage of
    the licence, ``least`` at least.  Where passages of several licences match
    overlapping words, only the most similar one counts.  Null and empty texts
    have none.  A column of that name is replaced.
    """
    widest = (2 - least) / least
    templates = _templates(docs.sparkSession, passages)
    sought = F.array(*(
        F.struct(F.lit(name).alias("license"), F.lit(len(pairs)).alias("n"), F.lit(pairs).alias("pairs"),
                 F.lit(ceil(len(pairs) / widest - 1e-9)).alias("fewest"), F.lit(floor(len(pairs) * widest + 1e-9)).alias("longest"))
        for name, pairs in templates))
    all_pairs = sorted({p for _, pairs in templates for p in pairs})

    def found(pairs: Column, known: Column) -> Column:
        windows = F.flatten(F.transform(sought, lambda t: _windows(t, known, pairs, least)))
        return F.when(F.size(known) > 0, _best_of_each_place(windows)).otherwise(F.array())

    def known(pairs: Column) -> Column:
        return F.filter(F.transform(pairs, lambda p, i: F.struct(i.alias("at"), p.alias("pair"))), lambda k: k["pair"].isin(all_pairs))

    def by_name(hits: Column) -> Column:
        return F.transform(
            F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["license"]))),
            lambda name: F.struct(name.alias("license"), F.array_max(F.transform(F.filter(hits, lambda h: h["license"] == name), lambda h: h["dice"])).alias("dice")))

    # One expression: the optimizer would copy separate columns into each other's lambdas when a filter is pushed below them.
    hits = _with(_pairs(F.coalesce(F.col(text), F.lit(""))), lambda pairs: _with(known(pairs), lambda marks: found(pairs, marks)))
    return docs.withColumn("licenses", _with(hits, by_name))
