"""Find the licence of every file of a source tree.

A file's own licence is the template that one of its paragraphs is most alike,
by the cosine of sparse TF-IDF vectors. Document frequencies are counted over
all files, for the templates' terms only, so the vectors stay small. A file
without a licence of its own has that of the nearest directory above it, or
its own, that holds a licence file; directories meet files in a join on paths.

Defined results: null or empty texts have no licence of their own. Files with a
null path only get their own licence. If several licence files lie in one
directory, the one most alike a template counts, then the first by path. Of
equally alike templates the first by name counts. Rows that repeat a path are
each reported. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioforge.session import written

#: Least cosine of a paragraph and the template that it counts as.
ALIKE = 0.6
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"

#: Notices as projects write them, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
}

_TERM = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")


def terms(text: str) -> Counter:
    return Counter(_TERM.findall(text.lower()))


class Templates:
    """TF-IDF vectors of the templates; a term in no file weighs as much as one in a single file."""

    def __init__(self, templates: dict[str, tuple[str, ...]], files: int, with_term: dict[str, int]):
        self.idf = {t: math.log((files + 1) / max(with_term.get(t, 0), 1)) + 1
                    for texts in templates.values() for text in texts for t in terms(text)}
        self.unseen = math.log(files + 1) + 1
        self.vectors = [(name, self.unit(terms(text))) for name in sorted(templates) for text in templates[name]]
        self.marks = self.needed_terms()

    def needed_terms(self) -> frozenset[str]:
        """Terms of which a text has at least one if it is alike a template.

        The cosine of a text and a template is at most the norm of the part of the template's vector that they
        share. So of each template the commonest terms may be left out as long as their norm stays below ``ALIKE``.
        """
        needed = set()
        for _, vector in self.vectors:
            left_out = 0.0
            for term in sorted(vector, key=lambda t: (self.idf[t], t)):
                left_out += vector[term] ** 2
                if left_out >= (ALIKE - 1e-9) ** 2:
                    needed.add(term)
        return frozenset(needed)

    def unit(self, counts: Counter) -> dict[str, float]:
        weights = {t: n * self.idf.get(t, self.unseen) for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values())) or 1.0
        return {t: w / norm for t, w in weights.items()}

    def best(self, text: str) -> tuple[str | None, float]:
        """The template most alike one of the text's paragraphs or lines."""
        found, score = None, 0.0
        paragraphs = [m for m in re.split(r"\n\s*\n", text) if not self.marks.isdisjoint(_TERM.findall(m.lower()))]
        for part in {p for m in paragraphs for p in (m, *m.split("\n"))}:
            counts = terms(part)
            if self.marks.isdisjoint(counts):
                continue
            own = self.unit(counts)
            for name, vector in self.vectors:
                cosine = sum(w * own.get(t, 0.0) for t, w in vector.items())
                if cosine > score + 1e-12 or found and abs(cosine - score) <= 1e-12 and name < found:
                    found, score = name, cosine
        return (found, score) if score >= ALIKE else (None, score)


def own_licences(files: DataFrame, templates: dict[str, tuple[str, ...]]) -> DataFrame:
    """Per file: path, its own licence or null, and the cosine of the best template."""
    vocabulary = sorted({t for texts in templates.values() for text in texts for t in terms(text)})
    words = F.array_distinct(F.split(F.lower("text"), r"[^a-z0-9.]+|\.(?![0-9])"))
    counted = (files.select(F.explode(F.array_intersect(words, F.array(*map(F.lit, vocabulary)))).alias("term"))
               .groupBy("term").agg(F.count("*").alias("files")).collect())  # at most one row per term of the templates
    model = files.sparkSession.sparkContext.broadcast(Templates(templates, files.count(), {r["term"]: r["files"] for r in counted}))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.value.best(text or "") for text in batch["text"]]
            yield batch[["path"]].assign(licence=[f[0] for f in found], alike=[f[1] for f in found])

    return files.select("path", "text").mapInPandas(scan, "path string, licence string, alike double")


def file_licences(files: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Per file: path, licence, origin (own, inherited or null), licence_path and alike.

    ``files`` has the columns path, with slashes between directories, and text. Without a licence of its own, a
    file's ``alike`` only regards paragraphs that share a telling term with a template.
    """
    found = written(own_licences(files.select(F.col("path").cast("string"), F.col("text").cast("string")), templates), "own-licences")
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    best = F.struct((-F.col("alike")).alias("unlike"), "path", "licence")
    holders = (found.where(F.col("licence").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy(directory.alias("above"))
               .agg(F.min(best).alias("best")).select("above", F.col("best.licence").alias("given"), F.col("best.path").alias("given_by")))
    # Files of one directory inherit alike, so directories are joined, and each only once.
    parts = F.split("directory", "/")
    steps = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    above = (found.where("licence is null and path is not null").select(directory.alias("directory")).distinct()
             .select("directory", F.explode(F.array_distinct(steps)).alias("above")).join(holders, "above")
             .groupBy("directory").agg(F.max_by(F.struct("given", "given_by"), F.length("above")).alias("nearest")))
    own = F.col("licence").isNotNull()
    return (found.withColumn("directory", directory).join(above, "directory", "left").select(
        "path", F.coalesce("licence", "nearest.given").alias("licence"),
        F.when(own, "own").when(F.col("nearest").isNotNull(), "inherited").alias("origin"),
        F.when(own, F.col("path")).otherwise(F.col("nearest.given_by")).alias("licence_path"), "alike"))
