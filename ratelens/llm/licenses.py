"""Licence scan of file trees.

A file's licence is read from its own notices: paragraphs and lines that speak of
licensing, or the whole text of a licence file. Notices are compared with known licence
texts by the cosine of sparse TF-IDF vectors, so small changes of wording do not
matter. Licence files are compared with complete licence texts first
(``license_texts/``), then with short notices. A file without a notice of its own
takes the licence of the nearest directory above it that holds a licence file,
also if that one's licence is unknown.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
MENTION = r"(?i)licen[sc]e|copyright|copyleft|spdx-|permission is hereby granted|redistribution and use|public domain"
LICENSE_FILE = r"(?i)^(un)?licen[sc]e|^copying|^copyright|^notice"
# a paragraph ends before a line without letters and digits, such as an empty comment line
PARAGRAPH_END = r"\n(?=[^\p{L}\p{N}\n]*(?:\n|$))"
# the last line of a comment, with code right below it
COMMENT_END = r"(?m)^([ \t]*(?://|#|--|;|%).*|.*(?:\*/|-->)[ \t\r]*)\n(?=[ \t]*[^\s/#;%*-])"
# of these, also one with unknown terms governs its directory: LICENSE, COPYING.md or LICENSE-APACHE-2.0, but not NOTICE or licenses.py
TERMS_FILE = r"(?i)^((un)?licen[sc]es?|copying|copyright)([-_][^.]*(\.[0-9]+)*)?(\.(txt|md|markdown|rst|html?|lesser))?$"
UNKNOWN = "unknown"
RESERVED = "all-rights-reserved"
# an owner's line that no terms follow; above a licence or a pointer to one it reserves nothing
RESERVES = r"(?is)\ball\W+rights\W+reserved\b(?!.{0,300}(licen[sc]|redistribut|permission|permitted))"
LEAST_COSINE = 0.5
# complete licences share their common words: with one that is not listed the cosine reaches 0.8, with a copy that has a few changes 0.9
LEAST_TEXT_COSINE = 0.85

# opening words and customary short notices of public licences
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def full_texts() -> list[tuple[str, str]]:
    """Names and complete texts of public licences."""
    files = sorted((resources.files(__package__) / "license_texts").iterdir(), key=lambda f: f.name)
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files if f.name.endswith(".txt")}
    # the Affero licence is the GPL under another name but for one section; the name tells them apart
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General Public", "GNU Affero General Public")
    return sorted(texts.items())


def template_weights(templates: list[tuple[str, str]]) -> tuple[list[tuple[str, str, float]], dict[str, float], float]:
    """(template, term, unit weight) rows, the rarity of each term, and that of a term no template has."""
    terms = [Counter(re.findall(TERM, text.lower())) for _, text in templates]
    seen = Counter(t for c in terms for t in c)
    rarity = {t: math.log((1 + len(templates)) / (1 + n)) + 1 for t, n in seen.items()}
    rows = []
    for i, counts in enumerate(terms):
        norm = math.sqrt(sum((n * rarity[t]) ** 2 for t, n in counts.items())) or 1.0
        rows += [(i, templates[i][0], t, n * rarity[t] / norm) for t, n in counts.items()]
    return rows, rarity, math.log(1 + len(templates)) + 1


def match_notices(notices: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """The licence whose template is most like each notice: (notice, license, cosine); ``notices`` has each notice once.

    Notices below ``least`` are left out. Of equally similar licences the first by name is taken.
    """
    spark = notices.sparkSession
    rows, rarity, unseen = template_weights(templates)
    weights = spark.createDataFrame(rows, "template int, license string, term string, weight double")
    rare = spark.createDataFrame(list(rarity.items()), "term string, rarity double")
    key = F.xxhash64("notice").alias("key")
    counts = notices.select(key, F.explode(F.regexp_extract_all(F.lower("notice"), F.lit(f"({TERM})"))).alias("term")).groupBy("key", "term").agg(F.count(F.lit(1)).alias("n"))
    valued = counts.join(rare, "term", "left").withColumn("value", F.col("n") * F.coalesce("rarity", F.lit(unseen)))
    norms = valued.groupBy("key").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("norm"))
    products = valued.join(F.broadcast(weights), "term").groupBy("key", "template", "license").agg(F.sum(F.col("value") * F.col("weight")).alias("product"))
    similar = products.join(norms, "key").withColumn("cosine", F.round(F.col("product") / F.col("norm"), 9)).where(F.col("cosine") >= least)
    best = similar.groupBy("key").agg(F.min(F.struct((-F.col("cosine")).alias("c"), "license")).alias("b"))
    return best.select("key", F.col("b.license").alias("license"), (-F.col("b.c")).alias("cosine"))


def parent(path: Column) -> Column:
    """The directory of a path; '' at the top."""
    return F.regexp_replace(path, r"(^|/)[^/]*$", "")


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """The licence of every file of a tree.

    ``files`` has doc_id, path (parts joined by ``/``) and text. Returns doc_id,
    path, license, cosine, origin (``own``, ``inherited`` or ``none``) and
    licensed_by, the directory of the licence file that an inherited one comes from.

    A file that reserves all rights and has no other notice has the license
    ``all-rights-reserved`` and inherits nothing.

    A licence file that is like no known text has the license ``unknown`` and no
    cosine, and so have the files that inherit from it. NULL and empty texts have
    no notices; a licence file without text is unknown too. A file without a path inherits
    nothing. Repeated rows of one doc_id and path count as one file; other
    columns are ignored; an empty table gives an empty result.
    """
    path = F.trim(F.col("path"), F.lit("/"))
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    is_license = F.coalesce(name.rlike(LICENSE_FILE), F.lit(False))
    # lines count by themselves too, since running text around a notice can hide it
    paragraphs = F.split(F.regexp_replace("text", COMMENT_END, "$1\n\n"), PARAGRAPH_END)
    parts = F.transform(F.concat(paragraphs, F.split("text", "\n")), lambda part: F.trim(part, F.lit("\n")))
    mentions = F.when(F.col("text").rlike(MENTION), F.filter(parts, lambda part: part.rlike(MENTION))).otherwise(F.array().cast("array<string>"))
    read = files.select("doc_id", path.alias("path"), is_license.alias("is_license"), F.when(is_license, F.array(F.coalesce("text", F.lit("")))).otherwise(F.array_distinct(mentions)).alias("notices"), F.coalesce(F.col("text").rlike(RESERVES), F.lit(False)).alias("reserves"))

    notices = F.when(F.col("reserves"), F.array_append("notices", F.lit(RESERVED))).otherwise(F.col("notices"))
    lines = read.select("doc_id", "path", "is_license", F.explode(notices).alias("notice"))
    whole = match_notices(lines.where("is_license").select("notice").distinct(), full_texts(), LEAST_TEXT_COSINE)
    short = match_notices(lines.select("notice").distinct(), templates, least)
    reserved = files.sparkSession.range(1).select(F.xxhash64(F.lit(RESERVED)).alias("key"), F.lit(RESERVED).alias("license"), F.lit(1.0).alias("cosine"), F.lit(2).alias("rank"))
    known = whole.withColumn("rank", F.lit(0)).unionByName(short.withColumn("rank", F.lit(1))).unionByName(reserved)
    governs = F.col("is_license") & F.regexp_extract("path", r"([^/]*)$", 1).rlike(TERMS_FILE)
    found = lines.select("doc_id", "path", "is_license", governs.alias("governs"), F.xxhash64("notice").alias("key")).join(known, "key", "left") \
        .where("license is not null or governs").fillna({"license": UNKNOWN, "rank": 3})
    best = F.min(F.struct("rank", (-F.col("cosine")).alias("c"), "license"))
    own = found.groupBy("doc_id", "path").agg(best.alias("own"))

    held = found.where("is_license").groupBy(parent(F.col("path")).alias("above")).agg(best.alias("held"))
    # every directory is followed upwards once, however many files it has
    folders = files.select(parent(path).alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(held, "above") \
        .groupBy("folder").agg(F.max_by(F.struct("above", "held"), F.length("above")).alias("near"))

    every = read.select("doc_id", "path").distinct()
    joined = every.join(own, every["doc_id"].eqNullSafe(own["doc_id"]) & every["path"].eqNullSafe(own["path"]), "left") \
        .select(every["doc_id"], every["path"], "own", parent(every["path"]).alias("folder")).join(nearest, "folder", "left")
    chosen = F.coalesce("own", "near.held")
    return joined.select(
        "doc_id", "path", chosen["license"].alias("license"), (-chosen["c"]).alias("cosine"),
        F.when(F.col("own").isNotNull(), "own").when(F.col("near").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(F.col("own").isNull(), F.col("near.above")).alias("licensed_by"),
    )
