"""Finding the licence of every file of a source tree.

Passages that may be a licence notice (lines, paragraphs, the comment a file opens
with, and licence files as a whole) are compared with licence templates (short
notices, standard headers and full texts) by the cosine of their TF-IDF vectors.  A file takes the best licence of its own passages;
one without a notice takes that of the nearest folder above it that holds a licence
file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpistar.llm.components import broadcast_if_small, stored

#: Common short notices by licence identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Permission is hereby granted, free of charge, under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms are permitted under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "Proprietary": "All rights reserved.",
}
#: What notices call each licence.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "ISC": ["ISC License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
_NOTICES = ["Under the {}.", "Licensed under the {}.", "Released under the {}.", "Distributed under the {}.", "This project is licensed under the terms of the {}, see the LICENSE file for details."]
_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
               "Foundation, either version {} of the License, or (at your option) any later version.")
#: Paragraphs that open source files.
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                  "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-3.0": _GNU_HEADER.format("General Public License", "3"),
    "GPL-2.0": _GNU_HEADER.format("General Public License", "2"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General Public License", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General Public License", "2.1"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
               "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
           '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
           "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
           "the following conditions:",
}
#: Full texts, one file per licence identifier.
_TEXTS = Path(__file__).parent / "license_texts"
#: Stands beside many licences, so it counts only in files without another notice.
_RESERVED = "Proprietary"
MIN_COSINE = 0.7
#: A passage is compared only with templates of up to so many times its words, or as many times fewer.
LENGTH_RATIO = 3
#: A passage is compared only if it has one of these; every template does.
_CUE = r"(?i)licen[sc]e|permission|redistribution|rights reserved|\bCC BY|\bL?GPL"
_LICENSE_FILE = r"(?i)(?:\A|/)(?:licen[sc]e|copying)(?:\.[a-z]+)?\z"
_OPENING_COMMENT = r"\A(?:[ \t]*(?:[#;%*]|//|/\*|--|<!--)[^\n]*(?:\n|\z)){2,400}"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.](?=\s|\z)|-(?=\s|\z)"), lambda x: x != "")


def _passages(text: Column, path: Column) -> Column:
    """What of a file may be a notice."""
    lines, paragraphs = F.split(text, r"\r?\n"), F.split(text, r"\n(?:[^\p{L}\p{N}\n]*\n)+")
    parts = F.concat(lines, paragraphs, F.array(F.regexp_extract(text, _OPENING_COMMENT, 0)))
    whole = F.when(path.rlike(_LICENSE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.filter(parts, lambda x: x.rlike(_CUE)), F.coalesce(whole, F.array().cast("array<string>"))))


def _weights(passages: DataFrame, idf: DataFrame) -> DataFrame:
    """(id, term, weight, n) with weights of unit length, n the number of terms, from rows of (id, terms)."""
    counts = passages.select("id", F.size("terms").alias("n"), F.explode("terms").alias("term")).groupBy("id", "n", "term").count()
    # Words that no template has are mostly names; they count as the most common words do.
    # Repeats count by their logarithm, or else any two long texts would be alike in their "the" and "of".
    weighted = counts.join(F.broadcast(idf), "term", "left").withColumn("weight", (1 + F.log("count")) * F.coalesce("idf", F.lit(1.0)))
    norm = weighted.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighted.join(norm, "id").select("id", "term", (F.col("weight") / F.col("norm")).alias("weight"), "n")


def license_passages(passages: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(key, license, cosine) for each distinct ``passage`` that resembles a template,
    with the best one's licence; key is the passage's MD5, as texts can be long.

    ``templates`` has license and text, any number for a licence.  A term weighs more the fewer licences use it.
    """
    known = templates.select(F.struct("license", F.md5("text").alias("key")).alias("id"), _terms(F.col("text")).alias("terms"))
    total = templates.select("license").distinct().count()
    idf = stored(known.select("id.license", F.explode("terms").alias("term")).groupBy("term").agg(F.count_distinct("license").alias("n"))
                 .select("term", (F.log((F.lit(total) + 1) / (F.col("n") + 1)) + 1).alias("idf")))
    found = passages.select(F.md5("passage").alias("id"), "passage").dropDuplicates(["id"]).select("id", _terms(F.col("passage")).alias("terms"))
    theirs = _weights(known, idf).select(F.xxhash64("id").alias("template"), "id.license", "term", F.col("weight").alias("template_weight"), F.col("n").alias("size"))
    near = F.col("n").between(F.col("size") / LENGTH_RATIO, F.col("size") * LENGTH_RATIO)
    cosine = (_weights(found, idf).join(broadcast_if_small(stored(theirs)), "term").where(near).groupBy("id", "template", "license")
              .agg(F.sum(F.col("weight") * F.col("template_weight")).alias("cosine")).where(F.col("cosine") >= min_cosine))
    best = F.max_by("license", F.struct("cosine", "license"))
    return cosine.groupBy("id").agg(best.alias("license"), F.max("cosine").alias("cosine")).withColumnRenamed("id", "key")


def scan_licenses(files: DataFrame, templates: DataFrame, id_column: str = "doc_id", path_column: str = "path",
                  text_column: str = "text", min_cosine: float = MIN_COSINE) -> DataFrame:
    """The licence of every file: id, path, license, origin (``own`` notice,
    ``inherited`` or null) and license_path (the file that states it).

    Of several notices in a file the most similar counts, then the greatest name; that
    all rights are reserved counts only if there is no other.
    Null texts have no notice; files without a path neither give nor inherit; of two
    licence files in one folder the one with the smaller path counts.  Rows stay one
    to one and other columns are ignored.
    """
    rows = files.select(F.col(id_column).alias("id"), F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    likely = rows.where(F.col("text").rlike(_CUE) | F.col("path").rlike(_LICENSE_FILE))
    passages = stored(likely.select("id", "path", F.explode(_passages(F.col("text"), F.col("path"))).alias("passage")))
    known = stored(license_passages(passages, templates, min_cosine))
    own = stored(passages.select("id", "path", F.md5("passage").alias("key")).join(broadcast_if_small(known), "key").groupBy("id", "path")
                 .agg(F.max_by("license", F.struct(F.col("license") != _RESERVED, "cosine", "license")).alias("license")))
    folder = F.regexp_extract("path", r"(?s)\A(.*)/", 1)
    stating = (own.where(F.col("path").rlike(_LICENSE_FILE)).groupBy(folder.alias("folder"))
               .agg(F.min(F.struct("path", "license")).alias("stated")))
    folders = rows.where("path is not null").select(folder.alias("below")).distinct()
    depth = F.size(F.split("below", "/"))
    above = F.transform(F.sequence(F.lit(0), depth), lambda i: F.when(i == 0, F.lit("")).otherwise(F.array_join(F.slice(F.split("below", "/"), 1, i), "/")))
    inherited = (folders.select("below", F.explode(F.array_distinct(above)).alias("folder")).join(broadcast_if_small(stating), "folder")
                 .groupBy("below").agg(F.max_by("stated", F.length("folder")).alias("stated")))
    found = own.select(F.col("id").alias("i"), F.col("path").alias("p"), F.col("license").alias("own"))
    joined = (rows.select("id", "path", folder.alias("below"))
              .join(found, F.col("id").eqNullSafe(F.col("i")) & F.col("path").eqNullSafe(F.col("p")), "left").join(inherited, "below", "left"))
    return joined.select(
        F.col("id").alias(id_column), F.col("path").alias(path_column), F.coalesce("own", "stated.license").alias("license"),
        F.when(F.col("own").isNotNull(), "own").when(F.col("stated").isNotNull(), "inherited").alias("origin"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("stated.path")).alias("license_path"))


def license_templates(spark) -> DataFrame:
    """The built-in templates as a table, several for most licences."""
    rows = [*TEMPLATES.items(), *HEADERS.items(), *((path.stem, path.read_text("utf-8")) for path in sorted(_TEXTS.glob("*.txt")))]
    rows += [(license, notice.format(name)) for license, names in NAMES.items() for name in names for notice in _NOTICES]
    rows += [(license, f"SPDX-License-Identifier: {license}") for license in NAMES]
    return spark.createDataFrame(sorted(set(rows)), "license string, text string")
