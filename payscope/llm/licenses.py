"""Licences of files: text similarity to known notices, then inheritance along directories.

Whole licence files, blocks of text such as a header comment, and single lines
that speak of a licence are compared with licence texts and standard notices by
the cosine of their TF-IDF vectors. A file without a notice of its own takes the licence of
the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.shared import written

_GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0}General "
        "Public License as published by the Free Software Foundation; either version {1} of the License, or (at your "
        "option) any later version. ")
_GNU_REST = ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
             "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public "
             "License for more details. You should have received a copy of the GNU {0}General Public License along "
             "with this program.")
#: Notices and whole licence texts by SPDX identifier.
TEMPLATES = [
    *((name, _GNU.format(kind, version) + rest.format(kind)) for rest in ("", _GNU_REST)
      for name, kind, version in (("GPL-2.0", "", 2), ("GPL-3.0", "", 3), ("LGPL-3.0", "Lesser ", 3))),
    *((path.stem, path.read_text()) for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation, either version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Released under the BSD License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 license, CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under the CC0 1.0 Universal license."),
]
NOTICE = r"(?i)licen[cs]e|permission is hereby granted|permission to use, copy|redistribution and use|free software|public domain"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"


def _terms(text: str):
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=\s|$)"), lambda w: w != "")


def notice_licences(notices: DataFrame, least_similarity: float) -> DataFrame:
    """(notice, licence, similarity): the closest template's licence of each (notice, text), and the cosine.

    ``notice`` is a number, so no text is stored or shuffled beside its terms.
    Terms that many notices share weigh less. Notices below
    ``least_similarity`` are left out.
    """
    spark = notices.sparkSession
    templates = spark.createDataFrame(TEMPLATES, "licence string, text string") \
        .withColumn("template", F.monotonically_increasing_id())
    known = templates.select("template", "licence", F.explode(_terms("text")).alias("term")) \
        .groupBy("template", "licence", "term").agg(F.count("*").alias("tf"))
    terms = written(notices.select("notice", F.explode(_terms("text")).alias("term"))
                    .groupBy("notice", "term").agg(F.count("*").alias("tf")), "notice_terms")
    total = notices.count() + len(TEMPLATES)
    seen = terms.select("term").unionByName(known.select("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.col("tf") * (F.log(F.lit(total) / F.col("df")) + 1)
    # Terms outside the templates add to a notice's length alone.
    own = terms.join(seen, "term").withColumn("w", weight)
    length = own.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
    vectors = known.join(seen, "term").withColumn("v", weight)
    sizes = vectors.groupBy("template").agg(F.sqrt(F.sum(F.col("v") ** 2)).alias("size"))
    vectors = vectors.join(sizes, "template").select("template", "licence", "term", (F.col("v") / F.col("size")).alias("v"))
    return (own.join(vectors, "term").groupBy("notice", "template", "licence")
            .agg(F.sum(F.col("w") * F.col("v")).alias("dot")).join(length, "notice")
            .groupBy("notice").agg(F.max(F.struct((F.col("dot") / F.col("length")).alias("similarity"), "licence")).alias("best"))
            .select("notice", "best.licence", "best.similarity").where(F.col("similarity") >= least_similarity))


def scan_licences(files: DataFrame, id_col: str = "file_id", path_col: str = "path", text_col: str = "text",
                  least_similarity: float = 0.5) -> DataFrame:
    """The licence of every file and where it comes from.

    Returns file_id, path, licence, similarity and ``origin``: 'notice' for a
    file's own text (the closest of its notices), 'directory' for one inherited
    from ``inherited_from``, null without any. Null texts hold no notice, files
    with a null path inherit nothing, and several licence files in a directory
    give it the closest match.
    """
    source = files.select(F.col(id_col).alias("file_id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    pieces = F.concat(F.split("text", "\n"), F.split("text", r"\n\s*\n|\*/"))
    whole = F.when(F.col("path").rlike(LICENCE_FILE) & F.col("text").rlike(NOTICE), F.col("text"))
    found = written(source.select(
        F.monotonically_increasing_id().alias("row"), "file_id", "path", whole.alias("whole"),
        F.array_distinct(F.filter(pieces, lambda piece: piece.rlike(NOTICE))).alias("notices")), "notices")
    texts = found.select("row", F.explode("notices").alias("text"), F.lit(False).alias("whole")).unionByName(
        found.where("whole is not null").select("row", F.col("whole").alias("text"), F.lit(True).alias("whole"))) \
        .withColumn("notice", F.xxhash64("text"))
    notices = texts.drop("text")
    matched = notice_licences(written(texts.select("notice", "text").dropDuplicates(["notice"]), "distinct_notices"),
                              least_similarity)
    # A licence file that is a known text as a whole is that licence, whatever notices it quotes.
    own = written(notices.join(matched, "notice").groupBy("row")
                  .agg(F.max(F.struct("whole", "similarity", "licence")).alias("best"))
                  .select("row", F.struct("best.similarity", "best.licence").alias("own")), "own")
    files = found.drop("notices", "whole").join(own, "row", "left") \
        .withColumn("directory", F.regexp_replace("path", "/?[^/]*$", ""))
    licensed = written(files.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE))
                       .groupBy(F.col("directory").alias("above")).agg(F.max("own").alias("given")), "licensed")
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)),
                            lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (files.where(F.col("own").isNull() & F.col("directory").isNotNull()).select("directory").distinct()
                 .select("directory", F.explode(F.array_distinct(ancestors)).alias("above"))
                 .join(licensed, "above").groupBy("directory")
                 .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("nearest")))
    return files.join(inherited, "directory", "left").select(
        "file_id", "path", F.coalesce("own.licence", "nearest.given.licence").alias("licence"),
        F.coalesce("own.similarity", "nearest.given.similarity").alias("similarity"),
        F.when(F.col("own").isNotNull(), "notice").when(F.col("nearest").isNotNull(), "directory").alias("origin"),
        F.when(F.col("own").isNull(), F.col("nearest.above")).alias("inherited_from"))
