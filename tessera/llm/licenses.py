"""License notices in documents.

Texts are cut into overlapping windows of word shingles, about twice as long as the
notices looked for, so that every notice lies wholly inside some window.  MinHash
values of a window retrieve templates, one value per band, and exact containment of
the template's shingles in the window decides.

A notice kept to 80 % makes up at least a fifth of its window.  With 64 bands of one
value each, the chance that no band collides is below 0.8**64, less than one in a
million.  A window without any shingle of any template cannot collide in a band, so
values are only computed for the others.

Letters and digits make up the words, so quotes, line ends and comment signs inside a
notice do not matter.  Each notice is short enough that another version or a sister
license, which differs in a word or two, keeps less than 80 % of it.

Defined results: letter case and punctuation are ignored; null and blank texts have no notices;
repeated rows and repeated notices give one result row for a document and license;
an empty table gives an empty result; other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import constants, documents, with_shingles
from tessera.operators.sizing import materialize

CONTAINED_PCT = 80
BANDS = 64

# Notices in common use and passages of the license texts, by SPDX identifier; BSD stands
# for the opening that all licenses of that family share.
NOTICES = [
    ("0BSD", "with or without fee is hereby granted. THE SOFTWARE IS PROVIDED"),
    ("AGPL-3.0", "the GNU Affero General Public License version 3"),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software"),
    ("AGPL-3.0-or-later", "terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                          "either version 3 of the License, or"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "under the terms of the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
                   "irrevocable copyright license to reproduce, prepare Derivative Works of"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:"),
    ("BSD-2-Clause", "provided with the distribution. THIS SOFTWARE IS PROVIDED"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written "
                     "permission. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License v. 2.0"),
    ("GPL-2.0", "the GNU General Public License version 2"),
    ("GPL-2.0", "the GNU General Public License is intended to guarantee your freedom to share and change free software--to "
                "make sure the"),
    ("GPL-2.0-or-later", "terms of the GNU General Public License as published by the Free Software Foundation; either "
                         "version 2 of the License, or"),
    ("GPL-3.0", "the GNU General Public License, version 3."),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software"),
    ("GPL-3.0-or-later", "terms of the GNU General Public License as published by the Free Software Foundation, either "
                         "version 3 of the License, or"),
    ("ISC", "with or without fee is hereby granted, provided that the above copyright notice and this permission notice "
            "appear in all copies"),
    ("ISC", "released under the ISC License"),
    ("ISC", "licensed under the ISC License"),
    ("LGPL-2.1", "the GNU Lesser General Public License version 2.1"),
    ("LGPL-2.1", "This license, the Lesser General Public License, applies to some specially designated software packages"),
    ("LGPL-2.1-or-later", "terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
                          "either version 2.1 of the License, or"),
    ("LGPL-3.0", "the GNU Lesser General Public License version 3"),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3"),
    ("LGPL-3.0-or-later", "terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                          "either version 3 of the License, or"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "distributed under the MIT License"),
    ("MIT", "available under the MIT License"),
    ("MIT", "terms of the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software. "
             "Permission is granted to anyone to use this software for any purpose"),
]


def _bare(text: str) -> Column:
    """The column ``text`` with a space for everything but letters and digits."""
    return F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " ")


def _min_hashes(shingles: Column) -> Column:
    """One value per band: the smallest hash of the shingles under its function."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)),
                       lambda band: F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, band))))


def license_notices(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """``doc_id``, ``license``, ``containment`` and ``n_windows`` for every
    license whose notice a document holds.  ``notices`` has the columns
    ``license`` and ``text``; it goes to every executor and has to be small."""
    signed = with_shingles(notices.select("license", _bare("text").alias("text")), "text", "shingles").select(
        "license", F.array_distinct("shingles").alias("shingles")).where(F.size("shingles") > 0)
    # half a window: the next power of two that holds the whole notice
    signed = materialize(signed.withColumn("half", F.pow(2.0, F.ceil(F.log2(F.size("shingles")))).cast("int"))
                         .withColumn("bands", _min_hashes(F.col("shingles"))))
    templates = signed.select("license", "half", "shingles", F.posexplode("bands").alias("band", "value"))
    known = signed.select("half", F.explode("shingles").alias("shingle")).distinct().collect()
    wanted = constants(sorted({r["shingle"] for r in known}))

    def cut(half: int) -> Column:
        """The windows of one length that hold a shingle of some template of that length."""
        sought = constants(sorted({r["shingle"] for r in known if r["half"] == half}))
        steps = F.sequence(F.lit(0), F.floor(F.size("have") / half).cast("int"))
        windows = F.transform(steps, lambda step: F.struct(
            F.lit(half).alias("half"), step.alias("step"), F.slice("have", step * half + 1, 2 * half).alias("shingles")))
        return F.filter(windows, lambda w: F.arrays_overlap(w["shingles"], sought))

    hashed = with_shingles(docs.select("doc_id", _bare("text").alias("text")), "text", "have").select("doc_id", "have")
    windows = F.flatten(F.array(*[cut(half) for half in sorted({r["half"] for r in known})]))
    cuts = hashed.select("doc_id", F.explode_outer(F.when(F.arrays_overlap("have", wanted), windows)).alias("w"))
    cuts = cuts.where("w is not null").select("doc_id", "w.half", "w.step", F.col("w.shingles").alias("window"))
    banded = cuts.select("*", F.posexplode_outer(_min_hashes(F.col("window"))).alias("band", "value"))
    met = banded.join(F.broadcast(templates), ["half", "band", "value"])
    n_shared = F.size(F.array_intersect("shingles", "window"))
    return (met.where(100 * n_shared >= CONTAINED_PCT * F.size("shingles"))
            .groupBy("doc_id", "license").agg(F.max(n_shared / F.size("shingles")).alias("containment"),
                                              F.count_distinct("half", "step").alias("n_windows")))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of all documents."""
    return license_notices(documents(spark, folder), spark.createDataFrame(NOTICES, "license string, text string"))
