"""Licences of source files, from notices in them and licence files above them.

Single lines are compared with short notices, and longer passages with standard headers
and whole licence texts, by the cosine of their TF-IDF vectors. SPDX tags are read as
they are. A file without a notice of its own takes the licence of the nearest directory
above it that holds a licence file.
"""

from __future__ import annotations

import math
import pkgutil
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import words
from quarry.session import stored

#: Usual notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-3.0-only": "This library is licensed under the GNU Lesser General Public License, version 3",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
}
#: Titles that stand on a line of their own. Without a version number, any version applies.
TITLES = {
    "Apache-2.0": "Apache License 2.0",
    "MIT": "MIT License",
    "GPL-1.0-or-later": "GNU General Public License",
    "LGPL-2.0-or-later": "GNU Lesser General Public License",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "ISC": "ISC License",
}
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation, either version 3 of the License,
or (at your option) any later version. This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
PURPOSE. See the GNU General Public License for more details."""
_LESSER = _GNU.replace("program", "library").replace("General", "Lesser General")
#: Standard headers of source files.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-3.0-or-later": _GNU,
    "GPL-2.0-or-later": _GNU.replace("version 3", "version 2"),
    "AGPL-3.0-or-later": _GNU.replace("General", "Affero General"),
    "LGPL-3.0-or-later": _LESSER,
    "LGPL-2.1-or-later": _LESSER.replace("version 3", "version 2.1"),
}
#: Licences whose whole texts lie in ``license_texts``.
TEXTS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "ISC", "LGPL-2.1-only",
         "LGPL-3.0-only", "MIT", "MPL-1.1", "MPL-2.0")
#: A passage is looked for where a header or text begins with so many words.
OPENING = 4
TAG = r"SPDX-License-Identifier:[ \t]*([()\w.+:-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[()\w.+:-]+)*)"
#: How much a kind of notice says: a reservation of rights often stands above a licence, and a whole text may quote a header.
RESERVED, LINE, HEADER, TEXT, TAGGED = range(5)
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)(\.[a-z]+)?$"


Notices = dict[tuple[int, str, str], str]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def line_notices(notices: dict[str, str]) -> Notices:
    """Notices of one line by kind, licence and text."""
    return {(RESERVED if "All-Rights-Reserved" in name else LINE, name, text): text for name, text in notices.items()}


def passage_notices() -> Notices:
    """Standard headers and whole licence texts by kind, licence and opening words."""
    texts = {name: pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode() for name in TEXTS}
    # But for one section, the Affero licence is the general one under its own name.
    texts["AGPL-3.0-only"] = re.sub(r"(?i)(GNU) (General)", r"\1 Affero \2", texts["GPL-3.0-only"])
    return {(kind, name, " ".join(_words(text)[:OPENING])): text
            for kind, group in ((HEADER, HEADERS), (TEXT, texts)) for name, text in group.items()}


def _vectors(notices: Notices) -> tuple[dict[str, float], float, dict[tuple[int, str, str], dict[str, float]]]:
    """Rarity of each word among the notices, rarity of all other words, unit vector of each notice."""
    counts = {name: Counter(_words(text)) for name, text in notices.items()}
    holders = Counter(word for c in counts.values() for word in c)
    rarity = {word: 1 + math.log((1 + len(counts)) / (1 + n)) for word, n in holders.items()}
    vectors = {}
    for name, c in counts.items():
        weights = {word: n * rarity[word] for word, n in c.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        vectors[name] = {word: w / norm for word, w in weights.items()}
    return rarity, 1 + math.log(1 + len(counts)), vectors


def _telling_words(vectors: dict[tuple[int, str, str], dict[str, float]], similarity: float) -> list[str]:
    """Words of which a passage must hold one to reach ``similarity`` with any notice.

    Any order of a notice's words gives such a set; long words come first, as few passages hold them.
    """
    telling = set()
    for vector in vectors.values():
        rest = 1.0
        for word, weight in sorted(vector.items(), key=lambda item: (-len(item[0]), -item[1], item[0])):
            if rest < similarity * similarity:
                break
            telling.add(word)
            rest -= weight * weight
    return sorted(telling)


def file_lines(files: DataFrame) -> DataFrame:
    """``path, part, words`` of every line; the name of a copyright holder before reserved rights is left out."""
    text = F.when(F.col("text").rlike("(?i)all rights reserved"), F.regexp_replace(
        "text", r"(?im)^.*(?:copyright|\(c\)|\u00a9).*(?=all rights reserved)", "")).otherwise(F.col("text"))
    return files.select("path", F.posexplode_outer(F.split(text, "\n")).alias("part", "text")).select(
        "path", "part", words(F.col("text")).alias("words"))


def file_passages(files: DataFrame, notices: Notices) -> DataFrame:
    """``path, part, words`` of whole licence files, and of passages that begin like a notice and have its length."""
    sizes = files.sparkSession.createDataFrame(
        sorted({(opening, len(_words(text))) for (_, _, opening), text in notices.items()}), "opening string, size int")
    openings = F.array(*(F.lit(o) for o in sorted({opening for _, _, opening in notices})))
    # Every header and licence text holds one of these words.
    texts = files.where(F.col("text").rlike("(?i)licen[sc]|permission|redistribut")).select("path", words(F.col("text")).alias("w"))
    at = F.filter(F.sequence(F.lit(1), F.size("w")), lambda i: F.array_contains(openings, F.array_join(F.slice("w", i, OPENING), " ")))
    begun = texts.where("size(w) > 0").select("path", "w", F.explode(at).alias("at")).withColumn(
        "opening", F.array_join(F.slice("w", F.col("at"), OPENING), " ")).join(F.broadcast(sizes), "opening")
    whole = texts.where(F.col("path").rlike(LICENSE_FILE)).select("path", F.lit("whole").alias("part"), F.col("w").alias("words"))
    return whole.union(begun.select("path", F.concat_ws("+", "at", "size"), F.slice("w", F.col("at"), F.col("size"))))


def notice_matches(parts: DataFrame, notices: Notices, similarity: float) -> DataFrame:
    """``path, kind, license, similarity`` of every part (path, part, words) and notice that are similar."""
    spark = parts.sparkSession
    rarity, other, vectors = _vectors(notices)
    telling = F.array(*map(F.lit, _telling_words(vectors, similarity)))
    # Parts are dealt out once, whole: their words needn't travel one by one.
    dealt = parts.where(F.arrays_overlap("words", telling)).repartition("path", "part")
    terms = stored(dealt.select("path", "part", F.explode("words").alias("word")).groupBy(
        "path", "part", "word").agg(F.count("*").alias("n")))
    known = spark.createDataFrame(list(rarity.items()), "word string, rarity double")
    weighed = terms.join(F.broadcast(known), "word", "left").withColumn("weight", F.col("n") * F.coalesce("rarity", F.lit(other)))
    norms = weighed.groupBy("path", "part").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    entries = spark.createDataFrame(
        [(*name, word, weight) for name, v in vectors.items() for word, weight in v.items()],
        "kind int, license string, notice string, word string, share double")
    scores = weighed.join(F.broadcast(entries), "word").groupBy("path", "part", "kind", "license", "notice").agg(
        F.sum(F.col("weight") * F.col("share")).alias("dot")).join(norms, ["path", "part"])
    return scores.select("path", "kind", "license", F.least(F.col("dot") / F.col("norm"), F.lit(1.0)).alias("similarity")).where(
        F.col("similarity") >= similarity - 1e-9)


def license_tags(files: DataFrame) -> DataFrame:
    """``path, kind, license, similarity`` of every file with SPDX tags; all of several tags apply."""
    tags = F.array_distinct(F.regexp_extract_all("text", F.lit(TAG), F.lit(1)))
    joined = F.when(F.size(tags) > 1, F.array_join(F.transform(
        tags, lambda t: F.when(t.contains(" OR "), F.concat(F.lit("("), t, F.lit(")"))).otherwise(t)), " AND ")).otherwise(F.get(tags, F.lit(0)))
    return files.where(F.col("text").contains("SPDX-License-Identifier:")).select(
        "path", F.lit(TAGGED).alias("kind"), joined.alias("license"), F.lit(1.0).alias("similarity")).where("license is not null")


def license_scan(files: DataFrame, notices: dict[str, str] | None = None, similarity: float = 0.8) -> DataFrame:
    """``path, license, similarity, found_in`` of every row of ``files`` (path, text).

    ``found_in`` is the file itself if it has a notice, else the nearest directory above
    it with a licence file that has one, else null together with ``license``. In a file, and
    among the licence files of a directory, an SPDX tag counts before a whole licence text, then
    a header, a line of ``notices`` and reserved rights; then the best match and the last
    identifier. Null paths inherit nothing; repeated rows give repeated rows; other columns
    are ignored.
    """
    lines = line_notices(notices) if notices else line_notices(NOTICES) | line_notices(TITLES)
    passages = passage_notices()
    found = notice_matches(file_lines(files), lines, similarity).union(
        notice_matches(file_passages(files, passages), passages, similarity)).union(license_tags(files))
    best = F.max(F.struct("kind", "similarity", "license"))
    own = stored(found.groupBy("path").agg(best.alias("best")).select("path", "best.*"))
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    granted = own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("folder")).agg(
        best.alias("grant"))
    folders = files.select(folder.alias("home")).where("home is not null").distinct()
    parts = F.split("home", "/")
    above = folders.select("home", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")).select(
        "home", "depth", F.array_join(F.slice(parts, 1, F.col("depth")), "/").alias("folder"))
    inherited = above.join(granted, "folder").groupBy("home").agg(F.max(F.struct("depth", "folder", "grant")).alias("from"))
    return files.select("path", folder.alias("home")).join(own, "path", "left").join(inherited, "home", "left").select(
        "path", F.coalesce("license", "from.grant.license").alias("license"),
        F.coalesce("similarity", "from.grant.similarity").alias("similarity"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("from.folder")).alias("found_in"))
