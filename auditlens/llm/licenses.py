"""Licence notices and whole licence texts in documents, found with DataFrame functions alone.

Texts are cut into overlapping windows of word shingles.  A window is known by
its smallest and largest member under several hash orders (MinHash, two bands
per order).  A template is a candidate for a document when enough bands of the
document's windows equal the template's own.  It is then reported when the
document holds at least ``CONTAINMENT`` of its shingles, counted exactly, and
word for word the clause that tells the licence from its relatives.

The shortest notices have three shingles and lie whole inside some window of
six.  An order misses them only if both its extremes are other shingles, which
has probability one fifth, so ``ORDERS`` = 5 orders miss one in 3,000.  Longer
notices fill whole windows and practically always meet.

Whole licence texts are known by their ``KEYS`` smallest bands.  Those are the
smallest of any window that holds them, so a document has nearly every one
whose shingle it has: four fifths in a text just at the threshold, where
one quarter is asked for.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW, STRIDE, ORDERS = 6, 3, 5
KEYS = 64
CONTAINMENT = 0.8

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted"
_BINARY = "Redistributions in binary form must reproduce the above copyright notice"
_ENDORSE = "used to endorse or promote products derived from this software"


def _common_notices() -> list[tuple[str, str, str, str]]:
    """Licence (SPDX identifier), notice, a clause that must be there and one that must not ('' for none)."""
    found = [
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License, Version 2.0", ""),
        ("LicenseRef-BSD", _BSD, "", _BINARY),  # the opening alone does not say which
        ("BSD-2-Clause", _BSD, _BINARY, _ENDORSE),
        ("BSD-3-Clause", _BSD, _ENDORSE, ""),
        ("CC0-1.0", "CC0 1.0 Universal", "CC0 1.0 Universal", ""),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose", "", ""),
        ("MIT", "Released under the MIT License", "MIT License", ""),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "", ""),
    ]
    for version in ("1.1", "2.0"):
        for v in ("v.", "Version"):
            name = f"Mozilla Public License, {v} {version}"
            found.append((f"MPL-{version}", name, name, ""))
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        for version in ("3.0", "4.0"):
            found.append((f"CC-{terms}-{version}", f"Licensed under CC {terms} {version}", f"CC {terms} {version}", ""))
            long = (terms.replace("BY", "Attribution").replace("SA", "ShareAlike").replace("NC", "NonCommercial")
                    .replace("ND", "NoDerivs" if version == "3.0" else "NoDerivatives"))
            name = f"Creative Commons {long} {version}"
            found.append((f"CC-{terms}-{version}", name, name, ""))
    for license, kind, version in [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"),
                                   ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]:
        name = f"GNU {kind}General Public License"
        for notice in (f"{name}, version {version}",
                       f"{name} as published by the Free Software Foundation, version {version} of the License",
                       f"{name} as published by the Free Software Foundation, either version {version} of the License"):
            found.append((license, notice, notice, ""))
    return found


NOTICES = _common_notices()

# What tells whole texts that share most of their words: a clause that must be
# there and one that must not.
_TELLING = {
    "BSD-2-Clause": ("", _ENDORSE),
    "BSD-3-Clause": (_ENDORSE, ""),
    "LGPL-2.0": ("GNU Library General Public License", ""),
    "LGPL-2.1": ("GNU Lesser General Public License", ""),
}


def common_templates(spark: SparkSession) -> DataFrame:
    """license, kind, template, clause, foreign: common notices and the whole texts in ``license_texts``."""
    rows = [(license, "notice", *rest) for license, *rest in NOTICES]
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        license = file.name.removesuffix(".txt")
        rows.append((license, "text", file.read_text(encoding="utf-8"), *_TELLING.get(license, ("", ""))))
    return spark.createDataFrame(rows, "license string, kind string, template string, clause string, foreign string")


def _plain(text: Column) -> Column:
    """Lower-cased words with a space before and after each."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{N}]+", " ")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles_of(text: Column) -> Column:
    """Hashes of every three consecutive words, lower-cased; null for fewer words."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return _once(words, lambda w: F.when(F.size(w) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))))


def window_bands(shingles: Column) -> Column:
    """The extremes of every window under each hash order, all in one array."""
    def extremes(order: Column) -> Column:
        last = F.greatest(F.lit(1), F.size(order) - WINDOW + STRIDE)
        windows = F.transform(F.sequence(F.lit(1), last, F.lit(STRIDE)), lambda at: F.slice(order, at, WINDOW))
        return _once(windows, lambda w: F.concat(F.transform(w, F.array_min), F.transform(w, F.array_max)))

    def reordered(s: Column, order: int) -> Column:
        return F.transform(s, lambda x: F.xxhash64(x, F.lit(order)))

    return _once(shingles, lambda s: F.flatten(F.transform(
        F.array(s, *[reordered(s, k) for k in range(1, ORDERS)]), extremes)))


def _constant(value: list, kind: str) -> Column:
    """A literal of any nested type."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def find_licenses(docs: DataFrame, templates: DataFrame | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, license, kind, containment: a row per document and template found in its whole text.

    ``templates`` has the columns of ``common_templates``, which are used
    without it.  It is a short list of notices and licence texts, since every
    task holds all of it.  A document must hold the clause and not the foreign
    one; '' asks for nothing.  Templates with a null, or of fewer than three
    words, match nothing.  Null, empty and very short texts hold none, and
    texts of any length are searched whole; repeated documents are reported
    once per row.
    """
    given = common_templates(docs.sparkSession) if templates is None else templates
    shingles = shingles_of(F.col("template"))
    bands = F.array_sort(F.array_distinct(window_bands(shingles)))
    rows = (given.select("license", "kind", F.array_distinct(shingles).alias("shingles"), F.slice(bands, 1, KEYS).alias("keys"),
                         F.when(F.size(bands) > KEYS, KEYS // 4).otherwise(1).alias("least"),
                         _plain(F.col("clause")).alias("clause"), _plain(F.col("foreign")).alias("foreign"))
            .dropna())
    held = [r.asDict() for r in rows.collect()]
    known = _constant(sorted({k for r in held for k in r["keys"]}), "array<bigint>")
    all_templates = _constant(held, f"array<{rows.schema.simpleString()}>")
    candidates = _once(F.array_intersect(window_bands(F.col("shingles")), known), lambda met: F.when(F.size(met) > 0, F.filter(
        all_templates, lambda t: F.size(F.array_intersect(t["keys"], met)) >= t["least"])))
    share = F.size(F.array_intersect("found.shingles", "shingles")) / F.size("found.shingles")
    words, foreign = _plain(F.col("text")), F.col("found.foreign")
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .select("doc_id", "text", shingles_of(F.col("text")).alias("shingles"))
            # The outer form keeps the optimizer from computing the candidates a second time to filter on them.
            .select("doc_id", "text", "shingles", F.explode_outer(candidates).alias("found"))
            .where((share >= containment) & F.contains(words, F.col("found.clause"))
                   & ((foreign == " ") | ~F.contains(words, foreign)))
            .select("doc_id", "found.license", "found.kind", share.alias("containment")))


def scan_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences in the whole ``documents`` table of a folder."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
