"""Licence notices in documents, by the Dice coefficient of word pairs with known notices.

Every run of words is compared that may match, in lower case, without punctuation and across line
ends, so that notices within sentences and in comments are found. The coefficient is twice the
number of shared pairs over the sum of both numbers, so a template can only match where enough of
its pairs occur; other texts are passed over before any run is compared.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DICE = 0.8
#: Licences of the GNU family: SPDX identifier, name, version, date, and what their notices call the work.
GNU = (("GPL-1.0", "General", "1", "February 1989", "program"), ("GPL-2.0", "General", "2", "June 1991", "program"),
       ("GPL-3.0", "General", "3", "29 June 2007", "program"), ("LGPL-2.0", "Library General", "2", "June 1991", "library"),
       ("LGPL-2.1", "Lesser General", "2.1", "February 1999", "library"),
       ("LGPL-3.0", "Lesser General", "3", "29 June 2007", "program"),
       ("AGPL-3.0", "Affero General", "3", "19 November 2007", "program"))
#: Creative Commons licences: the end of their identifiers, and their names.
COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
           ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
#: Short notices, titles and opening paragraphs of common licences, with their SPDX identifiers.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
             "for any damages arising from the use of this software."),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    *((spdx, f"This work is licensed under the GNU {name} Public License, version {version}.") for spdx, name, version, _, _ in GNU),
    *((spdx, f"GNU {name} Public License Version {version}, {date}") for spdx, name, version, date, _ in GNU),
    *((spdx, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License "
             f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
             "version.") for spdx, name, version, _, work in GNU),
    *((f"CC-{end}-{version}", f"Licensed under CC {end} {version}.") for end, _ in COMMONS for version in ("2.0", "2.5", "3.0", "4.0")),
    *((f"CC-{end}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License.")
      for end, name in COMMONS for version, scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))),
)


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda x: x != "")


def word_pairs(words: Column) -> Column:
    """Hashes of the pairs of neighbouring words, in their order; a single word is a pair with nothing."""
    following = F.concat(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))), F.array(F.lit("")))
    pairs = F.zip_with(words, following, lambda a, b: F.xxhash64(a, b))
    return F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(1)))


#: The best window of a notice from each place where one may begin. ``hits`` are the places of a text's pairs that any notice has.
WINDOWS = """
filter(transform(filter(hits, h -> array_contains(pairs, h.pair)), s -> array_max(transform(
    filter(hits, e -> e.at between s.at and s.at + reach - 1 and array_contains(pairs, e.pair)),
    e -> named_struct('dice', {dice}, 'length', e.at - s.at + 1, 'start', s.at, 'licence', licence)))), w -> w.dice >= {least})"""
#: Twice the shared pairs over the distinct pairs of notice and window.
WINDOW_DICE = """
aggregate(array(filter(hits, h -> h.at between s.at and e.at)), 0D, (_, held) -> 2D * size(array_intersect(held.pair, pairs))
    / (size(pairs) + e.at - s.at + 1 - size(held) + size(array_distinct(held.pair))))"""
#: The best windows of a text that don't overlap.
APART = """
aggregate(sort_array(flatten(collect_list(windows)), false), cast(array() as {kind}), (kept, w) -> if(
    exists(kept, k -> w.start < k.start + k.length and k.start < w.start + w.length), kept, concat(kept, array(w))))"""


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  templates: tuple[tuple[str, str], ...] = TEMPLATES, dice: float = DICE) -> DataFrame:
    """``key``, ``licence``, ``dice`` (the highest) and ``n_units`` for each row and licence noticed in it.

    ``n_units`` counts the places that match; each counts for the licence that matches it best. Null
    and empty texts match nothing. Rows with equal keys are reported together.
    """
    known = docs.sparkSession.createDataFrame(list(templates), "licence string, notice string").select(
        "licence", word_pairs(plain_words(F.col("notice"))).alias("all")).select(
        "licence", F.array_distinct("all").alias("pairs"), F.ceil(F.size("all") * F.lit((2 - dice) / dice)).alias("reach"))
    listed = [x["pairs"] for x in known.collect()]
    # A window that matches shares at least so large a part of the notice's pairs.
    part = dice / (2 - dice) - 1e-9
    some = ",".join(map(str, sorted({y for x in listed for y in x}))) or "null"
    # A generator hands the hits on as a column, so that the filters below don't work them out again.
    hits = F.expr(f"filter(transform(__pairs, (x, at) -> if(x in ({some}), named_struct('at', at, 'pair', x), null)), x -> x is not null)")
    found = (docs.select(F.col(key).alias("key"), word_pairs(plain_words(F.col(text))).alias("__pairs"))
             .select("key", F.explode(F.array(hits)).alias("hits"))
             .where(F.size("hits") >= min(map(len, listed), default=1) * part)
             .withColumn("row", F.monotonically_increasing_id())
             .join(F.broadcast(known), F.expr(f"size(array_intersect(hits.pair, pairs)) >= {part} * size(pairs)"))
             .select("key", "row", F.expr(WINDOWS.format(dice=WINDOW_DICE, least=dice)).alias("windows"))
             .where(F.size("windows") > 0))
    kind = found.schema["windows"].dataType.simpleString()
    return (found.groupBy("key", "row").agg(F.expr(APART.format(kind=kind)).alias("kept"))
            .select("key", F.explode("kept").alias("hit"))
            .groupBy(F.col("key").alias(key), "hit.licence").agg(F.max("hit.dice").alias("dice"), F.count("*").alias("n_units")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document gives notice of."""
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))
