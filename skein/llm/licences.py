"""Recognition of licences by their sentences, with DataFrame functions only.

A text is normalised to lower-case words with single spaces, so line breaks, comment marks and
punctuation don't matter.  Known licence sentences in it become a sequence of identifiers, and
a licence is recognised where the sequence follows the licence's ordered rule.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sentences (or their unchanging beginnings) of public licence texts and notices, by identifier.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-basis": "Unless required by applicable law or agreed to in writing, software distributed under the License "
                    "is distributed on an \"AS IS\" BASIS",
    "bsd-permission": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                      "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer",
    "bsd-endorsement": "be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-nc-sa": "Licensed under CC BY-NC-SA 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-attribution": "licensed under a Creative Commons Attribution 4.0 International License",
    "cc-attribution-sa": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "gpl-program": "it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "lgpl-program": "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "agpl-program": "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "gpl-two-or-later": "either version 2 of the License, or (at your option) any later version",
    "lgpl-two-one-or-later": "either version 2.1 of the License, or (at your option) any later version",
    "gpl-three-or-later": "either version 3 of the License, or (at your option) any later version",
    "gpl-two-notice": "licensed under the GNU General Public License, version 2",
    "gpl-three-notice": "licensed under the GNU General Public License, version 3",
    "isc-permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                      "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mit-notice": "Released under the MIT License",
    "mit-notice-licensed": "Licensed under the MIT License",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                      "associated documentation files",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software",
    "mit-warranty": "The software is provided \"as is\", without warranty of any kind",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

#: The sentences of each licence in their order; a licence may have several rules.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("BSD-3-Clause", ["bsd-permission", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("BSD-2-Clause", ["bsd-permission", "bsd-source", "bsd-binary"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-4.0", ["cc-attribution"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-SA-4.0", ["cc-attribution-sa"]),
    ("GPL-2.0-or-later", ["gpl-program", "gpl-two-or-later"]),
    ("GPL-3.0-or-later", ["gpl-program", "gpl-three-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-program", "lgpl-two-one-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-program", "gpl-three-or-later"]),
    ("AGPL-3.0-or-later", ["agpl-program", "gpl-three-or-later"]),
    ("GPL-2.0", ["gpl-two-notice"]),
    ("GPL-3.0", ["gpl-three-notice"]),
    ("ISC", ["isc-permission", "mit-warranty"]),
    ("ISC", ["isc-permission"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-licensed"]),
    ("MIT", ["mit-permission", "mit-condition", "mit-warranty"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("Unlicense", ["unlicense"]),
]

#: Every known sentence holds one of these, whatever stands between its words; texts without any need no normalising.
TRIGGERS = "licen[sc]|permi|redistribut|public[^a-z0-9]+domain|warrant|prior[^a-z0-9]+written"


def normalised(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def recognise_licences(docs: DataFrame) -> DataFrame:
    """Licences that each text names or contains: (doc_id, licences, sentences, unexplained).

    ``sentences`` are the identifiers of its known licence sentences in text order, ``licences``
    the distinct names whose rule they follow (a rule's sentences stand next to each other; of
    rules that start at the same sentence the longest counts), and ``unexplained`` how many
    sentences belong to no recognised licence.  There is one row per input row; null and
    empty texts have empty arrays, other columns are ignored.
    """
    names = {normalised(s): name for name, s in SENTENCES.items()}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    any_sentence = r"\b(" + "|".join(sorted(names, key=len, reverse=True)) + r")\b"
    by_length = sorted(RULES, key=lambda r: -len(r[1]))
    any_rule = "(" + "|".join("<" + "><".join(rule) + ">" for _, rule in by_length) + ")"
    licence = F.create_map(*[F.lit(x) for name, rule in by_length for x in ("<" + "><".join(rule) + ">", name)])

    text = F.regexp_replace(F.lower("text"), "[^a-z0-9]+", " ")
    found = docs.select("doc_id", F.when(F.lower("text").rlike(TRIGGERS), F.regexp_extract_all(text, F.lit(any_sentence), F.lit(1)))
                        .otherwise(F.array().cast("array<string>")).alias("_found"))
    named = found.select("doc_id", F.transform(F.coalesce("_found", F.array().cast("array<string>")), lambda s: known[s]).alias("sentences"))
    chain = F.concat(F.lit("<"), F.array_join("sentences", "><"), F.lit(">"))
    ruled = named.withColumn("_rules", F.regexp_extract_all(chain, F.lit(any_rule), F.lit(1)))
    explained = F.aggregate("_rules", F.lit(0), lambda n, r: n + F.size(F.split(r, "><")))
    return ruled.select("doc_id", F.array_distinct(F.transform("_rules", lambda r: licence[r])).alias("licences"),
                        "sentences", (F.size("sentences") - explained).alias("unexplained"))
