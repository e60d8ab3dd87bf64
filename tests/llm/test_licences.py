"""Licences in small texts with wrapped lines, comment marks, mixtures and fragments."""

import re

from skein.llm.licences import RULES, SENTENCES, TRIGGERS, recognise_licences

MIT = """// Permission is hereby granted, free of charge, to any person obtaining a
// copy of this software and associated documentation files (the "Software"), to deal freely.
// The above copyright notice and this permission notice shall be included in
// all copies or substantial portions of the Software.
// THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""


def test_sentence_sequences(spark):
    bsd = ". ".join(SENTENCES[s] for s in ("bsd-permission", "bsd-source", "bsd-binary"))
    cases = [
        (MIT, ["MIT"], 0), (bsd, ["BSD-2-Clause"], 0), (f"{bsd}; it may not {SENTENCES['bsd-endorsement']}.", ["BSD-3-Clause"], 0),
        ("### Some words\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], 0),
        ("Licensed under the Apache\n# License, Version 2.0.\n\nReleased under the MIT License.", ["Apache-2.0", "MIT"], 0),
        (SENTENCES["bsd-binary"] + ". " + SENTENCES["bsd-source"], [], 2),                     # wrong order
        ("# This is free and unencumbered software released into the public\n# domain.", ["Unlicense"], 0),
        (f"You can redistribute {SENTENCES['lgpl-program']};\n * either version 2.1 of the License, or (at your option) any later version.",
         ["LGPL-2.1-or-later"], 0),
        ("A licence to print money.", [], 0), ("", [], 0), (None, [], 0), ("é " * 70_000 + MIT, ["MIT"], 0),
    ]
    docs = spark.createDataFrame([(i, text, "x") for i, (text, *_) in enumerate(cases)], "doc_id long, text string, licences string")
    found = {r.doc_id: (r.licences, r.unexplained) for r in recognise_licences(docs).collect()}
    assert found == {i: (names, left) for i, (_, names, left) in enumerate(cases)}
    assert recognise_licences(docs.limit(0)).count() == 0


def test_tables_agree():
    assert {s for _, rule in RULES for s in rule} <= set(SENTENCES)
    assert all(re.search(TRIGGERS, s.lower()) for s in SENTENCES.values())
