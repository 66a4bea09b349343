"""Licences of documents, recognised by the sentences they are made of.

Sentences are normalised (lower case, letters and digits only) and looked up in a
list of known licence sentences. What remains of a document is the sequence of
their numbers, and each licence is a rule: sentences that must follow each other
in this order, with no other licence sentence between them. Names that authors fill in,
such as that of an institute, are left out of the comparison. Short notes ("released
under the MIT License") are made from a list of licence names, and SPDX lines name
their licences themselves.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

# Known sentences, as licences and licence notes write them.
SENTENCES = {
    1: "Licensed under the Apache License, Version 2.0",
    2: "you may not use this file except in compliance with the License",
    3: "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    4: "Licensed under the Apache License, Version 2.0 (the \"License\")",
    5: "Released under the MIT License",
    6: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
       "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    7: "The above copyright notice and this permission notice shall be included in all copies or substantial "
       "portions of the Software",
    8: "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED",
    9: "This work is licensed under the GNU General Public License, version 3",
    10: "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version",
    11: "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    12: "Licensed under CC BY-NC 4.0",
    13: "This work is licensed under a Creative Commons Attribution 4.0 International License",
    14: "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    15: "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    16: "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution",
    17: "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission",
    18: "All rights reserved",
    19: "The name of the author may not be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    20: "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation",
    21: "either version 2 of the License, or (at your option) any later version",
    22: "either version 3 of the License, or (at your option) any later version",
    23: "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
        "published by the Free Software Foundation",
    24: "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation",
    25: "either version 2.1 of the License, or (at your option) any later version",
    26: "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    27: "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    28: "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    29: "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    30: "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    31: "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    32: "This is free and unencumbered software released into the public domain",
    33: "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
        "to this work",
}
# Licence names as short notes give them.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License", "MIT licence"], "ISC": ["ISC License"], "Unlicense": ["Unlicense"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
} | {
    f"{short}-{version}": [f"GNU {long} General Public License, version {number}".replace("  ", " ")
                           for number in {version, version.removesuffix(".0")}] + [f"{short}v{version.removesuffix('.0')}"]
    for short, long, version in [("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser", "2.1"),
                                 ("LGPL", "Lesser", "3.0"), ("AGPL", "Affero", "3.0")]
} | {
    f"CC-{short}-4.0": [f"Creative Commons {long} 4.0 International License", f"CC {short} 4.0"]
    for short, long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
}
# Notes are numbered from here on, one number per licence in the order of NAMES.
FIRST_NOTE = 101
# Rules: a licence and the sentences that state it, in order.
RULES = [
    ("Apache-2.0", (1,)), ("Apache-2.0", (4, 2, 3)), ("Apache-2.0", (4, 2)),
    ("MIT", (5,)), ("MIT", (6, 7, 8)), ("GPL-3.0", (9,)), ("GPL-3.0-or-later", (10, 11)),
    ("CC-BY-NC-4.0", (12,)), ("CC-BY-4.0", (13,)),
    ("BSD-3-Clause", (14, 15, 16, 17)), ("BSD-2-Clause", (14, 15, 16)), ("all-rights-reserved", (18,)),
    ("BSD-3-Clause", (14, 15, 16, 19)), ("GPL-3.0-or-later", (10,)), ("GPL-2.0-or-later", (20, 21)),
    ("GPL-3.0-or-later", (20, 22)), ("GPL-2.0-only", (23,)), ("LGPL-2.1-or-later", (24, 25)), ("LGPL-3.0-or-later", (24, 22)),
    ("LGPL-3.0-or-later", (26,)), ("AGPL-3.0-or-later", (27,)), ("MPL-2.0", (28,)), ("ISC", (29,)), ("ISC", (30,)),
    ("0BSD", (31,)), ("Unlicense", (32,)), ("CC0-1.0", (33,)),
] + [(name, (FIRST_NOTE + i,)) for i, name in enumerate(NAMES)]
# A sentence ends at a full stop, semicolon or colon before a blank, at a blank
# line, and after "restriction" or "implied", where the licences go on with lists.
# Single line ends are ordinary blanks, as notices are wrapped. Lines that hold only
# comment marks count as blank.
SENTENCE_END = r"[.;:]+(?=\s|$)|\n[^\p{L}\p{N}\n]*\n|(?<=(?i:restriction|implied)),"


# In normalised sentences: the names that authors fill in, and the openings of a note.
FILLED_IN = (r"(?<=^neither the name of ).{1,300}?(?= nor the names of its contributors)"
             r"|(?<=^the name of ).{1,300}?(?= may not be used to endorse)"
             r"|(?<=^to the extent possible under law ).{1,300}?(?= has waived all copyright)"
             r"|(?<= related or neighboring rights to ).+$")
OPENING = (r"^(?:(?:this|the) \w+ is )?(?:dual )?(?:released|licensed|distributed|available|published|provided) under "
           r"(?:the terms of )?(?:the |an? )?")
SPDX_ID = r"[A-Za-z0-9.+-]+"
SPDX = rf"SPDX-License-Identifier:[ \t]*\(?({SPDX_ID}(?:\)? +(?:OR|AND|WITH) +\(?{SPDX_ID})*+)"


def normalised(sentence: Column) -> Column:
    """Lower case, letters and digits of any script, one blank between words, names left out."""
    plain = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(F.regexp_replace(plain, FILLED_IN, "x"), OPENING, "under ")


def _plain(sentence: str) -> str:
    """The same for a known sentence; one with a colon or semicolon inside goes by its longest part."""
    part = max(re.split(r"[.;:]+(?=\s|$)", sentence), key=len)
    return re.sub(OPENING, "under ", re.sub(FILLED_IN, "x", re.sub(r"[^a-z0-9]+", " ", part.lower()).strip()))


def _known() -> dict[str, int]:
    """Numbers by normalised sentence."""
    notes = {_plain(f"released under the {name}"): FIRST_NOTE + i
             for i, names in enumerate(NAMES.values()) for name in names}
    return notes | {_plain(text): number for number, text in SENTENCES.items()}


def find_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``license_sentences`` (their numbers in order) and ``licenses`` (sorted names).

    Where a longer rule of another licence covers the sentences of a shorter one,
    only the longer counts. Null and empty texts have none. Other columns stay,
    except those named like the new ones. One map-only pass.
    """
    known = F.create_map(*[F.lit(x) for pair in _known().items() for x in pair])
    shortest = min(map(len, _known()))
    text = F.coalesce(text_col, F.lit(""))
    sentences = F.filter(F.split(text, SENTENCE_END), lambda s: F.length(s) >= shortest)
    numbers = F.filter(F.transform(sentences, lambda s: F.try_element_at(known, normalised(s))),
                       lambda n: n.isNotNull())
    kept = [c for c in docs.columns if c.lower() not in ("license_sentences", "licenses")]
    found = docs.select(*[F.col(f"`{c}`") for c in kept], numbers.alias("license_sentences"))
    # Numbers are written "<1><2>", so a rule is a part of the text. Longer rules
    # come first and take their sentences out.
    line = F.concat(F.lit(""), F.array_join(F.transform(
        "license_sentences", lambda n: F.concat(F.lit("<"), n.cast("string"), F.lit(">"))), ""))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{n}>" for n in parts)).alias("parts"))
                      for name, parts in sorted(RULES, key=lambda r: -len(r[1]))])

    def apply(done, rule):
        hit = F.contains(done["line"], rule["parts"])
        return F.struct(
            F.when(hit, F.replace(done["line"], rule["parts"], F.lit("|"))).otherwise(done["line"]).alias("line"),
            F.when(hit, F.concat(done["names"], F.array(rule["name"]))).otherwise(done["names"]).alias("names"))

    start = F.struct(line.alias("line"), F.array().cast("array<string>").alias("names"))
    names = F.aggregate(rules, start, apply, lambda d: F.array_sort(F.array_distinct(d["names"])))
    none = F.array().cast("array<string>")
    lines = F.regexp_extract_all(text, F.lit(SPDX), F.lit(1))
    named = F.when(F.contains(text, F.lit("SPDX-License-Identifier:")), F.flatten(F.transform(
        lines, lambda line: F.split(line, r"\)? +(?:OR|AND|WITH) +\(?")))).otherwise(none)
    found = found.withColumn("licenses", F.when(F.size("license_sentences") > 0, names).otherwise(none))
    return found.withColumn("licenses", F.array_sort(F.array_union("licenses", named)))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text")) \
        .select("doc_id", F.size("license_sentences").cast("long").alias("n_sentences"),
                "license_sentences", "licenses")
