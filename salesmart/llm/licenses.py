"""Licence statements found by recognising their sentences.

Each sentence of a text is normalised and looked up among known licence sentences; the
identifiers found, in order, are then matched against ordered licence rules. Everything is a
column expression, so a text is scanned where it is read and nothing is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read

# Sentences of public licence texts and notices, by identifier; spelling, case and punctuation
# beyond letters and digits do not count.
SENTENCES = {
    "mit-short": ["Released under the MIT License", "Licensed under the MIT License",
                  "This project is licensed under the MIT License"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                  "in all copies"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution"],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                  "or promote products derived from this software without specific prior written permission"],
    "apache-short": ["Licensed under the Apache License, Version 2.0",
                     "Licensed under the Apache License, Version 2.0 (the \"License\")"],
    "apache-use": ["you may not use this file except in compliance with the License"],
    "gpl3-short": ["This work is licensed under the GNU General Public License, version 3",
                   "Licensed under the GNU General Public License, version 3"],
    # the notices of this family are cut at their colons and semicolons, as texts are
    "gpl-terms": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation"],
    "gpl3-grant": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                   "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                   "any later version"],
    "lgpl-terms": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                   "as published by the Free Software Foundation"],
    "lgpl3-grant": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                    "as published by the Free Software Foundation, either version 3 of the License, or (at your "
                    "option) any later version"],
    "agpl3-grant": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
                    "as published by the Free Software Foundation, either version 3 of the License, or (at your "
                    "option) any later version"],
    "version-2": ["either version 2 of the License, or (at your option) any later version"],
    "version-2.1": ["either version 2.1 of the License, or (at your option) any later version"],
    "version-3": ["either version 3 of the License, or (at your option) any later version"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "mpl2-source": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0"],
    "cc0": ["Licensed under CC0 1.0", "This work is dedicated to the public domain"],
}

# Licences by the sentences they need, in this order; others may stand between them. A rule
# takes its sentences, so a later rule does not report them again.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-short", "apache-use"]),
    ("MIT", ["mit-short"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-short"]),
    ("GPL-3.0-or-later", ["gpl3-grant"]),
    ("GPL-3.0-or-later", ["gpl-terms", "version-3"]),
    ("GPL-2.0-or-later", ["gpl-terms", "version-2"]),
    ("LGPL-3.0-or-later", ["lgpl3-grant"]),
    ("LGPL-3.0-or-later", ["lgpl-terms", "version-3"]),
    ("LGPL-2.1-or-later", ["lgpl-terms", "version-2.1"]),
    ("AGPL-3.0-or-later", ["agpl3-grant"]),
    ("GPL-3.0-only", ["gpl3-short"]),
    ("MPL-2.0", ["mpl2-source"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC0-1.0", ["cc0"]),
    ("Unlicense", ["unlicense"]),
]

# A sentence ends at an empty line, or at . ; : ! ? before white space or the end. Numbers such
# as "v. 2.0" stay whole, since a sentence does not start with a digit.
SENTENCE_END = r"[.;:!?]+[\"')]*(?=\s+[^\s0-9]|\s*$)|\n\s*\n|\n(?=\s*(?:[*\-]|\d+[.)])\s)"


def normalised(text: Column) -> Column:
    """Lower-case letters and digits with one space between words."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def sentence_ids(text: Column, sentences: dict[str, list[str]] = SENTENCES) -> Column:
    """Identifiers of the known licence sentences in a text, in their order."""
    pairs = [(s, key) for key, forms in sentences.items() for s in forms]
    known = F.map_from_arrays(F.array(*(normalised(F.lit(s)) for s, _ in pairs)), F.array(*(F.lit(k) for _, k in pairs)))
    # a statement may stand on a line of its own or run over wrapped lines, so both cuts count
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike("(?i)licen[cs]e|public domain"))
    whole = F.split(text, SENTENCE_END)
    by_line = F.transform(lines, lambda s: F.element_at(known, normalised(s)))
    by_sentence = F.transform(whole, lambda s: F.element_at(known, normalised(F.regexp_replace(s, r"^\s*(?:[*\-]|\d+[.)])\s+", ""))))
    found = F.filter(by_sentence, lambda i: i.isNotNull())
    extra = F.filter(by_line, lambda i: i.isNotNull() & ~F.array_contains(found, i))
    return F.concat(found, extra)


def find_licenses(docs: DataFrame, sentences: dict[str, list[str]] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Licences stated in each text of ``docs``: the rows that state one, with two more columns.

    ``sentence_ids`` lists the licence sentences found, ``licenses`` the licences whose rule
    matches, each once, in the order of the rules. Null and empty texts and texts without a
    statement give no row; repeated rows each give their own; columns of these names are replaced.
    """
    ids = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))
    steps, rest = [], ids
    for licence, needed in rules:
        pattern = "(?s) " + "( (?:.* )?)".join(needed) + " "
        steps.append(F.when(rest.rlike(pattern), F.lit(licence)))
        rest = F.regexp_replace(rest, pattern, "".join(f"${i}" for i in range(1, len(needed))) or " ")
    # texts without any licence sentence leave before the rules run
    found = docs.withColumn("sentence_ids", sentence_ids(F.col("text"))).where(F.size("sentence_ids") > 0)
    return found.withColumn("licenses", F.array_distinct(F.array_compact(F.array(*steps))))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that states a known licence, with its licences and their sentences."""
    found = find_licenses(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "licenses", "sentence_ids").where(F.size("licenses") > 0)
