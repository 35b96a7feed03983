"""Software and content licences, recognised sentence by sentence.

A text's sentences are normalised and looked up among known licence sentences.
The resulting row of sentence identifiers is matched against rules, each of
which names a licence and the sentences that state it, in order.

Everything runs in Spark's own functions, without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences of licences by identifier.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-basis": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "cc-by-nc4-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by4-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa4-notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "gpl-grant-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-grant-2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "gpl-grant-3-only": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-title-link": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "mpl-title": "Mozilla Public License Version 2.0",
    "lgpl-title-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl-title-3": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "gpl-title-2": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl-title-3": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-grant-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-grant-3": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-program-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "unlicense-release": "This is free and unencumbered software released into the public domain.",
    "cc0-waiver": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:',
}
#: Names that notices such as "This project is released under the ..." give to licences.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0", "Apache-2.0 License", "Apache Software License 2.0"],
    "MIT": ["MIT License", "MIT", "Expat License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License", "0BSD"],
    "ISC": ["ISC License", "ISC"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0", "MPL-2.0 License"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal Public Domain Dedication"],
}
for _id, _name, _short, _versions in [
    ("GPL", "GNU General Public License", "GPL", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", "LGPL", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", "AGPL", ("3.0",)),
]:
    for _version in _versions:
        _forms = {_version, _version.removesuffix(".0")}
        _titles = [f"{own}{sign}{v}" for own in (_name, _short, f"GNU {_short}") for v in _forms for sign in (" ", " v", " version ")]
        NAMES[f"{_id}-{_version}-only"] = [*_titles, *[f"{t} only" for t in _titles], *[f"{t} License" for t in _titles]]
        NAMES[f"{_id}-{_version}-or-later"] = [f"{t} {end}" for t in _titles for end in ("or later", "or any later version", "or (at your option) any later version")]
for _id, _name in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version, _scope in [("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]:
        _titles = [f"CC {_id} {_version}", f"Creative Commons {_name} {_version}", f"Creative Commons {_name} {_version} {_scope}"]
        NAMES[f"CC-{_id}-{_version}"] = [form for t in _titles for form in (t, f"{t} License")]
#: Licences by the sentences that state them in order; earlier rules win over later ones that start at the same sentence.
RULES = [
    ("Apache-2.0", ["apache-grant", "apache-copy", "apache-basis"]),
    ("Apache-2.0", ["apache-grant"]),
    ("Apache-2.0", ["apache-notice"]),
    ("MIT", ["mit-grant", "mit-condition", "mit-warranty"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", ["gpl-grant", "gpl-warranty"]),
    ("GPL-3.0-or-later", ["gpl-grant"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4-notice"]),
    ("CC-BY-4.0", ["cc-by4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa4-notice"]),
    ("GPL-2.0-or-later", ["gpl-grant-2"]),
    ("GPL-2.0-only", ["gpl-grant-2-only"]),
    ("GPL-3.0-only", ["gpl-grant-3-only"]),
    ("GPL-2.0-only", ["gpl-title-2"]),
    ("GPL-3.0-only", ["gpl-title-3"]),
    ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-title-link"]),
    ("MPL-2.0", ["mpl-title"]),
    ("LGPL-2.1-only", ["lgpl-title-2.1"]),
    ("LGPL-3.0-only", ["lgpl-title-3"]),
    ("AGPL-3.0-only", ["agpl-title"]),
    ("LGPL-2.1-or-later", ["lgpl-grant-2.1"]),
    ("LGPL-3.0-or-later", ["lgpl-grant-3"]),
    ("LGPL-3.0-or-later", ["lgpl-program-3"]),
    ("AGPL-3.0-or-later", ["agpl-grant"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense-release"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
]
#: Notices that state a licence by themselves, by name or machine-readable identifier, and their licences.
STATED = {f"under {name}": own for own, names in NAMES.items() for name in (*names, own)}
#: What the identifier of such a notice starts with; the licence follows, or several with a stroke between them.
BY_NAME = "named:"
STATED["under MIT/Apache-2.0"] = "MIT/Apache-2.0"
#: Sentences end at punctuation before white space, at a colon that ends its line, and at an empty line.
SENTENCE_END = r"(?<=[.!?])(?<!\b[vV]\.)\s+|(?<=:)[^\S\n]*\n|\n[^\S\n]*\n"
#: Signs that start a line of a comment in source code.
COMMENT = r"(?m)^[^\S\n]*(?:#+|//+!?|/\*+|\*+/?|--+|;+|%+|<!--|\"\"\"|\'\'\'|\.\\\"|(?:REM|dnl)(?=\s))"
#: Numbers and bullets before a condition of a licence.
BULLET = r"^(?:\d+|[a-z]) "
#: What notices put before the name of a licence, in normalised words, and what may follow it.
WORKS = "software|project|work|code|source code|file|program|library|package|repository|document|documentation|content|text|article|book|dataset|data|module|tool|website"
GRANTED = "licensed|released|distributed|published|provided|(?:made )?available"
NOTICE = (
    rf"^(?:(?:(?:(?:this|the|our|all) )?(?:{WORKS}) (?:is|are) )?(?:(?:dual|triple) )?(?:{GRANTED}) under |(?:this|the|our) (?:{WORKS}) uses |licen[cs]e |spdx license identifier )"
    r"(?:either )?(?:the )?(?:(?:terms|conditions) of )?(?:either )?(?:the |an? )?"
)
#: What stands between several licences, and what may follow one of them.
BETWEEN = r" (?:or|and) (?:the )?"
ADDED = r" (?:with (?:\w+ ){1,6}exception(?: \d+)*|at your option)$"
SEE = r" see (?:\w+ ){0,8}\w+$"
#: Names of people and works inside licence sentences, with the usual wording in their place.
VARIABLE = [
    (r"^neither the name of .+ nor the names of its contributors", "neither the name of the copyright holder nor the names of its contributors"),
    (r"^to the extent possible under law .+ waived all copyright and related or neighboring rights to .+", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
]
NO_WORD = r"[^\p{L}\p{N}]+"


def normalised(sentence: Column) -> Column:
    """Lower-case words of a sentence with single blanks between them."""
    return F.trim(F.regexp_replace(F.lower(sentence), NO_WORD, " "))


def _identifiers(text: Column, sentences: dict[str, str]) -> Column:
    """The known sentences of a text in order, with null for each other line or sentence.

    A line break may be a wrap inside a sentence or may end one without
    punctuation, so inside each piece the longest known run of lines counts.
    """
    words_of = lambda sentence: " ".join(re.findall(r"[^\W_]+", sentence.lower()))
    plain = {name: words_of(sentence) for name, sentence in sentences.items()}
    entries = {words_of(notice): BY_NAME + own for notice, own in STATED.items()} | {words: name for name, words in plain.items()}
    known = F.str_to_map(F.lit("\n".join(f"{words}\t{name}" for words, name in entries.items())), F.lit("\n"), F.lit("\t"))
    # Every line that counts has a word, so no sentence spans more lines than it has words.
    most = max(len(words.split()) for words in entries)
    openings = {"(?: |$)".join(words.split()[:2]) for words in plain.values()} | {"spdx(?: |$)license"}
    notices = (
        rf"(?:this|the|our|all)(?: (?:{WORKS})\b|$)|(?:{WORKS}) (?:is|are)(?: (?:dual|triple|made|{GRANTED})\b|$)|licen[cs]e\b"
        r"|(?:(?:dual|triple) )?(?:licensed|released|distributed|published|provided|made|available)(?: under| available|$)"
    )
    starts = r"^(?:(?:\d+|[a-z]) )?(?:" + "|".join([*sorted(f"{o}\\b" if "$" not in o else o.replace("(?: |$)", "(?: ") + "\\b|$)" for o in openings), notices]) + ")"
    nothing = F.lit(None).cast("string")

    def look_up(words: Column) -> Column:
        usual = F.regexp_replace(words, BULLET, "")
        for pattern, wording in VARIABLE:
            usual = F.regexp_replace(usual, pattern, wording)
        notice = F.regexp_replace(F.regexp_replace(words, NOTICE, ""), SEE, "")
        name = lambda part: F.try_element_at(known, F.concat(F.lit("under "), F.regexp_replace(part, ADDED, "")))
        several = F.transform(F.split(notice, BETWEEN), lambda part: F.replace(name(part), F.lit(BY_NAME), F.lit("")))
        listed = F.when(F.forall(several, lambda part: part.isNotNull()), F.concat(F.lit(BY_NAME), F.array_join(several, "/")))
        named = F.when(words.rlike(NOTICE), F.coalesce(name(notice), listed))
        return F.coalesce(F.try_element_at(known, words), F.try_element_at(known, usual), named)

    def longest_run(lines: Column, at: Column) -> Column:
        """The longest known run of lines from a place on: its length and identifier, or null."""
        lengths = F.sequence(F.least(F.size(lines) - at, F.lit(most)), F.lit(1), F.lit(-1))
        runs = F.transform(lengths, lambda n: F.struct(n.alias("n"), look_up(F.array_join(F.slice(lines, at + 1, n), " ")).alias("name")))
        return F.get(F.filter(runs, lambda run: run["name"].isNotNull()), F.lit(0))

    def in_piece(lines: Column) -> Column:
        begin = F.struct(F.lit(0).alias("next"), F.array().cast("array<string>").alias("names"))

        def step(state: Column, at: Column) -> Column:
            run = F.when(F.get(lines, at).rlike(starts), longest_run(lines, at))
            new = F.transform(F.array(run), lambda r: F.struct((at + F.coalesce(r["n"], F.lit(1))).alias("next"), F.concat(state["names"], F.array(r["name"])).alias("names")))
            return F.when(at < state["next"], state).otherwise(F.get(new, F.lit(0)))

        found = F.aggregate(F.sequence(F.lit(0), F.size(lines) - 1), begin, step)["names"]
        return F.when(F.exists(lines, lambda line: line.rlike(starts)), found).otherwise(F.array(nothing))

    def lines_of(piece: Column) -> Column:
        return F.filter(F.transform(F.split(piece, "\n"), normalised), lambda line: line != "")

    pieces = F.transform(F.split(F.regexp_replace(text, COMMENT, ""), SENTENCE_END), lines_of)
    return F.flatten(F.transform(F.filter(pieces, lambda lines: F.size(lines) > 0), in_piece))


def scan(docs: DataFrame, text: str = "text", sentences: dict[str, str] = SENTENCES, rules: list = RULES) -> DataFrame:
    """``docs`` with ``license_sentences`` (identifiers in text order) and ``licenses``
    (the licences stated, sorted, each once).

    The whole text counts.  Null texts, empty texts and texts that state no
    licence have empty lists.  Columns that are already so named are replaced.
    """
    row = _identifiers(F.coalesce(F.col(text).cast("string"), F.lit("")), sentences)
    found = docs.withColumn("license_sentences", row)
    # The row as text, in which each match of a rule is replaced by the rule's number.
    state = F.array_join(F.transform("license_sentences", lambda s: F.concat(F.lit(" "), F.coalesce(s, F.lit("-")), F.lit(" "))), "")
    for number, (_, needed) in enumerate(rules):
        state = F.replace(state, F.lit("".join(f" {s} " for s in needed)), F.lit(f" #{number} "))
    names = F.array(*[F.lit(name) for name, _ in rules])
    stated = F.transform(F.regexp_extract_all(state, F.lit(r"#(\d+)"), F.lit(1)), lambda n: F.get(names, n.cast("int")))
    by_name = F.filter("license_sentences", lambda s: s.startswith(BY_NAME))
    stated = F.concat(stated, F.flatten(F.transform(by_name, lambda s: F.split(F.replace(s, F.lit(BY_NAME), F.lit("")), "/"))))
    some = F.exists("license_sentences", lambda s: s.isNotNull())
    found = found.withColumn("licenses", F.when(some, F.array_sort(F.array_distinct(stated))).otherwise(F.array().cast("array<string>")))
    return found.withColumn("license_sentences", F.filter("license_sentences", lambda s: s.isNotNull()))
