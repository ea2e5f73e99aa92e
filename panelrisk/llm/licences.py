"""Licence notices, recognised by their sentences.

Every sentence of a text is normalised (lower case, words only) and looked up among known licence
sentences, which may leave room for a name.  The identifiers found form a sequence, in which rules
(ordered identifiers) name licences.  Rules are tried longest first, so a full licence text is not also
reported as a shorter notice in it.  SPDX-License-Identifier lines name their licences themselves.

Texts and notices are known of Apache-2.0, MIT, ISC, 0BSD, BSD (2, 3 and 4 clauses), GPL (2, 3), LGPL
(2.1, 3), AGPL-3.0, MPL (1.1, 2.0), EPL (1.0, 2.0), BSL-1.0, Unlicense, Zlib, CC0-1.0 and the Creative
Commons licences 2.0 to 4.0; SPDX lines may name any licence.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.tables import read, set_aside

#: Known sentences of licence texts and notices, by identifier; {} stands for any words.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-notice-long": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-copy": "You may obtain a copy of the License at",
    "mit-notice": "Released under the MIT License.",
    "mit-notice-under": "Licensed under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of {} nor the names of {} may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-name": "The name of {} may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-adverts": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl1-notice": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "epl1-title": "Eclipse Public License - v 1.0",
    "epl2-title": "Eclipse Public License - v 2.0",
    "bsl-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "bsl-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-waiver": "To the extent possible under law, {} waived all copyright and related or neighboring rights to",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "{} is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-free": "{} is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
}

#: Licences (SPDX names) by the sentences that must follow each other among the known ones.
RULES = {
    ("apache-notice",): "Apache-2.0",
    ("apache-notice-long", "apache-copy"): "Apache-2.0",
    ("apache-notice-long",): "Apache-2.0",
    ("mit-notice",): "MIT",
    ("mit-notice-under",): "MIT",
    ("mit-title", "mit-grant", "mit-keep"): "MIT",
    ("mit-grant", "mit-keep"): "MIT",
    ("isc-grant",): "ISC",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"): "BSD-3-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary"): "BSD-2-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name"): "BSD-3-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-adverts", "bsd-names"): "BSD-4-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-adverts", "bsd-name"): "BSD-4-Clause",
    ("0bsd-grant",): "0BSD",
    ("isc-grant-and",): "ISC",
    ("apache-title", "apache-notice-long", "apache-copy"): "Apache-2.0",
    ("apache-title",): "Apache-2.0",
    ("mpl2-title", "mpl2-notice"): "MPL-2.0",
    ("mpl2-title",): "MPL-2.0",
    ("mpl2-notice",): "MPL-2.0",
    ("mpl1-notice",): "MPL-1.1",
    ("epl1-title",): "EPL-1.0",
    ("epl2-title",): "EPL-2.0",
    ("bsl-title", "bsl-grant"): "BSL-1.0",
    ("bsl-grant",): "BSL-1.0",
    ("unlicense",): "Unlicense",
    ("zlib-grant",): "Zlib",
    ("cc0-title", "cc0-waiver"): "CC0-1.0",
    ("cc0-title",): "CC0-1.0",
    ("cc0-waiver",): "CC0-1.0",
    ("gpl3-work",): "GPL-3.0-only",
    ("gpl-free",): "GPL-3.0-or-later",
    ("gpl2-free",): "GPL-2.0-or-later",
    ("cc-by-nc",): "CC-BY-NC-4.0",
    ("cc-by",): "CC-BY-4.0",
    ("cc-by-sa",): "CC-BY-SA-4.0",
    ("cc-by-work",): "CC-BY-4.0",
}

#: Names by which notices refer to licences.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v. 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License v2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
    "CC0-1.0": ["CC0 1.0"],
}
#: Beginnings of notices that a licence's name follows.
REFERENCES = [f"{verb} under the" for verb in ("Licensed", "Released", "Distributed", "Available")]
REFERENCES += [f"This {work} is {verb} under the" for work in ("work", "project", "program", "software", "library", "package", "file", "code") for verb in ("licensed", "released", "distributed")]
REFERENCES += ["This program and the accompanying materials are made available under the terms of the"]


def _add(licence: str, *sentences: str) -> None:
    """Make each sentence a notice of ``licence``, unless it is known already."""
    for text in sentences:
        if text not in SENTENCES.values():
            name = f"{licence} {sum(rule[0].startswith(f'{licence} ') for rule in RULES) + 1}"
            SENTENCES[name], RULES[name,] = text, licence


for _short, _long, _version, _date in (
    ("GPL", "General", "2", "June 1991"),
    ("GPL", "General", "3", "29 June 2007"),
    ("LGPL", "Lesser General", "2.1", "February 1999"),
    ("LGPL", "Lesser General", "3", "29 June 2007"),
    ("AGPL", "Affero General", "3", "19 November 2007"),
):
    _only, _gnu = f"{_short}-{_version if '.' in _version else _version + '.0'}", f"GNU {_long} Public License"
    _terms = "{} is free software: you can redistribute it and/or modify it under the terms of"
    _later = {"GPL2": "gpl2-free", "GPL3": "gpl-free"}.get(_short + _version, f"{_only}-free")
    SENTENCES.setdefault(_later, f"{_terms} the {_gnu} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.")
    SENTENCES[f"{_only}-title"] = f"{_gnu} Version {_version}, {_date}"
    RULES[_later,] = f"{_only}-or-later"
    # The full text ends with a model of the notice, which grants nothing by itself.
    RULES[f"{_only}-title",] = RULES[f"{_only}-title", _later] = f"{_only}-only"
    _add(f"{_only}-only", f"{_terms} the {_gnu} version {_version} as published by the Free Software Foundation", f"{_terms} version {_version} of the {_gnu} as published by the Free Software Foundation")
    NAMES[f"{_only}-only"] = [f"{_gnu}, version {_version}", f"{_gnu} v{_version}", f"{_gnu} {_version}", f"GNU {_short} v{_version}", f"{_short}v{_version}", f"{_only} License"]
    NAMES[f"{_only}-or-later"] = [f"{name} or {end}" for name in NAMES[f"{_only}-only"] for end in ("later", "any later version", "(at your option) any later version")]
for _parts in ("", "-SA", "-NC", "-ND", "-NC-SA", "-NC-ND"):
    _full = "Attribution" + _parts.replace("SA", "ShareAlike").replace("NC", "NonCommercial").replace("ND", "NoDerivatives")
    for _version, _where in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        _notices = [f"{begin} {name}" for begin in ("Licensed under", "This work is licensed under") for name in (f"CC BY{_parts} {_version}", f"a Creative Commons {_full} {_version}", f"the Creative Commons {_full} {_version}")]
        _add(f"CC-BY{_parts}-{_version}", *_notices, f"{_full} {_version} {_where}")
for _licence, _names in NAMES.items():
    _add(_licence, *(f"{begin} {name}" for begin in REFERENCES for name in _names))

_WORDS = re.compile(r"[^\W_]+")


def normalised(text: str) -> str:
    """Words in lower case, each followed by one space."""
    return "".join(f"{word} " for word in _WORDS.findall(text.lower()))


def _opening(text: str) -> str:
    return " ".join(normalised(text).split()[:3])


#: Known sentences by their first three words: fixed words, the pattern of the rest, and the identifier.
_KNOWN: dict[str, list[tuple[str, re.Pattern | None, str]]] = {}
for _name, _text in sorted(SENTENCES.items(), key=lambda item: -len(normalised(item[1]))):
    _first, *_rest = map(normalised, _text.removeprefix("{}").split("{}"))
    _KNOWN.setdefault(_opening(_first), []).append((_first, re.compile("".join(f"(?:[^ ]+ )+?{part}" for part in _rest)) if _rest else None, _name))
_LED = {_opening(text) for text in SENTENCES.values() if text.startswith("{}")}


def _either(openings: set[str]) -> str:
    return "|".join(sorted(opening.replace(" ", r"[\W_]+") for opening in openings))


#: Beginnings of sentences and lines that open like a known sentence, places where one goes on after a name, and SPDX lines.
_OPENING = re.compile(
    rf"(?:^|\n|[.:;!?]\s)[\W_]{{0,16}}(?=({_either(_KNOWN.keys() - _LED)})\b)|\b(?=({_either(_LED)})\b)"
    r"|\bSPDX-License-Identifier:[ \t]*(?=(\(*[\w.+:-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]+\)*)*))",
    re.I,
)
_SPDX = re.compile(r"(?:\bWITH[ \t]+\(*)?[\w.+:-]+", re.I)
#: Characters that hold the longest known sentence, with indents and comment marks at its line ends.
_REACH = 2 * max(map(len, SENTENCES.values()))


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known sentences of a text, in order; line ends within a sentence do not matter.

    A licence of an SPDX line has the identifier ``spdx:`` and its name.
    """
    found = []
    for m in _OPENING.finditer(text):
        if m[3]:
            names = [name.rstrip(".") for name in _SPDX.findall(m[3]) if not name.upper().startswith("WITH")]
            found += [f"spdx:{name}" for name in names if name.upper() not in ("", "AND", "OR", "NONE", "NOASSERTION")]
            continue
        ahead = normalised(text[m.end() : m.end() + _REACH])
        known = _KNOWN[_opening(m[1] or m[2])]
        found += [name for first, rest, name in known if ahead.startswith(first) and (rest is None or rest.match(ahead, len(first)))][:1]
    return found


def licences_of(ids: list[str]) -> list[str]:
    """Licences that the rules find in a sequence of sentence identifiers, in order."""
    found, at = [], 0
    while at < len(ids):
        if ids[at].startswith("spdx:"):
            found.append(ids[at].removeprefix("spdx:"))
            at += 1
            continue
        fitting = [rule for rule in RULES if tuple(ids[at : at + len(rule)]) == rule]
        rule = max(fitting, key=len, default=None)
        found += [RULES[rule]] if rule else []
        at += len(rule) if rule else 1
    return found


def find_licences(docs: DataFrame) -> DataFrame:
    """Add ``licences`` (SPDX names in order of appearance) and ``sentences`` (known sentences) to every row of ``docs``.

    Existing columns of these names are replaced.  Null and empty texts have none.
    """

    @F.pandas_udf("licences array<string>, sentences array<string>")
    def found(texts: pd.Series) -> pd.DataFrame:
        ids = [sentence_ids(text) if text else [] for text in texts]
        return pd.DataFrame({"licences": [licences_of(x) for x in ids], "sentences": ids})

    docs, kept = set_aside(docs.drop("licences", "sentences"), ["text"])
    return docs.withColumn("found", found("text")).select(*kept, "found.licences", "found.sentences")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every row of ``documents``."""
    return find_licences(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
