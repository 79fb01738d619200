"""Recognising licences by the sentences that they consist of.

Sentences are normalised and looked up among known licence sentences. What a document
has of them, in order, is matched against licence rules: sequences of sentence
identifiers, the more specific first. Everything is built from DataFrame functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names that follow "licensed under the", by licence; "(version)" before a number may be left out.
NAMES = {
    "MIT": ("mit license", "mit licence", "mit"),
    "ISC": ("isc license", "isc"),
    "Apache-2.0": ("apache license (version) 2 0", "apache (version) 2 0", "apache software license (version) 2 0"),
    "BSD-2-Clause": ("bsd 2 clause", "simplified bsd license", "2 clause bsd license"),
    "BSD-3-Clause": ("bsd 3 clause", "new bsd license", "modified bsd license", "3 clause bsd license"),
    "MPL-2.0": ("mozilla public license (version) 2 0", "mpl (version) 2 0"),
    "Unlicense": ("unlicense",),
    "CC0-1.0": ("cc0 (version) 1 0", "cc0", "creative commons zero (version) 1 0"),
    "CC-BY-4.0": ("cc by 4 0", "creative commons attribution 4 0"),
    "CC-BY-SA-4.0": ("cc by sa 4 0", "creative commons attribution sharealike 4 0"),
    "CC-BY-ND-4.0": ("cc by nd 4 0", "creative commons attribution noderivatives 4 0"),
    "CC-BY-NC-4.0": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0"),
    "CC-BY-NC-SA-4.0": ("cc by nc sa 4 0", "creative commons attribution noncommercial sharealike 4 0"),
    "CC-BY-NC-ND-4.0": ("cc by nc nd 4 0", "creative commons attribution noncommercial noderivatives 4 0"),
}
#: The GNU licences: identifier, short name, full name and versions.
GNU = (("GPL", "gpl", "gnu general public license", ("2.0", "3.0")), ("LGPL", "lgpl", "gnu lesser general public license", ("2.1", "3.0")),
       ("AGPL", "agpl", "gnu affero general public license", ("3.0",)))
#: Sentences of the notices and licence texts themselves, normalised.
TEXTS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-terms": "you may not use this file except in compliance with the license",
    "mpl-form": "this source code form is subject to the terms of the mozilla public license version 2 0",
    "unlicense-free": "this is free and unencumbered software released into the public domain",
    "cc0-waiver": "has waived all copyright and related or neighboring rights to this work",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
}
#: Licences by the sentences of ``TEXTS`` that must follow each other, the more specific first.
TEXT_RULES = (
    ("MIT", ("mit-grant", "mit-notice", "as-is")), ("MIT", ("mit-grant", "mit-notice")), ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-header", "apache-terms")), ("Apache-2.0", ("apache-header",)), ("MPL-2.0", ("mpl-form",)),
    ("Unlicense", ("unlicense-free",)), ("CC0-1.0", ("cc0-waiver",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")), ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
)


def normalised(sentence: str) -> str:
    """Lower case, words and numbers only, as ``sentences`` returns them."""
    return re.sub(r"[\W_]+", " ", sentence.lower()).strip()


def _gnu_sentences() -> Iterator[tuple[str, str]]:
    """Licence and sentence for every way to state a GNU licence: by name, identifier or notice."""
    for family, short, full, versions in GNU:
        for version in versions:
            words = normalised(version)
            numbers = {words, words.removesuffix(" 0")}
            for kind, ends in (("only", ("", " only")), ("or-later", (" or later", " or any later version", " or at your option any later version"))):
                license_ = f"{family}-{version}-{kind}"
                for end in ends:
                    yield license_, f"spdx license identifier {short} {words}{end}"
                    for name in (full, short, f"gnu {short}"):
                        for number in numbers:
                            yield license_, f"licensed under the {name} version {number}{end}"
                            yield license_, f"licensed under the {name} {number}{end}"
                for thing in ("program", "library", "software", "file"):
                    notice = f"this {thing} is free software you can redistribute it and or modify it under the terms of the {full} as published by the free software foundation"
                    number = words.removesuffix(" 0")
                    yield license_, f"{notice} version {number} of the license" if kind == "only" else f"{notice} either version {number} of the license or at your option any later version"


def _named_sentences() -> Iterator[tuple[str, str]]:
    """Licence and sentence for every other licence's names and its identifier."""
    for license_, names in NAMES.items():
        yield license_, "spdx license identifier " + normalised(license_)
        for name in names:
            for version in ("", "version "):
                yield license_, "licensed under the " + name.replace("(version) ", version)


_STATED = {sentence: license_ for license_, sentence in (*_named_sentences(), *_gnu_sentences())}
#: Known sentences by identifier. One that states a licence by itself is its own identifier.
SENTENCES = TEXTS | {sentence: sentence for sentence in _STATED}
#: Licences by the sentences that must follow each other. The first rule that matches at a place wins.
RULES = (*TEXT_RULES, *((license_, (sentence,)) for sentence, license_ in _STATED.items()))

#: A list number where a sentence may start, with what stands before it on its line.
LIST_NUMBER = r"(?:\A|(?<=[.:;!?])\s|\n[^\p{L}\p{N}\n]*\n)[^\p{L}\p{N}(]*+(?:\(?[0-9a-z]\)|[0-9]{1,2}\.)\s+"
#: Between two words of a sentence: a space or one line end.
GAP = r"(?: ?\n ?| )"
#: Ways to say that a work is under a licence. All count as "licensed under the".
STATES = r"\b(?:licensed|released|distributed|available|published|provided|offered|covered) under (?:the terms of )?(?:the |an? )?".replace(" ", GAP)


def _any_of(phrases: Iterable[str]) -> str:
    """A pattern for any of the phrases, the longest that fits. Phrases with a common first word share its branch."""
    by_first: dict[str, set[str]] = {}
    for phrase in phrases:
        first, _, rest = phrase.partition(" ")
        by_first.setdefault(first, set()).add(rest)
    return "|".join(re.escape(first) + ((f"(?:{GAP}(?:{_any_of(rests - {''})}))" + ("?" if "" in rests else "")) if rests - {""} else "")
                    for first, rests in sorted(by_first.items(), key=lambda item: (-len(item[0]), item[0])))


def sentences(text: Column, known: Iterable[str]) -> Column:
    """The normalised sentences of a text. List numbers at their start do not count.

    A sentence of ``known`` (normalised) also counts within a longer one, unless "not" stands
    before it. A line end, colon or semicolon may end a sentence or lie within a known one;
    a full stop and an empty line always end it.
    """
    known = [s for s in known if s]
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"(?<![\p{L}\p{N}])(l?gpl|agpl|mpl)?v(?:\.\s?)?(?=\d)", "$1 version "), r"(gpl(?:-| version )\d(?:\.\d)?)\+", "$1 or later")
    ended = F.regexp_replace(F.regexp_replace(plain, LIST_NUMBER, "\n\n"), r"(?<=[.!?])\s+", "\n\n")
    lines = F.regexp_replace(F.regexp_replace(ended, r"(?<=[:;])[^\S\n]+", "\n"), r"[^\p{L}\p{N}\n]+", " ")
    if known:
        starts = _any_of({" ".join(s.split(" ")[:3]) for s in known})
        lines = F.regexp_replace(F.regexp_replace(lines, STATES, "licensed under the "), rf"(?<!\bnot) (?=(?:{starts})(?:[ \n]|\z))", "\n")
    whole = rf"(?:{_any_of(known)})(?=[ \n]|\z)|" if known else ""
    parts = F.regexp_extract_all(lines, F.lit(rf"{whole}[\p{{L}}\p{{N}}][^\n]*"), F.lit(0))
    return F.transform(parts, lambda s: F.trim(F.regexp_replace(s, r"\s+", " ")))


def recognise_licenses(docs: DataFrame, known: dict[str, str] = SENTENCES, rules: tuple = RULES) -> DataFrame:
    """Licences that each document states, one row per occurrence.

    Returns ``doc_id``, ``license``, ``sentence_ids`` (those that matched) and ``occurrence``
    (from 1, in the order of the text). Known sentences only match together if no other
    sentence lies between them. Documents with null text or no licence have no row. Of
    repeated rows each counts.
    """
    spark = docs.sparkSession
    known = {name: normalised(text) for name, text in known.items()}
    codes = {name: f"{k:04d};" for k, name in enumerate(known)}
    table = F.broadcast(spark.createDataFrame([(text, codes[name]) for name, text in known.items()], "sentence string, code string"))
    longest = max(map(len, known.values()))
    found = (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
             .select("doc_id", "row", F.posexplode(sentences(F.col("text"), known.values())).alias("place", "sentence"))
             .where(F.length("sentence").between(1, longest)).join(table, "sentence"))
    ordered = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("place", "code"))).alias("found"))
    gap = "transform(found, (x, i) -> concat(if(i > 0 and x.place > found[i - 1].place + 1, '|', ''), x.code))"
    sequences = {"".join(codes[name] for name in names): (license_, names) for license_, names in reversed(rules)}
    pattern = "|".join("".join(codes[name] for name in names) for _, names in rules)
    named = F.broadcast(spark.createDataFrame([(s, license_, list(names)) for s, (license_, names) in sequences.items()], "sequence string, license string, sentence_ids array<string>"))
    matches = ordered.select("doc_id", F.posexplode(F.regexp_extract_all(F.array_join(F.expr(gap), ""), F.lit(pattern), F.lit(0))).alias("at", "sequence"))
    return matches.join(named, "sequence").select("doc_id", "license", "sentence_ids", (F.col("at") + 1).alias("occurrence"))
