"""Licence texts and notices in documents, by word pairs in common with templates.

Templates are whole licence texts and the notices that authors put under
their works.  A document is read as one run of lower-case words, so a
notice may lie within a paragraph or go over several lines.  Templates that
are too long to come close to any run of the document are left out by their
size.  Wherever a telling word pair of another template occurs, the run of
the template's length around it is compared with the template by the Dice
coefficient of their word pairs.  Of matches that overlap, the one with the most pairs in common
counts.  SPDX-License-Identifier lines are read as they are.

The comparison is one expression over built-in functions: no shuffle, no
join.  Texts without any of the words that mark a template are not compared.

Odd input: NULL and empty texts have no notice; repeated rows stay; an
empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import bind, lines

MIN_DICE = 0.8
#: Every template holds one of these; texts without them are not compared.
HINTS = ("licen", "copyright", "gpl", "apache", "cc by", "cc-by", "creative commons")

#: SPDX identifiers and the notices that authors put under their works.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright to this work.",
}

#: How notices name a licence after "under".
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache-2.0"],
    "MIT": ["the MIT License", "an MIT License", "MIT License"],
    "GPL-3.0": ["the GNU General Public License v3.0", "the GNU GPL version 3", "the GPL version 3", "the GPLv3", "the GPL v3", "GPL-3.0"],
    "GPL-2.0": ["the GNU General Public License v2.0", "the GNU GPL version 2", "the GPL version 2", "the GPLv2", "the GPL v2", "GPL-2.0"],
    "LGPL-3.0": ["the GNU LGPL version 3", "the LGPL version 3", "the LGPLv3"],
    "AGPL-3.0": ["the GNU AGPL version 3", "the AGPL version 3", "the AGPLv3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0 License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "CC-BY-4.0": ["a Creative Commons Attribution 4.0 International License", "CC BY 4.0", "a CC BY 4.0 license"],
    "CC-BY-SA-4.0": ["a Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0", "a CC BY-SA 4.0 license"],
    "CC-BY-NC-4.0": ["a Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0", "a CC BY-NC 4.0 license"],
}

#: How notices name a licence elsewhere.
SHORT_NOTICES = {
    "Apache-2.0": ["License: Apache-2.0", "License: Apache 2.0", "is Apache 2.0 licensed"],
    "MIT": ["License: MIT", "is MIT licensed"],
    "GPL-3.0": ["License: GPL-3.0", "License: GPLv3"],
    "GPL-2.0": ["License: GPL-2.0", "License: GPLv2"],
}

MARKS = ".,;:()\"'`\u2018\u2019\u201c\u201d"
#: Between words: all but letters, digits and the hyphens inside words.
BREAK = r"(?:[^a-z0-9\u0080-\uffff-]|(?<![a-z0-9\u0080-\uffff])-|-(?![a-z0-9\u0080-\uffff]))+"
SPDX = r"(?i)SPDX-License-Identifier:\s*([^\r\n*<>]+)"

TEMPLATE = "array<struct<licence:string,size:int,pairs:array<string>,anchors:array<struct<pair:string,at:int>>>>"


def licence_templates() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of every known licence text and notice."""
    texts = {path.stem: path.read_text() for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
    # The Affero licence is this text under its own name, but for one section.
    texts["AGPL-3.0"] = re.sub("(?i)GNU General Public", "GNU Affero General Public", texts["GPL-3.0"])
    named = [(licence, f"{verb} under {name}") for licence, names in NAMES.items() for name in names
             for verb in ("licensed", "released", "distributed", "available", "under the terms of and")]
    short = [(licence, text) for licence, texts in SHORT_NOTICES.items() for text in texts]
    return [*texts.items(), *NOTICES.items(), *named, *short]


def template_pairs(text: str) -> list[str]:
    plain = text.lower().translate(dict.fromkeys(map(ord, MARKS)))
    words = [word for word in re.split(BREAK, plain) if word]
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def least_share(min_dice: float) -> float:
    """The least share of a template's pairs that a run has in common with it.

    With c pairs in common of n and m, Dice is 2c / (n + m), and c <= n.  The
    run must have this share of the template's size, too.
    """
    return min_dice / (2 - min_dice)


def compared(licence: str, text: str, min_dice: float) -> dict:
    """A template with its telling pairs as anchors: one more than a run that
    is close enough can lack.

    Pairs that the template holds once come first, as they say where the run
    starts, and among them long ones, as these are rare elsewhere.
    """
    pairs = template_pairs(text)
    times, first = Counter(pairs), {pair: at for at, pair in reversed(list(enumerate(pairs)))}
    count = int((1 - least_share(min_dice)) * len(first)) + 1
    anchors = sorted(first, key=lambda pair: (times[pair], -len(pair), pair))[:count]
    return {"licence": licence, "size": len(pairs), "pairs": list(first),
            "anchors": [{"pair": pair, "at": first[pair]} for pair in anchors]}


def numbered_words(text: Column) -> Column:
    """array of struct(line_no, word)"""
    plain = F.translate(F.lower(text), MARKS, "")
    return F.flatten(F.transform(lines(plain), lambda line, i: F.transform(
        F.array_remove(F.split(line, BREAK), ""), lambda word: F.struct(i.alias("line_no"), word.alias("word")))))


def matches(words: Column, templates: list[dict], min_dice: float) -> Column:
    """Every run of words close to a template, the most pairs in common first."""
    known = F.from_json(F.lit(json.dumps(templates)), TEMPLATE)
    telling = sorted({anchor["pair"] for template in templates for anchor in template["anchors"]})
    pairs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda word, i: F.concat(
        word["word"], F.lit(" "), F.get(words, i + 1)["word"]))

    def runs(pairs: Column, hits: Column) -> Column:
        def of_template(template: Column) -> Column:
            starts = F.array_distinct(F.flatten(F.transform(template["anchors"], lambda anchor: F.transform(
                F.filter(hits, lambda hit: hit["pair"] == anchor["pair"]),
                lambda hit: F.greatest(hit["at"] - anchor["at"], F.lit(0))))))

            def scored(start: Column) -> Column:
                run = F.array_distinct(F.slice(pairs, start + 1, template["size"]))
                return bind(run, lambda run: bind(F.size(F.array_intersect(run, template["pairs"])), lambda common: F.struct(
                    common.alias("common"), (2 * common / (F.size(run) + F.size(template["pairs"]))).alias("dice"),
                    template["licence"].alias("licence"), start.alias("at"), (start + template["size"]).alias("end"))))

            return F.filter(F.transform(starts, scored), lambda run: run["dice"] >= min_dice)

        near = F.filter(known, lambda template: F.size(template["pairs"]) * least_share(min_dice) <= F.size(pairs))
        return F.reverse(F.array_sort(F.flatten(F.transform(near, of_template))))

    def with_hits(pairs: Column) -> Column:
        hits = F.filter(F.transform(pairs, lambda pair, i: F.struct(pair.alias("pair"), i.alias("at"))),
                        lambda hit: hit["pair"].isin(telling))
        return bind(hits, lambda hits: F.when(F.size(hits) > 0, runs(pairs, hits)))

    return bind(pairs, with_hits)


def apart(found: Column) -> Column:
    """The runs that overlap none before them."""
    return F.filter(found, lambda run, i: ~F.exists(F.slice(found, 1, i), lambda other: (
        other["at"] <= run["end"]) & (run["at"] <= other["end"])))


def spdx_notices(text: Column) -> Column:
    """The licences that SPDX-License-Identifier lines name."""
    def named(line: Column, i: Column) -> Column:
        names = F.regexp_extract_all(F.regexp_extract(line, SPDX, 1), F.lit(r"[A-Za-z0-9.+-]*[A-Za-z0-9+]"), F.lit(0))
        return F.transform(F.filter(names, lambda name, at: ~F.upper(name).isin("AND", "OR", "WITH") & ~F.coalesce(
            F.upper(F.get(names, at - 1)) == "WITH", F.lit(False))), lambda name: F.struct(
                i.alias("line_no"), F.regexp_replace(name, r"-(only|or-later)$|\+$", "").alias("licence"),
                F.lit(1.0).alias("dice")))

    return F.flatten(F.transform(lines(text), named))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[tuple[str, str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """(id, notices) per document; notices holds line number, licence and dice."""
    templates = licence_templates() if templates is None else templates
    if any(not any(hint in text.lower() for hint in HINTS) for _, text in templates):
        raise ValueError(f"every template must hold one of {HINTS}")
    text, known = docs[text_col], [compared(*template, min_dice) for template in templates]
    found = bind(numbered_words(text), lambda words: bind(matches(words, known, min_dice), lambda runs: F.transform(
        apart(runs), lambda run: F.struct(F.get(words, run["at"])["line_no"].alias("line_no"),
                                          run["licence"].alias("licence"), run["dice"].alias("dice")))))
    none = F.array().cast("array<struct<line_no:int,licence:string,dice:double>>")
    notices = F.array_sort(F.concat(F.coalesce(found, none), spdx_notices(text)))
    speaks = F.lower(text).rlike("|".join(HINTS))
    return docs.select(docs[id_col].alias("id"), F.when(speaks, notices).otherwise(none).alias("notices"))
