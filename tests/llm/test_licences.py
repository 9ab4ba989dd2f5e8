"""Licence matches against a search over every run of words."""

import random
import re

from ledgerflow.llm import licences


def best_dice(text, template):
    """The highest Dice coefficient of any run of the template's length."""
    pairs, wanted = licences.template_pairs(text), licences.template_pairs(template)
    known, best = set(wanted), 0.0
    for at in range(max(1, len(pairs) - len(wanted) + 1)):
        run = set(pairs[at:at + len(wanted)])
        best = max(best, 2 * len(run & known) / (len(run) + len(known)))
    return best


def test_edited_texts_are_found_by_size_and_dice_alone(spark):
    texts = dict(licences.licence_templates()[:10])
    rng, rows = random.Random(9), []
    for name in ("GPL-3.0", "MIT", "BSD-2-Clause"):
        for share in (0.01, 0.05, 0.09, 0.3):
            words = [f"edit{i}" if rng.random() < share else word for i, word in enumerate(texts[name].split(" "))]
            rows.append((f"{name} {share}", "Words before. " + " ".join(words)))
    # Every long pair is changed, which leaves most of the text as it is.
    anchors = {a["pair"] for a in licences.compared("", texts["GPL-3.0"], 0.8)["anchors"][:60]}
    plain = texts["GPL-3.0"]
    for first, second in (pair.split(" ") for pair in sorted(anchors)):
        plain = re.sub(rf"(?i)\b{re.escape(first)}(\W+){re.escape(second)}\b", rf"{first}\1changed", plain, count=1)
    rows.append(("GPL-3.0 anchors", plain))
    found = {r.id: {n.licence for n in r.notices} for r in licences.find_licences(
        spark.createDataFrame(rows, "doc_id string, text string"), templates=list(texts.items())).collect()}
    for name, text in rows:
        licence = name.split(" ")[0]
        assert (licence in found[name]) == (best_dice(text, texts[licence]) >= licences.MIN_DICE), name
    assert "GPL-3.0" in found["GPL-3.0 anchors"]


def test_common_short_notices(spark):
    rows = {"Available under CC BY-SA 4.0.": "CC-BY-SA-4.0", "This is licensed under a CC BY 4.0 license": "CC-BY-4.0",
            "The code is MIT licensed.": "MIT", "License: MIT": "MIT", "Licensed under the GPL v3 or later.": "GPL-3.0",
            "He lost his licence under the new law.": None, "A license to print money": None}
    found = licences.find_licences(spark.createDataFrame([(text, text) for text in rows], "doc_id string, text string"))
    assert {r.id: {n.licence for n in r.notices} for r in found.collect()} == {
        text: {licence} if licence else set() for text, licence in rows.items()}


def test_empty_table(spark):
    assert licences.find_licences(spark.createDataFrame([], "doc_id int, text string")).count() == 0
