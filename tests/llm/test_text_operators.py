"""Text operators against plain Python on small made-up rows.

The addresses, numbers and licence lines below are invented for the tests.
"""

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (
    benchmark_overlap, byte_pairs, coded_words, licences, near_duplicates, page_text,
    personal_data, quality_rules, token_edits, web_archive)
from ledgerflow.llm.components import connected_components
from ledgerflow.session import work_path

WORDS = "the of and to in is it on thou ner sting rea héa ond été lich".split()


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def made_up_texts(count=60, seed=1):
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        lines = [" ".join(rng.choices(WORDS, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 6))]
        texts.append("\n".join(lines + lines[:rng.randint(0, 1)]))
    return texts + ["", None, "  \t\x0b\n", "x", "a b c " * 3000, "it's 1,000 ²   漢字 \U0001f600!!", texts[0], texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a missing id and columns named like internal ones."""
    rows = [(i if i != 5 else None, t, "h1" if i % 3 else None, "x", i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, line string, print int").repartition(3)


def test_quality_measures(docs):
    got = {(r.id, r.text_key): r for r in quality_rules.judge_documents(docs).collect()}
    keys = docs.select("doc_id", "text", F.xxhash64("text").alias("k")).collect()
    assert len(got) == len(keys)
    for row in keys:
        text, r = row.text or "", got[row.doc_id, row.k]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = collections.Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(2)
    body = lambda: " ".join(str(rng.random()) for _ in range(60))
    article = f"{body()}\n{body()}"
    rows = [(i, f"Read more on our site\n{body()}", "h") for i in range(40)]
    rows += [(100 + i, article, "h") for i in range(40)]
    kept = quality_rules.clean_documents(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    texts = [r.text for r in kept.collect()]
    assert len(texts) == 80 and texts.count(article) == 40
    assert not any("Read more" in text for text in texts)


def test_boilerplate_of_several_lines_goes(spark):
    rng = random.Random(3)
    own = lambda: " ".join(str(rng.random()) for _ in range(30))
    template = [f"{rng.random()} {rng.random()}" for _ in range(40)]
    rows = [(i, "\n".join([*template, own(), own(), own()]), "h") for i in range(14)]
    rows += [(100 + i, f"{own()}\n{own()}", "h") for i in range(126)]
    kept = quality_rules.clean_documents(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts == {i: "\n".join(line for line in text.split("\n") if line not in template) for i, text, _ in rows}


def test_long_boilerplate_goes_from_a_large_host(spark):
    rng = random.Random(4)
    own = lambda: " ".join(str(rng.random()) for _ in range(60))
    passage = " ".join(f"made{i}" for i in range(60))
    rows = [(i, f"{passage}\nYes.\n{own()}" if i < 12 else own(), "h") for i in range(600)]
    kept = quality_rules.clean_documents(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts == {i: text.replace(f"{passage}\n", "") for i, text, _ in rows}


def test_benchmark_words_hit(spark, docs):
    items = [("a", " ".join(made_up_texts()[3].split()[:14]).upper()), ("b", "x"), ("c", None), ("b", "x"), (None, "of")]
    table = spark.createDataFrame(items, "item_id string, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    wanted = {}
    for item, text in items:
        words = split.findall((text or "").translate(lower)) if item else []
        for i in range(max(1, len(words) - 9) if words else 0):
            wanted[tuple(words[i:i + 10])] = item
    for limit in (10**6, 40):
        found = benchmark_overlap.find_overlaps(docs, table, max_item_chars=limit).withColumn(
            "n", benchmark_overlap.hit_words(F.col("hits"))).collect()
        assert len(found) == docs.count()
        for row in found:
            words, hit, names = split.findall((row.text or "").translate(lower)), set(), set()
            for window, item in wanted.items():
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        names.add(item)
            assert (row.n, row["items"]) == (len(hit), sorted(names))


def test_fingerprint_links_match_all_pairs(spark):
    rng = random.Random(1)
    centre, prints = rng.getrandbits(64), set()
    for _ in range(500):
        value = centre
        for bit in rng.sample(range(64), rng.randint(0, 5)):
            value ^= 1 << bit
        prints.add(near_duplicates._signed(value))
    prints = sorted(prints | {near_duplicates._signed(rng.getrandbits(64)) for _ in range(50)})
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    table = spark.createDataFrame([(p,) for p in prints], "print bigint")
    for crowded in (8, 10**9):
        found = connected_components(near_duplicates.fingerprint_links(table, 3, crowded))
        got = {r.node: r.root for r in found.collect()}
        assert all(got.get(p, p) == find(p) for p in prints)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, text), (1, text), (2, text + " more"), (9, "other words here"), (7, None), (8, "")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 7, 9]


def test_encoding_matches_and_decodes(docs, ranks):
    encoded = byte_pairs.encode_documents(docs, ranks)
    got = encoded.select("id", "token_ids", byte_pairs.decode_tokens(F.col("token_ids"), ranks).alias("back")).collect()
    bpe = byte_pairs.encoder(ranks)
    want = sorted((np.array(bpe.encode_ordinary(r.text or ""), "<u4").tobytes(), (r.text or "").encode())
                  for r in docs.collect())
    assert sorted((bytes(r.token_ids), bytes(r.back)) for r in got) == want


def test_edited_counts_equal_a_new_encoding(ranks):
    bpe, rng = byte_pairs.encoder(ranks), random.Random(3)
    letters = "ab  \n'sétll 12,.!  "
    random_text = lambda n: "".join(rng.choices(letters, k=n))
    for _ in range(300):
        text = random_text(rng.choice([0, 3, 40, 400]))
        tree = token_edits.TokenTree(text, lambda words: sum(len(bpe.encode_ordinary(w)) for w in words))
        for _ in range(4):
            at, gone, new = rng.randint(0, len(text)), rng.choice([0, 1, 3, 60]), random_text(rng.choice([0, 1, 80]))
            tree.edit(at, gone, new)
            text = text[:at] + new + text[at + gone:]
            assert "".join(tree.texts) == text and tree.tokens == len(bpe.encode_ordinary(text))


def test_lists_of_lower_case_words():
    texts = ["The end\tthe\x0b END. ", None, "", " \n ", "É é\xa0x \x1cA\u2003b", "the"]
    words, codes = coded_words.lower_words(texts)
    assert [[words[code] for code in text] for text in codes] == [
        [word.decode() for word in (text or "").encode().lower().split()] for text in texts]
    assert len(set(words)) == len(words) and words[:2] == ["the", "end"]


def test_equal_words_of_all_chunks_meet_in_one_part(spark):
    rows = [(i, i % 2 > 0, f"one two two w{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "id bigint, mark boolean, text string").repartition(3)
    lists = coded_words.word_lists(coded_words.lower_chunks(docs, 40), 5).toPandas()
    parts, marked = collections.defaultdict(set), collections.Counter()
    for row in lists.itertuples():
        for word, n in zip(coded_words.unpack_words(row.lengths, row.letters), coded_words.unpack(row.marked)):
            parts[word].add(row.part)
            marked[word] += n
    assert all(len(found) == 1 for found in parts.values()) and lists["chunk"].nunique() > 3
    assert (marked["one"], marked["two"], marked["w1"], marked["w2"]) == (6, 12, 1, 0) and len(parts) == 14


def test_personal_data(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        mail, phone = f"user{rng.randint(1, 99)}@mail.example.com", f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        rows.append((i, f"write to {mail} or call {phone} on day {rng.randint(1, 31)}"))
    table = spark.createDataFrame(rows + [(900, None), (901, "no data here"), (902, "")], "doc_id int, text string")
    tagger = personal_data.train_tagger(table)
    texts = [text for _, text in rows[300:]]
    tagged = [set(personal_data.spans_of(t, tags)) for t, tags in zip(texts, personal_data.tagged_texts(texts, tagger))]
    wanted = [set(personal_data.pattern_spans(t)) for t in texts]
    assert sum(len(a & b) for a, b in zip(tagged, wanted)) > 0.9 * sum(map(len, wanted))
    clean = table.select("doc_id", personal_data.redacted(table.text, personal_data.find_personal_data(table)).alias("t"))
    got = {r.doc_id: r.t for r in clean.collect()}
    assert got[901] == "no data here" and got[900] is None
    assert all("@" not in got[i] and "555" not in got[i] for i in range(400))


def test_long_addresses_are_read_whole():
    class Tagger:
        def decode(self, windows):
            return np.ones(windows.shape, np.int8)

    for before in range(0, 130, 13):
        address = "é" * 70 + "@" + "b" * 70 + ".org"  # made up for the test
        text = "w " * before + address + " w" * 200
        tags, = personal_data.tagged_texts([text], Tagger())
        assert tags[2 * before:2 * before + len(address)].all() and not tags[-100:].any()


def test_archives_round_trip_in_order(spark):
    rows = [(1, "http://b.com/x", "aé"), (2, "http://a.com", "aé"), (3, None, None), (4, "http://b.com/x", ""),
            (5, "http://b.com/x", "x\r\n\r\ny"), (None, "u", "aé")]
    path = work_path(spark, "archives")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path,
                               "2020-01-01T00:00:00Z", records_per_file=2)
    got = web_archive.capture_index(spark, path).collect()
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert {r.page_id: (r.payload_digest, r.refers_to) for r in got} == {
        page: (digest(html), {1: 2, 3: 4, None: 2}.get(page)) for page, _, html in rows}


def test_licence_notices(spark):
    rows = [(1, "some text\n Licensed under  the Apache License, version 2.0\nmore"), (2, None), (3, "the license of an MIT man")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.id: [n.licence for n in r.notices or []] for r in found} == {1: ["Apache-2.0"], 2: [], 3: []}


def test_licence_texts_and_notices_in_running_text(spark):
    texts = dict(licences.licence_templates()[:10])
    rows = [(name, f"Some words before.\n{text}\nand after") for name, text in texts.items()]
    rows += [("wrapped", "# This file is licensed under the Apache\n# License, Version 2.0."),
             ("inside", "We wrote it in May. It is licensed under the MIT License. Write to us about it."),
             ("spdx", "x = 1\n// SPDX-License-Identifier: (ISC OR GPL-2.0-only WITH Classpath-exception-2.0)"),
             ("none", "A driving licence costs more under the new law.")]
    found = {r.id: {n.licence for n in r.notices} for r in licences.find_licences(
        spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert found == {name: {name} for name in texts} | {
        "wrapped": {"Apache-2.0"}, "inside": {"MIT"}, "spdx": {"ISC", "GPL-2.0"}, "none": set()}


def test_page_text_with_and_without_an_article(spark):
    menu, notice = "<ul><li>Home and News and Sport and Weather</li></ul>", "<p>All rights on this site are reserved for us</p>"
    rows = [(i, "http://h.com/", f"<body>{menu}<p>{w}{w} story goes {w}way</p>{notice}") for i, w in enumerate("abc")]
    rows += [(9, "http://h.com/", "<nav>Menu</nav><article><h1>A &amp; B</h1><p>one<br>two <i>th</i>ree<div class=ad>Buy</div></article><p>x"),
             (10, None, None), (11, "http://h.com/", "")]
    got = {r.id: r.main_text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {0: "aa story goes away", 1: "bb story goes bway", 2: "cc story goes cway",
                   9: "A & B\none two three", 10: "", 11: ""}


def test_page_text_leaves_out_comments_marked_up_as_articles():
    comment = '<article class="user comment-body"><p>Nice</p><article class="comment">Yes</article> me too</article>'
    page = f'<article class="has-sidebar"><p>One</p><div class="with-ads">Two</div>{comment}<p>Three</p></article>'
    assert page_text.page_blocks(page) == (True, ["One", "Two", "Three"])
    page = f'<article>One</article><section class="comments">{comment} more</section><article>Two</article>'
    assert page_text.page_blocks(page) == (True, ["One", "Two"])


def test_page_text_keeps_phrases_and_texts_published_twice(spark):
    menu = "".join(f"<li>{word}</li>" for word in "Home News Sport Weather Travel Food Contact".split())
    texts = [f"Tale {i} says that at the end of the day it was {i} again" for i in range(20)]
    texts.append(texts[0])
    rows = [(i, "http://h.com/", f"<ul>{menu}</ul><p>{text}</p>") for i, text in enumerate(texts)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.id: r.main_text for r in got} == dict(enumerate(texts))


def test_page_text_compares_all_pages_of_a_host_by_suffix_arrays(spark):
    """Pages are made up from few blocks, so that runs of all lengths recur by chance."""
    rng = random.Random(4)
    pages = [rng.choices(["a", "b c", "d e f", "g h i j"], k=rng.randint(0, 7)) for _ in range(60)]
    pages += pages[:9]
    tags = [("<article>", "</article>") if i % 3 == 0 else ("<div>", "</div>") for i in range(len(pages))]
    rows = [(i, f"http://h{i % 2}.com/{i}", "".join(f"<p>{b}</p>" for b in blocks).join(tags[i]))
            for i, blocks in enumerate(pages)]

    def runs(blocks):
        return {(a, b) for a in range(len(blocks)) for b in range(a + 1, len(blocks) + 1)
                if len(" ".join(blocks[a:b]).split()) >= 6}

    wanted = {}
    for i, blocks in enumerate(pages):
        alike = {tuple(p) for j, p in enumerate(pages) if j % 2 == i % 2 and (j % 3 == 0) == (i % 3 == 0)}
        gone = set()
        for a, b in runs(blocks):
            on = sum(any(list(p[k:k + b - a]) == blocks[a:b] for k in range(len(p))) for p in alike)
            if on >= max(3, len(alike) ** 0.5):
                gone |= set(range(a, b))
        kept = [block for k, block in enumerate(blocks) if k not in gone or i % 3 == 0]
        wanted[i] = ("\n".join(kept), len(gone))
    assert {bool(n) for i, (_, n) in wanted.items() if i % 3 == 0} == {True, False}
    frame = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(3)
    got = {r.id: (r.main_text, r.n_repeated) for r in page_text.extract_text(frame).collect()}
    assert got == wanted
