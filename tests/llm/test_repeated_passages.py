"""Repeated passages against a search over all windows of small made-up texts."""

import random

import numpy as np
import pytest

from ledgerflow.llm import repeated_passages, text_chunks


def expected(rows, size):
    last = 1 << 62
    texts = [(last if i is None else i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for number, words in texts:
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            first[window] = min(first.get(window, last), number)
    out = []
    for number, words in texts:
        gone = {at + k for at in range(len(words) - size + 1) if first[tuple(words[at:at + size])] < number
                for k in range(size)}
        left = b" ".join(word for at, word in enumerate(words) if at not in gone)
        out.append((None if number == last else number, len(words), len(gone), left.decode()))
    return out


def made_up_rows(seed=1):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "bé", "c,", " ", "漢字"]) + str(rng.randint(0, 10**6))
    text = lambda count: " ".join(word() for _ in range(count))
    passages = [text(rng.choice([49, 50, 51, 64, 120])) for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [text(rng.randint(0, 90)) for _ in range(3)]
        rows.append((i * 3, f"{parts[0]}\n{rng.choice(passages)} \t{parts[1]} {rng.choice(passages)} {parts[2]}"))
    copied = rows[7][1]
    rows += [(i, copied) for i in range(1000, 1040)]
    rows += [(3, rows[1][1]), (3, rows[1][1]), (None, copied), (None, text(80)), (5000, None), (5001, ""),
             (5002, " \x0b\n"), (5003, "same " * 300), (5004, "same " * 49), (5005, "same " * 60), (-4, rows[20][1])]
    rows.append((6000, text(60_000) + " " + passages[2] + " " + "x" * 200_000))
    return rows


@pytest.mark.parametrize("size,chunk_chars", [(50, 4_000_000), (50, 3_000), (9, 20_000)])
def test_same_words_go_as_in_a_full_search(spark, monkeypatch, size, chunk_chars):
    rows = made_up_rows()
    pack = text_chunks.text_chunks
    monkeypatch.setattr(repeated_passages, "text_chunks", lambda docs: pack(docs, chunk_chars))
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id bigint, text string, chunk int, hash string")
    got = repeated_passages.without_repeats(docs.repartition(6), passage_words=size).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(rows, size)))


@pytest.mark.parametrize("period", repeated_passages.COVERS)
def test_covers_shift_any_two_offsets_together(period):
    positions = repeated_passages.COVERS[period]
    assert {(a - b) % period for a in positions for b in positions} == set(range(period))


def test_word_hashes_do_not_depend_on_place():
    words = [b"one", b"two", "größe".encode(), b"x" * 3_000_000, b"one", b"eno"]
    hashes = repeated_passages.word_hashes(b" \n" + b"  ".join(words) + b"\t")
    assert len(hashes) == 6 and hashes[0] == hashes[4] and len(np.unique(hashes)) == 5


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeated_passages.without_repeats(docs).count() == 0


def test_lists_take_little_more_than_the_steps_between_hashes():
    rng = np.random.default_rng(1)
    hashes, ids = rng.integers(0, 1 << 64, 100_000, np.uint64), np.sort(rng.integers(0, 1000, 100_000))
    size = lambda found: found.lists(1, 50)[["hashes", "ids"]].map(len).to_numpy().sum() / len(hashes)
    assert size(repeated_passages.Distinct(hashes & repeated_passages.ANCHOR_PART, np.zeros_like(ids))) < 4.5
    assert size(repeated_passages.Distinct(hashes, ids)) < 9.5
