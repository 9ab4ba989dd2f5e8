"""Token groups and link counts against a plain search on small made-up texts."""

import collections
import os
import random

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerflow.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def made_up_texts():
    rng = random.Random(6)
    words = "the and größe 漢字 1,000 it's \U0001f600 ¿qué? a b \n\n <|endoftext|> <s> ▁ unbelievable  x".split(" ")
    texts = [" ".join(rng.choices(words[:rng.randint(3, len(words))], k=rng.randint(1, 60))) for _ in range(80)]
    return texts + [None, "", " ", "  \n", "x", "\x00\x01", "▁", texts[0], texts[0], "a long text, 'tis. " * 4000]


def spans(tokens):
    ends = [0]
    for token in tokens:
        ends.append(ends[-1] + len(token))
    return list(zip(ends, ends[1:]))


def expected(rows):
    tokenizer = Tokenizer.from_file(PATHS[0])
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    letters = token_alignment.byte_letters()
    found, held = [], collections.Counter()
    for number, text in rows:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                   else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        at_a, at_b, groups, links, i, j = spans(bytes_a), spans(bytes_b), [], [], 0, 0
        for end in sorted({end for _, end in at_a} & {end for _, end in at_b}):
            k = next(k for k in range(i, len(a)) if at_a[k][1] == end) + 1
            m = next(m for m in range(j, len(b)) if at_b[m][1] == end) + 1
            groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
            links += [(a[x], b[y]) for x in range(i, k) for y in range(j, m)
                      if at_a[x][0] < at_b[y][1] and at_b[y][0] < at_a[x][1]]
            i, j = k, m
        held.update(set(links))
        found.append((number, len(a), len(b), len(groups), ";".join(groups), links))
    most = collections.Counter()
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    return [(*row, len(links), sum(held[link] == most[link[0]] for link in links), sum(held[link] for link in links))
            for *row, links in found]


@pytest.mark.parametrize("chunk_chars, common_share", [(2_000, 1e-6), (2_000, 0.01), (4_000_000, 0.01), (4_000_000, 2)])
def test_groups_and_counts_equal_a_plain_search(spark, monkeypatch, chunk_chars, common_share):
    monkeypatch.setattr(token_alignment, "SLICE_CHARS", 5_000)
    rows = [(i if i else None, text) for i, text in enumerate(made_up_texts())]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id bigint, text string, chunk int, pairs string")
    alignments = token_alignment.align_tokens(docs.repartition(3), token_alignment.read_files(*PATHS), chunk_chars=chunk_chars)
    got = [(r.id, r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum)
           for r in token_alignment.with_link_counts(alignments, common_share).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected(rows)))


def test_equal_pieces_are_tokenized_once():
    class Counting(token_alignment.Pair):
        def encode(self, texts):
            seen.extend(texts)
            return super().encode(texts)

    seen, pair = [], Counting(*token_alignment.read_files(*PATHS))
    texts = ["the cat and the dog ", "", "the\n  cat\xa0 and", "  the  dog", " "] * 3
    for part, frame in token_alignment.aligned_by_piece(texts, pair):
        whole = token_alignment.aligned(texts[part], token_alignment.Pair(*token_alignment.read_files(*PATHS)))
        assert frame["groups"].tolist() == whole["groups"].tolist()
        assert frame["n_links"].tolist() == whole["n_links"].tolist()
    assert len(seen) == len(set(seen)) and "the" in seen


def test_short_texts_are_encoded_together():
    class Recorder:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    texts = ["the", "cat's", "sat\n", "on", " the", "", "mat. ", "12", "\xa0x"]
    pair = token_alignment.Pair(*token_alignment.read_files(*PATHS))
    alone = [pair.encode([text])[0][0].tolist() for text in texts]
    seen, tokenizer, pair.a = [], pair.a, Recorder()
    ids, sizes = pair.encode(texts)[0]
    assert ids.tolist() == sum(alone, []) and sizes.tolist() == [len(some) for some in alone]
    assert seen == [" the cat's sat\n", " on  the mat. ", " 12 \xa0x"]


def test_links_of_common_pairs_are_counted_in_place():
    common = pd.DataFrame({"pair": [3, 7], "count": [5, 2], "best": [True, False]})
    pairs, times = ([np.array(some, kind).tobytes() for some in lists] for kind, lists in (
        ("<i8", [[3, 7], [], [2, 3, 9]]), ("<u4", [[1, 4], [], [1, 2, 3]])))
    found = token_alignment.counted(pd.DataFrame({"pairs": pairs, "times": times}), common)
    assert found["n_best"].tolist() == [1, 0, 2] and found["count_sum"].tolist() == [13, 0, 10]
    assert [np.frombuffer(some, "<i8").tolist() for some in found["pairs"]] == [[], [], [2, 9]]
    assert [np.frombuffer(some, "<u4").tolist() for some in found["times"]] == [[], [], [1, 3]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    alignments = token_alignment.align_tokens(docs, token_alignment.read_files(*PATHS))
    assert token_alignment.with_link_counts(alignments).count() == 0
