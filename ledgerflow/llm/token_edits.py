"""Token counts of edited documents without encoding them anew.

Every document gets a segment tree over runs of its pre-tokens.  A leaf
holds a run's text and its token count, and inner nodes hold the characters
and tokens below them.  An edit finds its leaves by descending along the
character sums, re-encodes only these and the runs beside them, and updates
the sums above.  Pre-tokens depend on little more than the next character,
so the tree only has to grow the region until its end is a boundary between
pre-tokens again; all that follows keeps its tokens.

Edits apply in order, each to the text that the earlier ones left, and are
given in code points.

Odd input: NULL and empty texts have no tokens and can be added to; NULL
edits mean none; positions beyond the text are moved to its end; repeated
rows stay; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.byte_pairs import encoder, pre_tokens

#: Pre-tokens in a leaf.
RUN = 32
EDITS = "array<struct<start: int, length: int, replacement: string>>"
COUNTS = "tokens_before bigint, tokens_after bigint, encoded_again bigint, edited_text string"


class TokenTree:
    """A text's runs of pre-tokens with sums of characters and tokens."""

    def __init__(self, text: str, count: Callable[[list[str]], int]) -> None:
        self.count = count
        words = pre_tokens(text)
        runs = [words[i:i + RUN] for i in range(0, len(words), RUN)] or [[]]
        self.texts = ["".join(run) for run in runs]
        self.leaves = 1 << (len(runs) - 1).bit_length()
        self.sums = np.zeros((2 * self.leaves, 2), np.int64)
        self.sums[self.leaves:self.leaves + len(runs)] = [
            (len(text), count(run)) for text, run in zip(self.texts, runs)]
        for node in range(self.leaves - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
        self.encoded_again = 0

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where the leaf begins."""
        node, begin = 1, 0
        while node < self.leaves:
            node *= 2
            if begin + self.sums[node, 0] <= at and self.sums[node + 1, 0]:
                begin += int(self.sums[node, 0])
                node += 1
        return node - self.leaves, begin

    def _put(self, leaf: int, text: str, tokens: int) -> None:
        self.texts[leaf] = text
        node = leaf + self.leaves
        self.sums[node] = len(text), tokens
        while node > 1:
            node //= 2
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def _beside(self, leaf: int, step: int) -> int | None:
        """The next leaf with text in a direction."""
        leaf += step
        while 0 <= leaf < len(self.texts) and not self.texts[leaf]:
            leaf += step
        return leaf if 0 <= leaf < len(self.texts) else None

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace ``length`` characters from ``start``."""
        start = min(max(0, start), int(self.sums[1, 0]))
        end = min(start + max(0, length), int(self.sums[1, 0]))
        first, begin = self._find(start)
        before = self._beside(first, -1)
        if before is not None:
            first, begin = before, begin - len(self.texts[before])
        last, old = first, self.texts[first]
        while begin + len(old) < end:
            last = self._beside(last, 1)
            old += self.texts[last]
        text = old[:start - begin] + replacement + old[end - begin:]
        while True:
            after = self._beside(last, 1)
            words = pre_tokens(text + (self.texts[after] if after is not None else ""))
            ends = np.cumsum([len(word) for word in words])
            cut = int(np.searchsorted(ends, len(text)))
            if after is None or not text or ends[cut] == len(text):
                break
            text, last = text + self.texts[after], after
        kept = words[:cut + 1] if text else []
        self.encoded_again += len(kept)
        for leaf in range(first + 1, last + 1):
            if self.texts[leaf]:
                self._put(leaf, "", 0)
        self._put(first, text, self.count(kept))


def count_edited_tokens(text: Column, edits: Column, docs: DataFrame, ranks: dict[bytes, int]) -> Column:
    """struct(tokens_before, tokens_after, encoded_again, edited_text) per row.

    ``encoded_again`` is the number of pre-tokens that the edits touched.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf(COUNTS)
    def counted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        bpe, known = encoder(shared.value), {}

        def count(words: list[str]) -> int:
            total = 0
            for word in words:
                size = known.get(word)
                if size is None:
                    if len(known) > 1_000_000:
                        known.clear()
                    size = known[word] = len(bpe.encode_ordinary(word))
                total += size
            return total

        for texts, edits in batches:
            out = []
            for text, changes in zip(texts, edits):
                tree = TokenTree(text or "", count)
                before = tree.tokens
                for change in changes if changes is not None else ():
                    tree.edit(change["start"] or 0, change["length"] or 0, change["replacement"] or "")
                out.append((before, tree.tokens, tree.encoded_again, "".join(tree.texts)))
            yield pd.DataFrame(out, columns=["tokens_before", "tokens_after", "encoded_again", "edited_text"])

    return counted(text, edits.cast(EDITS))
