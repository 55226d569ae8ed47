"""Spelling variants against a comparison of all pairs of words. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from cellpulse.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _variants(texts: list[str | None], least_chars: int, least_count: int) -> set[tuple]:
    found = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or "")))
    words = {w: n for w, n in found.items() if len(w) >= least_chars and n >= least_count}
    near = {w: [x for x in words if _near(w, x)] for w in words}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        forms[w] = best if best and words[best] >= 2 * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, n, len(near[w]), words.get(forms[w])))
    return rows


def test_variants_match_all_pairs(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abé", [6, 3, 1], k=pick.randint(1, 5))) for _ in range(400)]
    texts = [None, "", "42 -- !", *(" ".join(w.upper() if pick.random() < 0.2 else w for w in pick.choices(words, k=120)) for _ in range(40))]
    frame = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], "doc_id long, text string, n int, word string")
    for least_chars, least_count in ((1, 1), (3, 4)):
        found = spelling.spelling_variants(frame, least_chars, least_count).collect()
        assert {tuple(row) for row in found} == _variants(texts, least_chars, least_count)
        assert len({row["word"] for row in found}) == len(found)


def test_long_words_and_long_chains(spark):
    stem = "ab" * 70
    texts = [" ".join([stem] * 9 + [stem + "c"] * 3 + [stem[:-1]] * 2)] + ["abcde" + "x" * k + " " for k in range(6) for _ in range(3**k)]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = spelling.spelling_variants(frame, 5, 1).collect()
    assert {tuple(row) for row in found} == _variants(texts, 5, 1)
    assert {row["root"] for row in found} == {stem, "abcdexxxxx"}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(1, None)], "doc_id long, text string")).count() == 0
