"""Collocations of small made-up texts, against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from custodia.llm import phrases


def expected(rows, longest, least, top):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts.update((lang or "und", tuple(found[i:i + size])) for i in range(len(found) - size + 1))
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    out = []
    for (lang, phrase), a in candidates.items():
        longer = [n for (other, p), n in candidates.items() if other == lang and len(p) > len(phrase)
                  and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
        if any(100 * n >= 50 * a for n in longer):
            continue
        cuts = [(10**6 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(phrase), counts[lang, phrase[:k]], counts[lang, phrase[k:]], words[lang]))
    out.sort(key=lambda r: (r[0], r[1], r[2], r[3].encode()))
    seen, ranked = Counter(), []
    for lang, score, a, phrase, left, right, n in out:
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], phrase, -a, left, right, n, -score))
    return ranked


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(12)] + ["É", "ÀB", "日本", "the", "The", "a\x0bb", "x\xa0y", "no\x1cbreak"]
    texts = ["".join(draw.choice(words) + draw.choice([" "] * 9 + ["\t ", ", ", ".\n"]) for _ in range(draw.randint(0, 90))) for _ in range(150)]
    odd = [(None, "en"), ("", None), ("   ", "en"), ("...", "de"), ("b b b b b b b b b b b b b b", None), ("rare words " * 12, "xx")]
    return [(t, draw.choice(["en", "en", "de", None, "und"])) for t in texts] + odd + [("one  Two three. " * 15, "en")] * 3


@pytest.mark.parametrize("longest, top", [(3, 2000), (4, 7)])
def test_collocations_equal_a_plain_count(spark, rows, longest, top):
    table = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS n", "'x' AS phrase").repartition(4)
    got = phrases.collocations(table, longest, 5, top=top)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, longest, 5, top)


def test_phrases_the_sample_missed_are_found(spark, rows):
    table = spark.createDataFrame([(t or "", g or "und") for t, g in rows], "text string, lang string")
    complete, _ = phrases.frequent_phrases(table, 3, 5, fraction=1.0)
    unsampled, _ = phrases.frequent_phrases(table, 3, 5, fraction=0.0)
    assert sorted(map(tuple, unsampled.collect())) == sorted(map(tuple, complete.collect()))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
