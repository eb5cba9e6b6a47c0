"""Phrase mining against plain counting of all phrases, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from venuelens.llm import phrases


def expected(rows: list[tuple], least: int, best: int) -> set[tuple]:
    found: dict[str, Counter] = defaultdict(Counter)
    words_of = Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            for n in range(1, 5):
                found[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = set()
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for phrase, a in frequent.items():
            for n in range(2, len(phrase)):
                for i in range(len(phrase) - n + 1):
                    longer[phrase[i : i + n]] = max(a, longer[phrase[i : i + n]])
        ranked = []
        for phrase, a in frequent.items():
            if 100 * longer[phrase] < 80 * a:
                score, k = min((2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:best], 1):
            result.add((lang, rank, phrase.decode(), -a, l, r, words_of[lang], -score))
    return result


def test_phrases_equal_plain_counting(spark, monkeypatch):
    rnd = random.Random(8)
    words = ["new", "York", "CITY", "the", "of", "é", " ", "x.y", "and,", "a\tb", "\n", "中", "it's", "  "]
    rows = [(rnd.choice(["en", None, "und", "fr"]), " ".join(rnd.choices(words, k=rnd.randint(0, 60)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, "new york city " * 500), *[("en", "the new york city of the")] * 40]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, phrase string").repartition(3)
    for bits, block in ((1 << 26, 1 << 21), (64, 500)):  # also with a bitmap that is full, and with many small blocks
        monkeypatch.setattr(phrases, "BITMAP_BITS", bits)
        monkeypatch.setattr(phrases, "WORDS_AT_A_TIME", block)
        found = phrases.collocations(docs, least=5, best=25)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert {tuple(r) for r in found.collect()} == expected(rows, 5, 25)


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
