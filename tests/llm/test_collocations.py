"""Phrase mining against a plain count of all phrases, on texts made up for these tests."""

import random
import re
from collections import Counter

import pytest

from feedlens.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def _texts():
    chance = random.Random(5)
    words = ["new", "York", "city", "é", "of", "The", "b\x00c", "\x1ftab", "日本", "don't", "in", "a"]
    texts = [" ".join(chance.choices(words, weights=range(12, 0, -1), k=chance.randint(1, 60))) for _ in range(300)]
    texts += ["new york\tcity hall, san  francisco! bay\vbridge"] * 40 + ["A long passage that many texts repeat word for word without change until its end."] * 35
    return texts + ["word " * 3000, "... \n !", "", None, " lone "] + [chr(0xA0).join(["no", "break"]) + " space"] * 31


def _plain(rows, least, first):
    count, total = {}, Counter()
    for text, lang in rows:
        own = count.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            longer = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if all(100 * b < 80 * a for b in longer):
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        ranked.sort()
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(ranked[:first], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "first"), [(30, 2000), (3, 50)])
def test_phrases_match_a_plain_count(spark, least, first):
    rows = [(t, [None, "en", "de"][i % 7 % 3]) for i, t in enumerate(_texts())]
    docs = spark.createDataFrame([(i, t, lang, "clash", i) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    found = collocations.collocations(docs, least, first)
    assert sorted(map(tuple, found.collect())) == _plain(rows, least, first)


def test_no_phrases_without_texts(spark):
    docs = spark.createDataFrame([(1, None, "en", "", 0), (2, " ", None, "", 0)], SCHEMA)
    assert collocations.collocations(docs).count() == collocations.collocations(docs.where("false")).count() == 0


def test_large_counts_do_not_overflow(spark):
    big = 6 * 10**12
    row = spark.sql(f"select cast({big}L as decimal(38,0)) * 2000000 div (cast({big}L as decimal(38,0)) + {big + 1}L) as score").first()
    assert row["score"] == 2_000_000 * big // (2 * big + 1)


def test_equal_passages_give_equal_chunks():
    passage = " ".join(f"w{i}" for i in range(200))
    texts = [f"one {passage} two".encode(), f"quite another start {passage}".encode()]
    chunks, _, of_text = collocations.cut_chunks(*collocations.plain_words(texts))
    first, second = ({c for c, t in zip(chunks.to_pylist(), of_text) if t == i} for i in (0, 1))
    assert len(first & second) >= len(first) - 3
