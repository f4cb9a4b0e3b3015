"""Phrases, spelling variants and repeated passages, against plain Python over small rows made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from gatherscope.llm import phrases, repeats, spellings

SCHEMA = "doc_id long, text string, lang string, key long, n int"


def prose(seed: int, n: int, vocabulary: int = 40) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(vocabulary)]
    return " ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".\n", "\t", " "]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    passage = prose(1, 60)
    texts = [passage + prose(2, 900), prose(3, 40) + passage, "x" * 300, "x" * 290 + passage[:70], None, "", " \n,", "New York " * 50, "one York. new", "É\x00ß" * 40]
    texts += [passage.replace("b", "B", 3)[i:] + prose(i, 200) for i in range(10, 22)]
    rows = [(i, text, [None, "aa", "und"][i % 3], 1, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA).repartition(3)


def test_collocations_equal_counts_of_all_phrases(docs):
    least, counts, totals = 5, Counter(), Counter()
    for row in docs.collect():
        lang = row.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c < "\x80" else c for c in row.text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[at : at + size]) for size in range(1, 5) for at in range(len(words) - size + 1))
    often = {phrase: n for phrase, n in counts.items() if n >= least and len(phrase) > 2}
    around = defaultdict(int)
    for (lang, *words), n in often.items():
        for size in range(2, len(words)):
            for at in range(len(words) - size + 1):
                around[lang, *words[at : at + size]] = max(n, around[lang, *words[at : at + size]])
    ranked = defaultdict(list)
    for phrase, n in often.items():
        if 100 * around[phrase] < 80 * n:
            lang, cuts = phrase[0], range(2, len(phrase))
            score, at = min((2_000_000 * n // (counts[phrase[:at]] + counts[lang, *phrase[at:]]), at) for at in cuts)
            ranked[lang].append((-score, -n, " ".join(phrase[1:]).encode(), counts[phrase[:at]], counts[lang, *phrase[at:]]))
    expected = {
        (lang, rank, text.decode(), -a, left, right, totals[lang], -score)
        for lang, found in ranked.items()
        for rank, (score, a, text, left, right) in enumerate(sorted(found)[:50], 1)
    }
    assert len(expected) > 60
    assert {tuple(row) for row in phrases.collocations(docs, least, most=50).collect()} == expected
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_chunks_hold_every_phrase_once():
    text = prose(5, 3000)
    owned = [word for chunk, own in phrases.chunks_of(text) for word in chunk.split(" ")[:own]]
    assert owned == re.sub(r"[,.\n]", " . ", text).split() and len(phrases.chunks_of(text)) > 50
    assert phrases.chunks_of(None) == phrases.chunks_of(" ") == []


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:at] + long[at + 1 :] == short for at in range(len(long)))


@pytest.mark.parametrize("most_compared", [200, 3])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, monkeypatch, most_compared):
    monkeypatch.setattr(spellings, "MOST_COMPARED", most_compared)
    rng = random.Random(7)
    counts = {"".join(rng.choices("abÉ", k=rng.randint(5, 7))): rng.choice([1, 2, 3, 12, 70, 400]) for _ in range(150)}
    text = "-".join(word for word, n in counts.items() for _ in range(n))
    rows = spark.createDataFrame([(text, 1), (None, 2), ("", 3), ("12 abc", 4)], "text string, word int")
    known = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 2}
    near = {word: [other for other in known if one_edit(word, other)] for word in known}
    form = {word: min(others, key=lambda o: (-known[o], o)) for word, others in near.items() if others}
    form = {word: other for word, other in form.items() if known[other] >= 5 * known[word]}
    expected = set()
    for word, n in known.items():
        root = word
        while root in form:
            root = form[root]
        expected.add((word, form.get(word), root, n, len(near[word]), known[form[word]] if word in form else None))
    assert any(form.get(other) for other in form.values())
    assert {tuple(row) for row in spellings.spelling_variants(rows, least_count=2).collect()} == expected
    assert spellings.spelling_variants(rows.limit(0)).count() == 0


def test_repeats_equal_a_search_for_every_string(docs):
    texts = {row.doc_id: (row.text or "").encode() for row in docs.collect()}
    holder = {}
    for doc_id in sorted(texts, reverse=True):
        holder.update((texts[doc_id][at : at + 50], doc_id) for at in range(len(texts[doc_id]) - 49))
    found = repeats.remove_repeats(docs.withColumn("kept", docs["n"])).collect()
    assert len(found) == docs.count()
    for row in found:
        data = texts[row.doc_id]
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if holder[data[at : at + 50]] < row.doc_id:
                gone[at : at + 50] = b"\x01" * 50
        rest = bytes(byte for byte, lost in zip(data, gone, strict=True) if not lost)
        assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (len(data), sum(gone), rest), row.doc_id
        assert row.n_spans == len(re.findall(b"\x01+", bytes(gone)))
    assert sum(row.n_removed > 0 for row in found) > 10
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_text_without_an_id_neither_loses_nor_takes(spark):
    rows = spark.createDataFrame([(None, "a" * 80), (3, "a" * 80), (2, "b" * 60 + "a" * 49)], "doc_id long, text string")
    assert {(row.doc_id, row.n_removed) for row in repeats.remove_repeats(rows).collect()} == {(None, 0), (3, 0), (2, 0)}
