"""Operators on texts, against plain Python over small rows made up for these tests."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from gatherscope.llm import contamination, credentials, languages, lines, mixing, near, quality, tokens
from gatherscope.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, words int, n long"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 120)
    near_copy = base[:60] + ["changed"] + base[61:]
    texts = {
        1: " ".join(base), 2: " ".join(base), 3: " ".join(near_copy), 4: " ".join(words(2, 90)), 5: None, 6: "", 7: "  \n ",
        8: "two words", 9: "Two  words", 10: " ".join(words(3, 30_000)), 11: "ÉTÉ é1 — ß ▁x\ta\x00b", 12: " ".join(base[:40] + words(4, 40)),
    }
    rows = [(i, text, "xx" if i % 2 else None, None if i == 4 else "ab"[i % 2], 7, 8) for i, text in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


def test_token_counts_equal_the_tokenizer(spark, docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = docs.select("doc_id", "text").collect()
    expected = sorted((r.doc_id or 0, len((r.text or "").encode()), len(tokenizer.encode(r.text or ""))) for r in texts)
    counted = tokens.token_counts(docs, path).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in counted) == expected
    assert tokens.token_counts(docs.limit(0), path).count() == 0


def test_near_duplicates_form_groups(docs):
    found = {r.doc_id: r for r in near.near_duplicates(docs).collect() if r.doc_id}
    assert {i for i, r in found.items() if r.component_id == 1} == {1, 2, 3}
    assert {i for i, r in found.items() if r.component_id == 8} == {8, 9}
    assert all(found[i].n_shingles == 0 and found[i].kept for i in (5, 6, 7))
    kept = near.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4, 5, 6, 7, 8, 10, 11, 12, None}
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_rows_of_a_repeated_id_are_judged_by_their_texts(spark):
    copied, own, other = (" ".join(words(seed, 80)) for seed in (30, 31, 32))
    rows = [(1, copied), (2, f"{copied} more"), (2, own), (3, other), (3, other), (None, copied)]
    kept = near.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, copied), (1, copied), (2, own), (3, other)])


def test_large_group_of_near_copies_is_linked_as_by_all_pairs(spark):
    base, rng = words(5, 60), random.Random(6)
    texts = [" ".join("edit" + str(rng.random()) if rng.random() < 0.02 else w for w in base) for _ in range(150)]
    sets = [set(near.shingles(text).tolist()) for text in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_contamination_counts_words_in_windows(spark, docs):
    base = words(1, 120)
    items = [(1, " ".join(base[20:40]).upper()), (2, "TWO words!"), (3, None), (4, "..."), (None, " ".join(base)), (1, "zz zz")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in contamination.contamination(docs, benchmark).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].item_ids, found[1].contaminated) == (120, 20, ["1"], True)
    assert (found[9].n_hit, found[9].item_ids, found[5].n_words, found[5].contaminated) == (2, ["2"], 0, False)
    assert {r.doc_id for r in contamination.decontaminate(docs, benchmark).collect()} == {4, 5, 6, 7, 10, 11, None}
    assert contamination.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("window", [1, 2, 5, 8, 13])
def test_contamination_equals_a_search_at_every_word(spark, window):
    rng = random.Random(window)
    texts = {i: [rng.choice("abc") for _ in range(rng.randint(0, 60))] for i in range(40)}
    items = {i: [rng.choice("abc") for _ in range(rng.randint(0, 2 * window))] for i in range(6)}
    expected = {}
    for i, text in texts.items():
        hit, matched = set(), set()
        for name, item in items.items():
            n = min(window, len(item))
            passages = {tuple(item[at : at + n]) for at in range(len(item) - n + 1)} if n else set()
            for at in range(len(text) - n + 1):
                if tuple(text[at : at + n]) in passages:
                    hit.update(range(at, at + n))
                    matched.add(str(name))
        expected[i] = (len(text), len(hit), sorted(matched))
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    found = contamination.contamination(docs, benchmark, window).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == expected


def test_recurring_lines_stay_in_the_first_document(spark):
    passage, other = " ".join(words(7, 60)), " ".join(words(8, 20))
    texts = [f"{passage}\nshort", f"{other}\n{passage}", f"{passage}", None, "", "page 3 of 9 in all", "page 4 of 9 in all"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("leaf", F.lit(1))
    found = {r.doc_id: r for r in lines.drop_recurring_lines(rows).collect()}
    assert [found[i].text for i in range(7)] == [texts[0], other, "", None, "", texts[5], ""]
    assert sorted(r.doc_id for r in lines.dedupe_lines(rows).collect()) == [0, 1, 3, 4, 5]


def test_leaves_have_several_templates(spark):
    rng = random.Random(12)
    bodies = [words(seed, 12) for seed in range(20, 26)]
    texts = ["one two three red fox", "one two three red hen"]
    for _ in range(5):
        for body in bodies:
            changed = list(body)
            changed[rng.randrange(12)] = "".join(rng.choices("xyz", k=9))
            texts.append(" ".join(["sold", "here", "by", *changed]))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id for r in lines.drop_recurring_lines(rows).where("n_dropped = 0").collect()}
    fits = lambda a, b: sum(x == y for x, y in zip(texts[a].split()[3:], texts[b].split()[3:], strict=True)) >= 10
    starts = []
    for i in range(2, len(texts)):
        if not any(fits(i, start) for start in starts):
            starts.append(i)
    assert kept == {0, 1, *starts}


def test_documents_with_short_lines_of_their_own_stay(spark):
    notice = "this notice stands above every list"
    rows = spark.createDataFrame([(0, f"{notice}\neggs"), (1, f"{notice}\nmilk\n"), (2, f"{notice}\n \n")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.dedupe_lines(rows).collect()} == {0: f"{notice}\neggs", 1: "milk\n"}


def test_secrets_are_scanned_once(spark):
    # Credentials made up for this test.
    texts = ['é password = "abc123XYZ" token=ab', "AKIA" + "Q" * 16 + " " + "0a" * 12, None, 'é password = "abc123XYZ" token=ab']
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = scratch_path(spark, "test-ledger")
    for _ in range(2):
        found = {r.doc_id: r.s for r in credentials.find_secrets(rows, ledger).select("doc_id", credentials.spans_text(F.col("spans")).alias("s")).collect()}
        assert found == {0: "assign:2:23", 1: "access:0:20,hex:21:45", 2: "", 3: "assign:2:23"}
        assert spark.read.parquet(ledger).count() == 3


def test_languages_are_told_apart(spark):
    rng = random.Random(9)
    syllables = {"aa": ["ko", "ri", "ta", "mu"], "bb": ["sch", "ung", "ein", "lich"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20)), lang) for i in range(60) for lang in syllables]
    table = spark.createDataFrame([*rows, (99, None, "aa"), (100, "12 !", None)], "doc_id long, text string, lang string")
    profiles = languages.learn_profiles(table.where("doc_id < 30"))
    guesses = languages.predict_languages(table, profiles).join(table, "doc_id").where("doc_id between 30 and 59")
    assert set(profiles) == {"aa", "bb"} and guesses.count() == 120
    assert {r.lang_pred for r in languages.predict_languages(table.where("doc_id >= 99"), profiles).collect()} == {"und"}
    texts = table.where("doc_id between 30 and 59").select(F.monotonically_increasing_id().alias("doc_id"), "text", "lang")
    kept = {r.doc_id: r.lang for r in texts.collect()}
    assert all(kept[r.doc_id] == r.lang_pred for r in languages.predict_languages(texts, profiles).collect())


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs, shards=4).collect()
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    assert len(rows) == docs.count() and all(r.size == size[r.doc_id] and r.taken <= 3 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=0.01 * own[0].source_size + 1)
    taken = mixing.mixed_texts(docs, shards=4).collect()
    assert sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in taken) == sum(r.taken for r in rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_quality_on_held_out_texts(spark):
    rng, common = random.Random(10), ["the", "of", "and", "to", *words(11, 300)]
    rows = []
    for i in range(900):
        text = [rng.choice(common[:4]) if rng.random() < 0.4 else rng.choice(common) for _ in range(80)]
        kind = i % 6
        if kind == 1:
            text = [w + "%%%" for w in text]
        if kind == 2:
            text[rng.randrange(80)] = rng.choice(["vile1x", "nastyword", "foulword"][1:])
        rows.append((i, " ".join(text), kind))
    table = spark.createDataFrame([*rows, (900, None, 1), (901, "", 1)], "doc_id long, text string, kind int")
    labels = table.where("doc_id < 600").select("doc_id", (F.col("kind") == 2).cast("int").alias("toxic"))
    judged = quality.judge(table, quality.learn(table, labels)).join(table, "doc_id").where("doc_id >= 600")
    right = judged.select(F.avg((F.col("kept") == ~F.col("kind").isin(1, 2)).cast("double"))).first()[0]
    assert right > 0.97


def test_insults_are_known_in_forms_that_no_labelled_text_has(spark):
    # The insult "foulword" and its endings are made up for this test; every ending occurs in one text only.
    rng, common = random.Random(12), words(13, 300)
    rows = []
    for i in range(600):
        text = [rng.choice(common) for _ in range(80)]
        if i % 5 == 0:
            for at in (3, 40, 70):
                text[at] = f"foulword{words(100 * i + at, 1)[0]}"
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    judged = quality.judge(table, quality.learn(table, table.where("doc_id < 400").select("doc_id", "toxic")))
    held_out = judged.join(table, "doc_id").where("doc_id >= 400")
    right = held_out.select(F.avg(((F.col("toxicity") < 0.2) == (F.col("toxic") == 0)).cast("double"))).first()[0]
    assert right > 0.97
