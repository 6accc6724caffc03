"""Trained models on made-up texts, and exact round trips of the packing."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linewise.llm import (
    compression_quality,
    language_id,
    language_model,
    licenses,
    packing,
    queries,
    quality_rules,
    surrogates,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, score STRING"
SYLLABLES = {"aa": "ba na ma la ta ka", "bb": "sch ung ein ver ich"}
ODD = [None, "", "12 !? 3", "x"]


def _text(seed, lang="aa", words=120):
    rng = np.random.default_rng(seed)
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(words))


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, "kept") for i, (text, lang) in enumerate(rows)], SCHEMA)


def test_languages_are_told_apart_and_odd_texts_rejected(spark):
    rows = [(_text(i, lang), lang) for i in range(40) for lang in SYLLABLES] + [(text, None) for text in ODD]
    docs = _docs(spark, rows)
    found = {r.doc_id: r.language for r in language_id.identify(docs, F.col("doc_id") % 4 > 0).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, (_, lang) in enumerate(rows) if lang)
    assert [(found[80 + i].lang_pred, found[80 + i].rejected) for i in range(3)] == [("und", True)] * 3
    assert language_id.keep_identified(docs).columns == docs.columns
    assert {r.language.lang_pred for r in language_id.identify(docs, F.lit(False)).collect()} == {"und"}


def test_unlearned_languages_are_rejected_beside_a_large_alphabet():
    rng = np.random.default_rng(4)
    # Made-up texts: one language with thousands of characters, and one that shares all letters with "aa".
    large = ["".join(map(chr, 0x4E00 + rng.integers(0, 3000, 600))) for _ in range(40)]
    models = language_id.Models({"aa": [_text(i) for i in range(40)], "large": large})
    unlearned = [" ".join("".join(rng.choice(["bana", "ab", "an", "la", "al"], 2)) for _ in range(120)) for _ in range(20)]
    assert all(models.predict(text)["rejected"] for text in unlearned)
    assert not any(models.predict(_text(i))["rejected"] for i in range(100, 140))


def test_compression_and_rules_separate_bad_texts(spark):
    good = [_text(i) for i in range(120)]
    bad = [" ".join(word + "***" for word in text.split()) for text in map(_text, range(500, 620))]
    docs = _docs(spark, [(text, None) for text in [*good, *bad, *ODD]])
    labels = spark.range(240).select(F.col("id").alias("doc_id"), (F.col("id") < 120).cast("int").alias("quality"))
    classifier = compression_quality.train(docs, labels, F.col("doc_id") % 2 == 0)
    scores = {r.doc_id: r.quality.score for r in compression_quality.classify(docs, classifier).collect()}
    assert len(scores) == 244 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i < 120) for i in range(1, 240, 2)]) > 0.95

    rules = quality_rules.train(docs, labels)
    judged = quality_rules.judge(docs, rules).collect()
    assert np.mean([(r.quality.rule is None) == (r.doc_id < 120) for r in judged if r.doc_id < 240]) > 0.95
    assert quality_rules.train(docs, labels.limit(0)) == []


def test_text_statistics(spark):
    text = "a b c d e f\na b c d e g\nx # | é\n\nx # | é\n \n"
    rows = spark.createDataFrame([(text,), (None,), ("",), ("a a a a a a a",)], "text STRING")
    got = [r[0].asDict() for r in rows.select(quality_rules.statistics(F.col("text"))).collect()]
    words = text.split()
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    assert (got[0]["n_words"], got[0]["word_chars"], got[0]["n_symbols"]) == (20, 20, 4)
    assert (got[0]["n_dup_lines"], got[0]["n_repeat_words"]) == (1, len(repeated))
    assert set(got[1].values()) == set(got[2].values()) == {0}
    assert got[3]["n_repeat_words"] == 7


def test_language_model_base_scores_and_gain(spark):
    # Copies lie on both sides of the split, as they do in a crawled corpus.
    texts = [_text(i % 23, words=30) for i in range(60)] + [None, "", "Unseen words"]
    docs = _docs(spark, [(text, None) for text in texts])
    rows = {r.doc_id: r for r in language_model.score(docs, F.col("doc_id") % 5 > 0).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(word for i, own in enumerate(tokens) if i % 5 for word in own)
    size, kinds = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (size + kinds + 1)) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), size)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
    held = [rows[i] for i in range(0, 60, 5)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score(docs.limit(0), F.lit(True)).count() == 0
    assert {r.base_score for r in language_model.score(docs, F.lit(False)).collect()} == {0.0}


def test_licences_by_phrase_and_edited_notice(spark):
    notice = next(text for text, label in licenses.NOTICES.items() if label == "mit")
    edited = notice.replace("hereby ", "").replace("copy", "full copy").title()
    texts = ["Under the MIT-License, or the Apache License; mit license", edited, "mit and license", None, "CC BY-NC"]
    rows = sorted(licenses.scan(_docs(spark, [(text, None) for text in texts])).collect(), key=lambda r: r.doc_id)
    assert tuple(rows[0])[2:7] == (3, 2, 8, "apache,mit", "apache,mit")
    assert (rows[1].n_base, rows[1].labels, rows[1].first_word) == (0, "mit", None)
    assert [(r.labels, r.score > 0) for r in rows[2:]] == [("", False), ("", False), ("cc-by,cc-by-nc", True)]


def test_edited_notices_get_the_label_of_their_licence_alone(spark):
    expected, texts = [], []
    for notice, label in licenses.NOTICES.items():
        own = notice.split()
        changed = [word if i % 14 != 9 else "changed" for i, word in enumerate(own)]
        longer = [*own[: len(own) // 2], "really", *own[len(own) // 2 :]]
        for words in (own, changed if len(own) > 40 else own, longer):
            texts.append(f"{_text(len(texts))} {' '.join(words)}\n{_text(len(texts) + 1)}")
            expected.append((label, 120))
    # A made-up text of everyday sentences that share many words with the notices.
    texts.append("The software is free for any purpose. You may use, copy and change the program with or without a fee. " * 9)
    docs = _docs(spark, [(text, None) for text in texts])
    found = {r.doc_id: {*r.labels.split(",")} - {*r.base_labels.split(",")} or {r.labels} for r in licenses.scan(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [*({label} for label, _ in expected), {""}]
    places = {(r.doc_id, r.label, r.first_word) for r in licenses.spans(docs).collect() if r.share == 1}
    assert {(i, label, first) for i, (label, first) in enumerate(expected) if i % 3 == 0} <= places


def test_licence_phrases_equal_a_plain_search(spark):
    rng = np.random.default_rng(8)
    vocabulary = [*{word for phrase in licenses.PHRASES for word in phrase.split()}, "Éa", "x7"]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 90))).replace("license ", "License, ") for _ in range(80)]
    texts += ["mit license " * 50, "gnu general public license"]
    for row in licenses.scan(_docs(spark, [(text, None) for text in texts])).collect():
        words = texts[row.doc_id].lower().replace(",", "").split()
        places = [
            (at, label)
            for phrase, label in licenses.PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places] or [None]
        labels = ",".join(sorted({label for _, label in places}))
        plain = (len(words), len(places), min(starts), max(starts), labels)
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == plain


def test_samples_stay_bounded_when_ids_repeat(spark, monkeypatch):
    for module in (compression_quality, language_id, quality_rules):
        monkeypatch.setattr(module, "SAMPLE_DOCUMENTS", 5)
    learned = []
    monkeypatch.setattr(quality_rules, "learn", learned.extend)
    monkeypatch.setattr(compression_quality, "Classifier", lambda *texts: texts)
    docs = _docs(spark, [(_text(i), "aa") for i in range(60)]).withColumn("doc_id", F.col("doc_id") % 3)
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1)], "doc_id BIGINT, quality INT")
    assert {name: len(texts) for name, texts in language_id.sample(docs).items()} == {"aa": 5}
    assert [len(texts) for texts in compression_quality.train(docs, labels)] == [5, 5]
    quality_rules.train(docs, labels)
    assert len(learned) == 5


def test_surrogates_keep_format_and_stay_distinct(spark):
    # Made-up personal data.
    text = "Mail ann.lee@site.org or call +1 (017) 555-7713; card 4111 1111 1111 1111, 10.0.0.7. Mrs Anna Lee met Mr Lee."
    rows = surrogates.replace_personal_data(_docs(spark, [(text, None), (text.upper(), None), (None, None)]), b"key").collect()
    new = {r.doc_id: r.text for r in rows}
    for secret in ("ann.lee", "017", "555-7713", "4111 1111", "10.0.0.7", "Anna", "Lee"):
        assert secret not in new[0]
    assert len(new[0].split()) == len(text.split()) and new[2] is None
    made = surrogates.Surrogates(b"key")
    for size in (2, 7, 100, 1000):
        moved = [made._move(i, size, "test") for i in range(size)]
        assert sorted(moved) == list(range(size)) and all(a != b for a, b in enumerate(moved))


def test_long_numbers_without_a_check_digit_are_no_cards(spark):
    # Made-up numbers: a time, an order, a count, and three cards, one of them mistyped.
    text = "at 1700000000123 order 4111111111111112 in 1 2 3 4 5 6 7 8 9 10 11 by 4111111111111111, 5500-0000-0000-0004, 4111 1111 1111 1112"
    row = surrogates.replace_personal_data(_docs(spark, [(text, None)]), b"key").first()
    assert row.text.startswith(text[: text.index("by")]) and row.replaced == 3
    assert not any(card in row.text for card in ("4111111111111111", "5500-0000", "4111 1111"))


def test_no_two_values_of_a_corpus_share_a_surrogate(spark):
    # Made-up people, each in two documents.
    letters = "abcdefghijklmnopqrst"
    people = [f"{a.upper()}{b}{c}" for a in letters for b in letters[:15] for c in letters[:5]]
    texts = [f"{i:03}x{name.lower()}@mail.org 10.1.{i // 250}.{i % 250} +49 30 {1000000 + i} Mr {name}" for i, name in enumerate(people)]
    rows = surrogates.replace_personal_data(_docs(spark, [(text, None) for text in texts * 2]), b"key").collect()
    new = {r.doc_id: r.text for r in rows}
    assert all(new[i] == new[i + len(texts)] for i in range(len(texts)))
    for part in (0, 1, -1):
        old, found = ([t.split()[part] for t in side] for side in (texts, [new[i] for i in range(len(texts))]))
        assert len(set(found)) == len(texts) and not any(a == b for a, b in zip(old, found))
    assert len({tuple(new[i].split()[2:-2]) for i in range(len(texts))}) == len(texts)


def test_a_person_keeps_one_surrogate_with_and_without_title(spark):
    # Made-up people.
    texts = [
        "Dr Anna Braun came. Frau Anna Braun's bag was lost. Anna Braun left, then Braun called Anna. BRAUN!",
        "Prof Anna Weber of 12 Elm Dr. The house is old, the door and the roof too. The end.",
        "Mr John Smith met us. John Smith and Smith agree.",
        "Anna and Smith have no title here.",
    ]
    rows = surrogates.replace_personal_data(_docs(spark, [(text, None) for text in texts]), b"key").collect()
    new = {r.doc_id: r.text for r in rows}
    words = new[0].replace("'s", "").replace(".", "").replace(",", "").replace("!", "").split()
    anna, braun = words[1], words[2]
    assert anna.endswith("na") and [anna, braun, anna, braun, anna] == [words[i] for i in (5, 6, 10, 11, 16)]
    assert (words[14], words[17]) == (braun, braun.upper()) and f"{braun}'s bag" in new[0]
    assert new[1].startswith(f"Prof {anna} ") and new[1].endswith("The end.")
    john, smith = new[2].split()[1:3]
    assert new[2] == f"Mr {john} {smith} met us. {john} {smith} and {smith} agree." and john.endswith("no")
    assert new[3] == texts[3]
    # A title elsewhere in the corpus gives the gender; columns may have any name.
    other = _docs(spark, [("Dr Anna Weber left.", None), ("Mrs Anna Braun came.", None)]).selectExpr("*", "lang AS genders", "1 AS document")
    result = surrogates.replace_personal_data(other, b"key")
    assert result.columns == [*other.columns, "replaced"]
    assert {r.text.split()[1] for r in result.collect()} == {anna}


def test_long_tokens_are_moved_throughout_and_stay_distinct():
    # Made-up tokens and numbers.
    made = surrogates.Surrogates(b"key")
    long = "0123456789abcdef" * 5000
    texts = [f"token={long}", f"token={long[:-1]}0", f"token={long[1:]}0", "call 555-123-4567 now", "call 555-123-4568 now"]
    new = [made.rewrite(text) for text in texts]
    assert [r["replaced"] for r in new] == [1] * 5
    assert len({r["text"] for r in new}) == 5
    moved = new[0]["text"].removeprefix("token=")
    assert len(moved) == len(long)
    assert all(moved[at : at + 64] != long[at : at + 64] for at in range(0, len(long), 64))
    assert len({moved[at : at + 64] for at in range(0, len(long), 64)}) == len(long) // 64
    assert made.rewrite("x" * 200_000 + " a@b.org")["replaced"] == 1


def test_packing_is_gapless_and_ids_round_trip(spark):
    source = packing.word_tokenizer()
    texts = [_text(i, words=int(n)) for i, n in enumerate(np.random.default_rng(1).integers(0, 90, 80))]
    texts += [None, "", "DON'T <|endoftext|> Été, ΑΣ x y", "same", "same"]
    capacity = 100
    pieces = packing.pack(packing.tokenize(_docs(spark, [(t, None) for t in texts]), source, capacity), capacity).collect()
    tokenizer = Tokenizer.from_str(source)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(by_doc[i], key=lambda p: p.piece)
        assert zlib.crc32(b"".join(p.ids for p in own)) == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert [p.start for p in own] == list(range(0, len(ids), capacity))
    for own in by_sequence.values():
        end = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= capacity
    assert len(by_sequence) <= math.ceil(sum(p.length for p in pieces) / capacity) + 1


def test_solved_patterns_use_every_piece_once():
    rng = np.random.default_rng(2)
    for _ in range(200):
        capacity = int(rng.integers(5, 60))
        counts = Counter(rng.integers(1, capacity + 1, rng.integers(0, 60)).tolist())
        used = Counter()
        for pattern, times in packing.solve(counts, capacity):
            assert sum(pattern) <= capacity and times > 0
            for length in pattern:
                used[length] += times
        assert used == counts


def test_surrogates_cannot_be_undone_without_a_key(spark, tmp_path):
    # Made-up address; the key of a run without a configured one is drawn anew.
    _docs(spark, [("write to anna.braun@example.com", "en")]).write.parquet(str(tmp_path / "documents.parquet"))

    def run():
        return queries.surrogate_texts(spark, str(tmp_path)).first().text

    assert run() != run()
    spark.conf.set(queries.SURROGATE_KEY, "made-up key")
    assert run() == run() != "write to anna.braun@example.com"
    spark.conf.unset(queries.SURROGATE_KEY)
