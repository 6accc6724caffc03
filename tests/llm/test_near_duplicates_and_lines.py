"""Near-duplicates, repeated lines and benchmark leaks against plain versions."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from linewise.llm import decontamination, line_dedup, simhash

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, fingerprint STRING"


def _docs(spark, texts):
    """Documents with a column whose name clashes with one of the results."""
    return spark.createDataFrame([(i, text, "en", "x") for i, text in texts], SCHEMA)


def _words(seed, count):
    return [f"w{n}" for n in np.random.default_rng(seed).integers(0, 5000, count)]


def test_bit_sliced_links_equal_pairwise_distances():
    rng = np.random.default_rng(5)
    for radius in (0, 1, 2, 3, 5):
        centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
        prints = np.concatenate([centres ^ np.uint64(1 << int(b)) ^ np.uint64(1 << int(c)) for b, c in rng.integers(0, 63, (20, 2))])
        starts = np.array([0, 1, 70, 71, 200])
        ends = [*starts[1:], len(prints)]
        expected = np.arange(len(prints))
        for start, end in zip(starts, ends, strict=True):
            for _ in range(end - start):
                for i in range(start, end):
                    near = np.flatnonzero(np.bitwise_count(prints[start:end] ^ prints[i]) <= radius) + start
                    expected[near] = min(expected[near])
        assert np.array_equal(simhash.link_groups(prints, starts, radius), expected)


def test_components_hold_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 2)  # every larger group is cut again
    long = _words(1, 3000)
    texts = [(9, " ".join(long)), (4, " ".join(long[:-1])), (7, " ".join(_words(2, 60))), (3, None), (8, ""), (8, ""), (None, " \n ")]
    docs = _docs(spark, texts)
    prints = {i: simhash.fingerprint((t or "").encode(), 3) for i, t in texts}
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    near = bin(prints[9] ^ prints[4]).count("1") <= 2
    found = {r.doc_id: r.component_id for r in rows}
    assert found == {9: 4 if near else 9, 4: 4, 7: 7, 3: 3, 8: 3, None: 3}
    kept = simhash.keep_one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_rows_with_shared_or_missing_ids_are_judged_by_their_text(spark):
    item, other = " ".join(_words(21, 30)), " ".join(_words(22, 300))
    clean = [" ".join(_words(seed, 300)) for seed in (23, 24, 25)]
    docs = _docs(spark, [(1, other), (1, clean[0]), (2, other), (None, other), (None, clean[1]), (None, f"{clean[2]} {item}"), (None, None)])
    kept = simhash.keep_one_per_component(docs).select("doc_id", "text").collect()
    assert {tuple(r) for r in kept} == {(1, other), (1, clean[0]), (None, clean[1]), (None, f"{clean[2]} {item}"), (None, None)}
    assert len(kept) == 5
    benchmark = spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING")
    left = decontamination.remove_contaminated(docs, benchmark)
    assert left.count() == 6
    assert left.where(left.text.endswith(item)).isEmpty()


def test_later_runs_of_lines_go_and_first_ones_stay(spark):
    passage = [" ".join(_words(seed, 30)) for seed in (11, 12, 13)]
    short = "All rights reserved."
    texts = [
        (1, "\n".join(["Intro", *passage, short])),
        (2, "\n".join(["Other start", passage[0].upper(), "", "  " + passage[1], passage[2], "Own end", short])),
        (3, passage[0]),  # too short to count by itself
        (4, "\n".join(passage)),
        (5, None),
        (6, ""),
        (6, ""),
    ]
    docs = _docs(spark, texts)
    result = line_dedup.remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "lines_removed"]
    found = {r.doc_id: (r.text, r.lines_removed) for r in result.collect()}
    assert result.count() == len(texts)
    assert found == {
        1: (texts[0][1], 0),
        2: (f"Other start\nOwn end\n{short}", 4),
        3: (passage[0], 0),
        4: ("", 3),
        5: (None, 0),
        6: ("", 0),
    }
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def _plain_repeats(texts, min_words):
    """The lines to delete, by comparing every run of lines with every earlier one."""
    docs = [[(i, line.lower().split()) for i, line in enumerate(text.split("\n")) if line.strip()] for text in texts]
    first, gone = {}, [set() for _ in texts]
    for pass_ in ("find", "delete"):
        for d, lines in enumerate(docs):
            for i in range(len(lines)):
                for j in range(i, len(lines)):
                    run = tuple(tuple(words) for _, words in lines[i : j + 1])
                    if sum(map(len, run)) < min_words:
                        continue
                    if pass_ == "find":
                        first.setdefault(run, (d, j))
                    elif first[run] < (d, i):
                        gone[d].update(number for number, _ in lines[i : j + 1])
    return gone


def test_repeated_lines_equal_a_plain_search(spark):
    rng = np.random.default_rng(12)
    lines = ["a", "a b", "A  B", "c d e", "f", "", "g h i j k l"]
    texts = ["\n".join(rng.choice(lines, rng.integers(1, 25))) for _ in range(60)]
    # Made-up documents that repeat one line, or a pair, over and over.
    texts += ["\n".join(["x y"] * n) for n in (3, 5, 6, 9)] + ["\n".join(["p q", "r"] * 7), "one two three four five six"]
    for min_words in (5, 12):
        expected = _plain_repeats(texts, min_words)
        rows = line_dedup.repeated_lines(_docs(spark, list(enumerate(texts))), min_words).collect()
        # An empty line between two repeated runs may stay or go.
        found = {r.doc_id: {i for i in r.lines if texts[r.doc_id].split("\n")[i]} for r in rows}
        # Equal texts with different ids are different documents.
        assert {d: gone for d, gone in enumerate(expected) if gone} == found


def test_character_counts_follow_texts_that_lost_lines(spark):
    passage = "\n".join(" ".join(_words(seed, 30)) for seed in (31, 32))
    texts = [(1, passage), (2, f"Own start\n{passage}\nOwn end"), (3, passage), (4, "short"), (5, None)]
    docs = _docs(spark, texts).selectExpr("*", "length(text) AS n_chars")
    result = corpus_pipeline.unrepeated_lines(spark, docs, "")
    assert result.schema["n_chars"].dataType == docs.schema["n_chars"].dataType and result.columns == docs.columns
    assert {r.doc_id: r.n_chars for r in result.collect()} == {1: len(passage), 2: len("Own start\nOwn end"), 3: 0, 4: 5, 5: None}


def _edit_distance(item, text):
    """Smallest distance of ``item`` to any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)


def test_substring_distance_equals_the_full_table():
    rng = np.random.default_rng(3)
    for _ in range(60):
        item, text = rng.integers(0, 4, rng.integers(1, 80)), rng.integers(0, 4, rng.integers(0, 90))
        assert decontamination.substring_distance(item, text)[0] == _edit_distance(item.tolist(), text.tolist())


def test_edited_benchmark_items_are_found(spark):
    items = {n: _words(100 + n, 30) for n in range(40)}
    benchmark = spark.createDataFrame([*((n, " ".join(w)) for n, w in items.items()), (98, None), (99, "two words")], "item_id BIGINT, text STRING")
    texts = [(1000, " ".join(_words(7, 400))), (1001, None), (1002, ""), (1003, "two words")]
    for n, words in items.items():
        edited = list(words)
        for at in (4, 13, 22)[: n % 4]:
            edited[at : at + 1] = ["changed"] if n % 2 else []
        texts.append((n, " ".join([*_words(500 + n, 20), *edited]).upper().replace(" ", ", ", 9)))
    docs = _docs(spark, texts)
    rows = decontamination.contaminated(docs, benchmark).collect()
    long = [r for r in rows if r.item_id != 99]
    assert [tuple(r) for r in rows if r.item_id == 99] == [(1003, 99, 0, 0, 2)]
    assert all(r.doc_id == r.item_id and r.distance <= r.doc_id % 4 and r.first_word >= 20 for r in long)
    assert len(long) >= 0.95 * len(items)
    kept = {r.doc_id for r in decontamination.remove_contaminated(docs, benchmark).collect()}
    assert kept == {i for i, _ in texts} - {r.doc_id for r in rows}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_whichever_word_was_changed(spark):
    items = {100 * size + at: (_words(1000 + 100 * size + at, size), at) for size in range(5, 12) for at in range(size)}
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, (words, _) in items.items()], "item_id BIGINT, text STRING")
    edited = {n: [*words[:at], "changed", *words[at + 1 :]] for n, (words, at) in items.items()}
    docs = _docs(spark, [(n, " ".join([*_words(n, 20), *words, *_words(n + 1, 20)])) for n, words in edited.items()])
    rows = decontamination.contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in rows) == [(n, n, 1) for n in items]


def test_leaks_equal_an_exhaustive_search(spark):
    rng = np.random.default_rng(21)
    vocabulary = _words(77, 60)
    items = {n: list(rng.choice(vocabulary, 1 + n % 24)) for n in range(96)}
    texts = {}
    for n in range(120):
        words = list(rng.choice(vocabulary, rng.integers(0, 60)))
        for item in rng.choice(96, 2):
            # Made-up leaks with up to a fifth of the words changed, removed or added.
            leak = list(items[int(item)])
            for _ in range(rng.integers(0, len(leak) // 5 + 1)):
                at = int(rng.integers(0, len(leak)))
                leak[at : at + int(rng.integers(0, 2))] = list(rng.choice(vocabulary, rng.integers(0, 2)))
            words += leak
        texts[n] = words + list(rng.choice(vocabulary, rng.integers(0, 30)))
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id BIGINT, text STRING")
    rows = decontamination.contaminated(_docs(spark, [(n, " ".join(w)) for n, w in texts.items()]), benchmark).collect()
    near = {(d, i): _edit_distance(item, text) for d, text in texts.items() for i, item in items.items()}
    expected = {pair: distance for pair, distance in near.items() if distance <= len(items[pair[1]]) // 5}
    found = {(r.doc_id, r.item_id): r.distance for r in rows}
    assert found.keys() <= expected.keys() and len(rows) == len(found)
    assert {pair for pair, distance in expected.items() if not distance} <= found.keys()
    assert len(found) >= 0.99 * len(expected)
    assert sum(distance == expected[pair] for pair, distance in found.items()) >= 0.99 * len(found)


def test_items_in_scripts_without_spaces_are_found(spark):
    # Made-up questions; two documents have one character changed.
    items = [(1, "哪一座山是这个国家最高的山?"), (2, "この国で一番長い川は何ですか。"), (3, "แม่น้ำสายใดยาวที่สุดในประเทศนี้")]
    texts = [(1, "今天我们问:哪一座山是那个国家最高的山?请回答。"), (2, "問題です。この国で一番長い川は何ですか、と聞いた。")]
    texts += [(3, "คำถาม แม่น้ำสายใดยาวที่สุดในประเทศนั้"), (4, "今天天气很好,我们去山上走一走。")]
    rows = decontamination.contaminated(_docs(spark, texts), spark.createDataFrame(items, "item_id BIGINT, text STRING")).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in rows) == [(1, 1, 1), (2, 2, 0), (3, 3, 1)]


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_close_pair_shares_a_block(radius):
    masks = simhash._cut(0, radius + 1)
    assert sum(masks) == (1 << 64) - 1
    assert len(masks) == radius + 1
