"""Token counts, token alignment and source vocabularies against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linewise.llm import source_divergence, token_alignment, token_counts

# Made-up texts: odd white space, characters without a piece, special tokens' names.
ODD = [
    None, "", " ", "  ", "a", "a\t", "a;\r", "a;\r\nb\r\n c", "▁x", "x▁y", "\n", "\nx\n", "a b 　c",
    "<|endoftext|> <s></s><unk>", "a<|endoftext|><|endoftext|> b", "日本語 🎉\n\n\nzwei  drei   ", "՘ x͸y",
    "x" * 3000, "aaaa aa aaaaaaa  aaaa", "\x00 a\x1cb", "é é", "the the " * 50, "It's 2,000 o'clock, isn't it?",
]


def _texts(n, seed=3):
    rng = np.random.default_rng(seed)
    words = ["the", "Report", "naïve", "2024", "zug", "über", "(see", "end).\n", "foo_bar", "été,", "…"]
    return [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(n)]


def _docs(spark, texts):
    # A column of the same name as one of the result's must do no harm.
    rows = [(i if text != "a" else None, text, "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, count STRING").repartition(3)


def test_token_counts_are_those_of_the_library(spark):
    texts = ODD + _texts(100) + ["the" * 400_000 + " end" * 400_000]
    source = token_counts.byte_tokenizer()
    library = Tokenizer.from_str(source)
    found = token_counts.count_tokens(_docs(spark, texts), source).collect()
    assert len(found) == len(texts) and found[0].asDict().keys() == {"doc_id", "text", "count", "n_tokens"}
    for row in found:
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text
    assert token_counts.count_tokens(_docs(spark, []), source).count() == 0


def _spans(ids, names):
    ends = np.cumsum([len(names[i]) for i in ids]).tolist()
    return list(zip([0, *ends], ends, ids))


def _plain_alignment(texts):
    """Every pair of tokens in a group compared by its bytes."""
    files = token_alignment.tokenizer_files()
    first, second = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    letters = token_alignment.letter_bytes()
    a_names = [bytes(letters.get(c, 0) for c in first.id_to_token(i)) for i in range(first.get_vocab_size())]
    b_names = [
        bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(map(second.id_to_piece, range(second.get_piece_size())))
    ]
    docs, counts = [], Counter()
    for text in texts:
        a, b = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if not text or {b"".join(a_names[i] for i in a), b"".join(b_names[i] for i in b)} != {f" {text}".encode()}:
            docs.append(None)
            continue
        a, b = _spans(a, a_names), _spans(b, b_names)
        groups, links, start = [], [], 0
        for cut in sorted({end for _, end, _ in a} & {end for _, end, _ in b}):
            own, other = ([t for t in side if start <= t[0] < cut] for side in (a, b))
            groups.append("|".join(",".join(str(t[2]) for t in side) for side in (own, other)))
            links += [(s[2], t[2]) for s in own for t in other if s[0] < t[1] and t[0] < s[1]]
            start = cut
        counts.update(set(links))
        docs.append((len(a), len(b), groups, links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [
        (0, 0, 0, 0, 0, 0, "")
        if doc is None
        else (doc[0], doc[1], len(doc[2]), len(doc[3]), sum(counts[link] == best[link[0]] for link in doc[3]),
              sum(counts[link] for link in doc[3]), hashlib.sha256(";".join(doc[2]).encode()).hexdigest())
        for doc in docs
    ]


@pytest.mark.parametrize("texts", [ODD + _texts(60) + _texts(5), ["", None], []])
def test_token_alignment_equals_a_plain_one(spark, texts):
    found = token_alignment.alignment(_docs(spark, texts), token_alignment.tokenizer_files()).collect()
    assert sorted(tuple(row)[1:] for row in found) == sorted(_plain_alignment(texts))
    assert sorted(row.doc_id or -1 for row in found) == sorted(-1 if t == "a" else i or -1 for i, t in enumerate(texts))


def _plain_divergence(rows, min_documents):
    """Shares of every term in every source, one by one."""
    lower = {i: i + 32 for i in range(65, 91)}
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]

        def shares(count, kept=kept):
            size = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // size for t in kept}

        own = shares(counts[lang, source])
        whole = shares(sum((c for (other, _), c in counts.items() if other == lang), Counter()))
        others = {s: shares(c) for (other, s), c in counts.items() if other == lang and s != source}
        parts = {
            "pair": [(-sum(abs(own[t] - p[t]) for t in kept), s.encode(), s) for s, p in others.items()],
            "term": [(whole[t] - own[t], t.encode(), t) for t in kept if counts[lang, source][t] and own[t] > whole[t]],
        }
        for part, items in parts.items():
            ranked = enumerate(sorted(items)[: 4 if part == "term" else None], 1)
            out += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in ranked]
    return sorted(out)


@pytest.mark.parametrize("batch_rows", ["10000", "7"])
def test_source_divergence_equals_a_plain_one(spark, batch_rows):
    rng = np.random.default_rng(8)
    words = ["Ab", "ab", "über", "ÜBER", "c-d", "e1f", "zz", "y", "🎉", "rare"]
    rows = [
        (" ".join(rng.choice(words, rng.integers(0, 30))), str(rng.choice(["x", "y"])), f"s{rng.integers(0, 5)}") for _ in range(80)
    ]
    rows += [(None, "x", "s1"), ("12 !?", "x", "no terms"), ("ab", None, None), ("only here", "z", "s0"), *rows[:5]]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text STRING, lang STRING, source STRING, rank INT")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(size, batch_rows)
    found = source_divergence.divergence(docs.repartition(3), min_documents=3, top_terms=4)
    assert sorted(map(tuple, found.collect())) == _plain_divergence(rows, 3)
    assert source_divergence.divergence(docs.limit(0)).count() == 0
    spark.conf.unset(size)


def test_index_runs_are_sorted_and_lose_nothing():
    index = source_divergence.Index()
    for i, text in enumerate(_texts(50)):
        index.add("x", f"s{i % 3}", text.encode())
    rows = [row for batch in index.run() for row in batch.to_pylist()]
    assert [(r["term"], r["source"]) for r in rows] == sorted((r["term"], r["source"]) for r in rows)
    assert index.entries == len(rows)
    assert sum(r["docs"] for r in rows if not r["term"]) == 50
