"""Token counts, token links and phrases against plain recomputations."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from marketweave.llm.byte_bpe import ByteBpe, count_tokens, default_vocabulary, text_parts
from marketweave.llm.phrases import deal_words, grow_phrases, index_shards, mine_phrases, name_phrases, suffix_order
from marketweave.llm.quality import unpack
from marketweave.llm.queries import frequent_phrases, linked_tokens, token_counts
from marketweave.llm.token_links import link_tokens

# Made-up texts with special tokens, odd white space and signs of several scripts.
ODD_TEXTS = ["<|endoftext|>", "a <|endoftext|>b", "  two  spaces ", "tabs\tand\r\nlines\n\n", "it's 12's '1 !? ...",
             " no-break　wide", "ֈ֋ new letters ՘", "日本語 テキスト", "🙂🙂 ok", "▁low line ▁",
             "null\x00byte", "é combined", "x" * 300, "\x1c\x1d separators"]


@pytest.fixture(scope="module")
def token_docs(spark, odd_docs):
    odd = spark.createDataFrame([(100 + i, t) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS[:2])],
                                "doc_id long, text string")
    return odd_docs.select("doc_id", "text", "id", "run").unionByName(odd, allowMissingColumns=True)


def test_counts_equal_the_tokenizers_library(token_docs):
    library = tokenizers.Tokenizer.from_file(default_vocabulary())
    texts = {r["doc_id"]: r["text"] or "" for r in token_docs.collect()}
    rows = count_tokens(token_docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        assert r["n_bytes"] == len(text.encode())
        assert r["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids), text[:50]


def test_only_vocabulary_entries_that_encode_alone_are_whole_tokens():
    bpe = ByteBpe(default_vocabulary())
    assert len(bpe.whole[" the"]) == 4
    assert all(len(bpe._ids(text)) == 4 for text in random.Random(1).sample(sorted(bpe.whole), 2000))


def test_parts_of_a_long_text_have_its_tokens():
    text = "some words  and\n runs   of space, 12 34! " * 50
    bpe = ByteBpe(default_vocabulary())
    parts = list(text_parts(text, 70))
    assert len(parts) > 10 and "".join(parts) == text
    assert b"".join(map(bpe.encode, parts)) == bpe._ids(text)


def links_of(text, a, b):
    """Tokens, groups and links of a text by comparing every pair of byte ranges."""
    def spans(ids, data):
        at, found = 0, []
        for i, token in zip(ids, data):
            found.append((i, at, at + len(token)))
            at += len(token)
        return found

    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    byte_of = ByteBpe(default_vocabulary()).token_bytes()
    data_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in zip(ids_b, map(b.id_to_piece, ids_b))]
    whole = (" " + text).encode()
    if not text or b"".join(data_b) != whole or b"".join(byte_of[i] for i in ids_a) != whole:
        return [], [], [], ""
    side_a, side_b = spans(ids_a, [byte_of[i] for i in ids_a]), spans(ids_b, data_b)
    links = [(i, j) for i, s, e in side_a for j, t, f in side_b if s < f and t < e]
    cuts = sorted({e for _, _, e in side_a} & {f for _, _, f in side_b})
    groups, start = [], 0
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < cut) for side in (side_a, side_b)))
        start = cut
    return side_a, side_b, links, ";".join(groups)


def test_links_equal_a_comparison_of_all_token_pairs(token_docs):
    docs = token_docs.where(F.length("text").isNull() | (F.length("text") < 5000))
    a = tokenizers.Tokenizer.from_file(default_vocabulary())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = {r["doc_id"]: links_of(r["text"] or "", a, b) for r in docs.collect()}
    count = Counter(pair for _, _, links, _ in want.values() for pair in set(links))
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    rows = link_tokens(docs).collect()
    assert len(rows) == len(want)
    for r in rows:
        side_a, side_b, links, groups = want[r["doc_id"]]
        assert (r["n_a"], r["n_b"], r["n_links"]) == (len(side_a), len(side_b), len(links))
        assert r["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert r["groups_sha256"] == (sha256(groups.encode()).hexdigest() if groups else "")
        assert r["count_sum"] == sum(count[pair] for pair in links)
        assert r["n_best"] == sum(count[pair] == most[pair[0]] for pair in links)


def test_suffix_order_equals_sorted_suffixes():
    numbers = random.Random(3)
    words = np.array([numbers.choice([0, 1, 1, 2, 3]) for _ in range(500)] + [1] * 40 + [0])
    ends = iter(range(-1000, 0))  # each end of a piece is a word of its own
    text = [w or next(ends) for w in words.tolist()]
    assert suffix_order(words).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def plain_phrases(docs, longest, least, covered, top):
    """The rules of the report on plain counts of all word sequences."""
    found = defaultdict(Counter)
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]", piece) if w]
            for size in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in found.items():
        own, kept = [], {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for phrase, a in kept.items():
            if any(100 * n >= covered * a for p, n in kept.items() if len(p) > len(phrase)
                   and any(p[i:i + len(phrase)] == phrase for i in range(len(p) - len(phrase) + 1))):
                continue
            score, _, left, right = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                        for k in range(1, len(phrase)))
            own.append((-score, -a, " ".join(phrase).encode(), left, right))
        n = sum(c for p, c in f.items() if len(p) == 1)
        rows += [(lang, rank, text.decode(), -a, left, right, n, -score)
                 for rank, (score, a, text, left, right) in enumerate(sorted(own)[:top], 1)]
    return sorted(rows)


def made_up_texts():
    numbers = random.Random(5)
    words = ["New", "york", "new", "Ünder", " x", "of", "the", "the", "a", "b\x1cc", "York"]
    texts = [(numbers.choice(["en", "de", None]), "".join(
        numbers.choice(words) + numbers.choice([" ", " ", " ", "\t", "  ", ". ", "\n"]) for _ in range(60)))
        for _ in range(120)]
    return texts + [("en", None), ("en", ""), (None, " . "), ("de", "the the the the the the")] * 3


@pytest.mark.parametrize("least,covered,top", [(12, 80, 2000), (4, 40, 15)])
def test_phrases_equal_plain_counts(spark, least, covered, top):
    texts = made_up_texts()
    docs = spark.createDataFrame([(lang, text, 1, 2) for lang, text in texts], "lang string, text string, n int, shard int")
    got = sorted(tuple(r) for r in mine_phrases(docs.repartition(5), least=least, covered=covered, top=top).collect())
    want = plain_phrases(texts, 4, least, covered, top)
    assert got == want and len(want) > 20


def test_small_shards_hold_every_word_once(spark):
    docs = spark.createDataFrame([("en", "one two one. two"), ("de", "one"), ("en", "two two")], "lang string, text string")
    index = index_shards(docs.coalesce(1), shard_words=4)
    found = Counter()
    for r in index.collect():
        found.update(dict(zip(r["words"][1:], unpack(r["counts"])[1:].tolist())))
        assert sum(r["totals"]) == sum(unpack(r["counts"])[1:])
    assert index.count() == 2 and found == {"en one": 2, "en two": 4, "de one": 1}


def test_pairs_take_few_bytes(spark):
    numbers = random.Random(8)
    texts = [("en", " ".join(f"w{int(numbers.paretovariate(0.8)) % 3000}" for _ in range(500))) for _ in range(200)]
    index = index_shards(spark.createDataFrame(texts, "lang string, text string").coalesce(1))
    places = name_phrases(deal_words(index, 1), 2).where("shard IS NOT NULL").select("shard", "start", "n", "ids")
    pairs = grow_phrases(index, places, 1).collect()
    held = sum(len(r[c]) for r in pairs for c in ("first", "last", "start", "n"))
    assert held < 8 * sum(len(unpack(r["n"])) for r in pairs)


def test_empty_tables_give_no_rows(no_docs):
    for operator in (count_tokens, link_tokens, mine_phrases):
        assert operator(no_docs).count() == 0


def test_reports_have_a_row_per_document(spark, sf_tiny):
    n = spark.read.parquet(f"{sf_tiny}/documents.parquet").count()
    counts = token_counts(spark, sf_tiny)
    assert counts.count() == n and counts.where("over_limit != (n_tokens > 512)").isEmpty()
    assert linked_tokens(spark, sf_tiny).count() == n
    assert frequent_phrases(spark, sf_tiny).where("a < 30 OR rank > 2000").isEmpty()
