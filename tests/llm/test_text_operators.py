"""Corpus operators on documents against plain recomputations."""

import hashlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketweave.llm import quality
from marketweave.llm.components import connected_components
from marketweave.llm.content_sort import content_groups, drop_copies
from marketweave.llm.language import fit_language_model, identify_languages
from marketweave.llm.packing import balance, pack_documents, sequence_sizes
from marketweave.llm.quality import score_quality
from marketweave.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicate_groups
from marketweave.llm.tables import read_corpus_table
from marketweave.llm.toxicity import fit_toxicity_model, score_toxicity
from marketweave.llm.word_bpe import default_tokenizer, encode_texts


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def library():
    tokenizers = pytest.importorskip("tokenizers")
    own = tokenizers.Tokenizer.from_file(default_tokenizer())
    own.no_truncation()
    own.no_padding()
    return own


def test_ids_and_decoded_text_equal_the_tokenizers_library(odd_docs, library):
    texts = texts_of(odd_docs)
    rows = encode_texts(odd_docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        assert bytes(r["decoded"]).decode() == library.decode(want, skip_special_tokens=False)


def test_pieces_cover_each_document_and_leave_no_padding(odd_docs, library):
    texts, pieces, sequences = texts_of(odd_docs), {}, {}
    for r in pack_documents(odd_docs, capacity=64).collect():
        pieces.setdefault(r["doc_id"], []).append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc, text in texts.items():
        joined, at = [], 0
        for start, ids in sorted(pieces[doc]):
            assert start == len(joined)
            joined += ids
        assert joined == library.encode(text, add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0


def test_long_pieces_go_to_sequences_of_lowest_cost():
    assert sequence_sizes(21, 8) == [8, 8, 4, 1]
    placed = balance([5, 5, 3, 3], capacity=8, model_width=1)
    assert [(doc, sequence) for doc, _, _, sequence, _ in placed] == [(0, 0), (1, 1), (2, 0), (3, 1)]


@pytest.mark.parametrize("keep,pick", [("min", min), ("max", max)])
def test_equal_texts_form_groups(odd_docs, keep, pick):
    groups = {}
    for doc, text in texts_of(odd_docs).items():
        groups.setdefault(text.encode().lower(), []).append(doc)
    want = {doc: (pick(g), len(g), doc == pick(g), hashlib.sha256(text).hexdigest())
            for text, g in groups.items() for doc in g}
    got = {r["doc_id"]: tuple(r)[1:] for r in content_groups(odd_docs, keep=keep).collect()}
    assert got == want
    left = drop_copies(odd_docs, keep=keep)
    assert left.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(d for d, w in want.items() if w[2])


def test_copies_are_dropped_by_row_where_ids_are_null_or_repeat(spark):
    rows = [(1, "a"), (None, "A"), (None, "b"), (2, "c"), (2, "a"), (3, "d"), (3, "d")]
    left = drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == [(0, "b"), (1, "a"), (2, "c"), (3, "d")]


def test_fingerprint_counts_every_shingle():
    words = "a b c d e a b c d e".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(7)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 7)
    assert fingerprint("A b\tc d\ne a b C d e", 4) == want
    assert fingerprint(" \n", 4) == 0
    assert fingerprint("Two words", 4) == xxhash.xxh64_intdigest(b"two words", 42)


def test_all_fingerprints_within_four_bits_are_connected(spark):
    random = np.random.default_rng(5)
    base = random.integers(0, 1 << 63, 60, dtype=np.uint64)
    prints = list(map(int, base))
    for one in base:
        for bits in range(1, 7):
            flips = random.choice(64, bits, replace=False)
            prints.append(int(one) ^ sum(1 << int(b) for b in flips))
    signed = np.unique(np.array(prints, dtype=np.uint64)).view(np.int64)
    links = fingerprint_links(spark.createDataFrame([(int(p),) for p in signed], "print long"))
    label = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    group = {int(p): {int(p)} for p in signed}
    for i, p in enumerate(signed):
        for q in signed[i + 1:][np.bitwise_count((signed[i + 1:] ^ p).view(np.uint64)) <= 4]:
            if group[int(p)] is not group[int(q)]:
                group[int(p)] |= group[int(q)]
                for member in group[int(p)]:
                    group[member] = group[int(p)]
    assert {int(p): label.get(int(p), int(p)) for p in signed} == {p: min(g) for p, g in group.items()}


def test_near_duplicates_share_the_smallest_id(odd_docs):
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(odd_docs).collect()}
    assert got[1] == got[2] == 0 and got[4] == got[5] == 3 and got[12] == 11 and got[8] == 8
    assert 12 not in [r["doc_id"] for r in drop_near_duplicates(odd_docs).collect()]


def test_groups_over_many_partitions_are_counted_whole(spark):
    # Texts made up for the test: one with a copy in every partition, one alone.
    docs = spark.range(0, 60, numPartitions=6).selectExpr("id AS doc_id", "IF(id = 31, 'quite another text here', 'the same few words') AS text")
    near = near_duplicate_groups(docs).groupBy("component_id", "group_size").count().collect()
    exact = content_groups(docs).groupBy("keep_id", "group_size").count().collect()
    assert {tuple(r) for r in near} == {tuple(r) for r in exact} == {(0, 59, 59), (31, 1, 1)}


def test_components_follow_long_chains_and_ignore_empty_links(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 100), (7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(chain, "a long, b long"), "a", "b").collect()}
    assert got == {i: 1 for i in range(1, 41)} | {90: 90, 100: 90}


def test_languages_of_held_out_documents(spark, sf_small, odd_docs):
    docs = read_corpus_table(spark, sf_small, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = fit_language_model(docs.where(fold != 2))
    held = identify_languages(docs.where(fold == 2), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = {r["doc_id"]: r for r in identify_languages(odd_docs, model).collect()}
    assert [odd[i]["lang_pred"] for i in (0, 1, 2, 9)] == ["und"] * 4
    assert odd[0]["score"] == 0 and not odd[0]["accepted"] and odd[11]["lang_pred"] != "und"


def test_quality_keeps_good_documents_and_drops_noise(spark, sf_small):
    docs, labels = (read_corpus_table(spark, sf_small, t) for t in ("documents", "labels"))
    rated = score_quality(docs, labels.where("quality = 1"))
    kept = {r["quality"]: r["kept"] for r in rated.join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rated.count() == docs.count() and kept[1] > 0.95 and kept[0] < 0.3


def test_quality_tells_text_from_random_letters_in_any_script(spark):
    # Made-up Russian sentences, and the same with every letter replaced by a random one.
    random = np.random.default_rng(2)
    words = "мы пошли на рынок и купили свежий хлеб к ужину потом долго говорили о погоде новых книгах".split()
    letters = [chr(c) for c in range(ord("а"), ord("я") + 1)]
    good = [" ".join(random.choice(words, 60)) for _ in range(200)]
    junk = ["".join(c if c == " " else str(random.choice(letters)) for c in text) for text in good[:40]]
    docs = spark.createDataFrame([(i, t, "ru") for i, t in enumerate(good + junk)], "doc_id long, text string, lang string")
    kept = {r["doc_id"]: r["kept"] for r in score_quality(docs, docs.where("doc_id < 200")).collect()}
    assert sum(kept[i] for i in range(200)) > 180 and not any(kept[i] for i in range(200, 240))
    # One random text among the trusted ones that set the threshold does not let the others stay.
    wrong = docs.where("doc_id >= 200 AND pmod(xxhash64(doc_id), 5) = 0").limit(1)
    kept = score_quality(docs, docs.where("doc_id < 200").union(wrong)).where("kept AND doc_id >= 200")
    assert kept.count() == 0


def test_perplexity_joins_every_group_of_a_document_with_its_chance(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_GROUPS", 20)
    monkeypatch.setattr(quality, "WINDOW_CHARS", 50)
    texts = ["the cat sat on the mat " * 9, "a 😀 cat", None, "", "the cat sat", "the cat sat"]
    docs = spark.createDataFrame([(None if i > 3 else i, None, t) for i, t in enumerate(texts)],
                                 "id long, lang string, text string")
    chances = quality.group_chances(docs, docs.where("id = 0").select("id"))
    bits = {r["gram"]: -np.log2(r["chance"]) for r in chances.collect()}
    want = []
    for text in texts:
        groups = [g for _, _, group in quality.symbol_groups([text or ""]) for g in group.tolist()]
        want.append((len(groups), round(sum(bits[g] for g in groups), 2)))
    got = [(r["chars"], round(r["bits"], 2)) for r in quality.surprise(docs, chances).collect()]
    assert np.allclose(sorted(got), sorted(want), atol=0.02)


def test_toxicity_finds_insults_in_held_out_documents(spark):
    # Made-up sentences: every fourth holds an insult or an invented slur with changing endings.
    plain = "we went to the market and bought some bread for dinner number".split()
    rows = []
    for i in range(400):
        bad = ["idiot", f"zorgl{'abcdefg'[i % 7]}k"][i // 4 % 2] if i % 4 == 0 else "friend"
        rows.append((i, " ".join([*plain[i % 5:], bad, str(i)]), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity_model(docs, docs.where("doc_id < 300"))
    got = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, model).collect()}
    assert all(got[i] == toxic for i, _, toxic in rows if i >= 300)


def test_toxicity_learns_insults_of_a_rare_language(spark):
    # Made-up sentences and slurs: one toxic text in a hundred is in the second language.
    random = np.random.default_rng(4)
    first, second = "we went to the market and bought bread".split(), "wir gingen gestern zum markt und kauften brot".split()
    rows = []
    for i in range(8000):
        rare, toxic = i % 100 < 4, i % 4 == 0
        bad = ("krumpfel" if rare else "zorglak") if toxic else ("freund" if rare else "friend")
        rows.append((i, " ".join([*random.permutation(second if rare else first), bad]), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity_model(docs, docs.where("doc_id < 6000"))
    got = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, model).collect()}
    assert all(got[i] == toxic for i, _, toxic in rows if i >= 6000)


def test_odd_and_empty_tables_have_defined_results(odd_docs, no_docs):
    labels = odd_docs.select("doc_id", F.lit(1).alias("toxic"))
    assert fit_toxicity_model(odd_docs, labels) is None and fit_language_model(no_docs) is None
    assert {r["score"] for r in score_toxicity(odd_docs, None).collect()} == {0.0}
    assert {r["lang_pred"] for r in identify_languages(odd_docs, None).collect()} == {"und"}
    assert {r["kept"] for r in score_quality(odd_docs, no_docs).collect()} == {True}
    assert score_quality(odd_docs, odd_docs.where("doc_id > 7")).count() == odd_docs.count()
    for operator in (encode_texts, pack_documents, content_groups, near_duplicate_groups):
        assert operator(no_docs).count() == 0


def test_pipeline_runs_from_documents_to_sequences(spark, sf_tiny):
    import corpus_pipeline
    docs = read_corpus_table(spark, sf_tiny, "documents")
    pieces = corpus_pipeline.run(spark, sf_tiny)
    assert 0 < pieces.select("doc_id").distinct().count() < docs.count()


def test_pipeline_stages_drop_rows_not_ids(spark, tmp_path):
    import corpus_pipeline
    # Made-up documents: one null and one repeated id, each on a good text and on a copy of another.
    good = "the cat sat on the warm mat and looked at the old dog near the door"
    other = "seven ships sailed north past the frozen harbour before the winter storm began"
    rows = [(None, good, None), (None, other, None), (1, good, None), (2, "a third text stands alone here today", None),
            (2, other, None), (3, "42 17", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.good_text, corpus_pipeline.known_language):
        assert stage(spark, docs, str(tmp_path)).count() == len(rows)
    left = sorted([(1, good), (2, "a third text stands alone here today"), (2, other), (3, "42 17")])
    for stage in (corpus_pipeline.exact_copies, corpus_pipeline.near_copies):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == left


def test_fewer_bits_link_fewer_texts(spark):
    text = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame([(i, text + " end" * i) for i in range(12)], "doc_id long, text string")
    groups = near_duplicate_groups(docs, most_bits=0).select("fingerprint", "component_id").distinct()
    assert groups.count() == groups.select("fingerprint").distinct().count() == groups.select("component_id").distinct().count()
