"""Classifiers, tokenizers, packing and vector search."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken
from tokenizers import Tokenizer

from dimflow.llm import language, packing, quality, queries, toxicity, vector_search
from dimflow.llm.byte_bpe import ByteBpe

SOURCE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
ODD_CHARACTERS = "aàé Ž\n\t1 2'sll<>|中文\x1c\x85\xa0😀ΣςİıZ\0\x01"


def odd_texts() -> list[str | None]:
    """Texts of random characters, made up for these tests."""
    rng = random.Random(1)
    texts = ["".join(rng.choices(ODD_CHARACTERS, k=rng.randint(0, 150))) for _ in range(200)]
    return [None, "", " ", "  a  b ", "a" * 3000, "ab " * 4000, " " * 500, "<|endoftext|>", *texts, *texts[:20]]


@pytest.fixture
def odd_source(spark, tmp_path):
    rows = [(i, t, None, None) for i, t in enumerate(odd_texts())]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, ids string").write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_byte_tokens_equal_the_library(spark, odd_source):
    raw = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    library = tiktoken.Encoding("test", pat_str=queries.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r["doc_id"]: r for r in queries.byte_tokens(spark, odd_source).collect()}
    for i, text in enumerate(odd_texts()):
        ids = library.encode_ordinary(text or "")
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    encoding = ByteBpe(raw, queries.SPLIT_PATTERN)
    piece = b"abcabcaab" * 30
    assert encoding.merge_alone(piece) == np.frombuffer(encoding.merge_together([piece], 512)[0], "<u4").tolist()


def test_word_tokens_equal_the_tokenizer():
    """Made-up words whose letters change length, compose or lie outside Latin."""
    definition = queries.tokenizer_file("word_bpe_49k.json").decode()
    texts = [
        "", "it's IT'S ''s we'LL 12ab3 ' a_b__c", "\u0130stanbul \u017fs \u0149x \u00aa\u00b2 \u00b5M \u00d7\u00f7x \u0152uvre \u0132",
        "e\u0301a J\u030c \u03a3\u0391\u03a3. x\u00adb\u00a0a\u2003b", "<|endoftext|> a\x01b c\x1cd", "\u65e5\u672c\u8a9e \u30c6\u30b9\u30c8, ok.",
    ]
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    expected = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    words = packing.WordTokens(definition)
    assert words.ids(texts) == expected
    words.forget()
    assert words.ids(texts[::-1]) == expected[::-1]


def test_packing_holds_every_token_once(spark, odd_source):
    tokenizer = Tokenizer.from_str(queries.tokenizer_file("word_bpe_49k.json").decode())
    tokenizer.encode_special_tokens = True
    texts = odd_texts()
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]
    rows = queries.packed_sequences(spark, odd_source).collect()
    places, sequences = {}, {}
    for r in rows:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert zlib.crc32(part.tobytes()) == r["ids_crc32"] and r["doc_tokens"] == len(ids[r["doc_id"]])
        places.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert {i: sum(n for _, n in p) for i, p in places.items()} == {i: len(x) for i, x in enumerate(ids)}
    for pieces in (*places.values(), *sequences.values()):
        end = 0
        for start, length in sorted(pieces):
            assert start == end and length > 0
            end += length
    sizes = [sum(n for _, n in s) for s in sequences.values()]
    assert all(s == 2048 or s < 2048 and s & (s - 1) == 0 for s in sizes)


@pytest.mark.parametrize("lengths", [[1], [2048], [5000, 1, 1], [1500] * 90, [1024] * 7, list(range(1, 900))])
def test_pack_fills_windows(lengths):
    rows = packing.pack(np.array(lengths), 2048)
    assert np.bincount(rows[:, 0], rows[:, 2]).tolist() == lengths
    full = np.bincount(rows[:, 3], rows[:, 2])
    assert sum(full == 2048) == sum(lengths) // 2048


def test_classifiers_on_held_out_rows(spark):
    labels = {r["doc_id"]: r for r in queries.read_table(spark, SOURCE, "labels").collect()}
    found = [r for r in queries.quality_scores(spark, SOURCE).collect() if r["held_out"] and r["doc_id"] in labels]
    assert np.mean([r["predicted"] == labels[r["doc_id"]]["quality"] for r in found]) > 0.95
    found = [r for r in queries.toxicity_scores(spark, SOURCE).collect() if r["held_out"] and r["doc_id"] in labels]
    assert np.mean([r["predicted"] == labels[r["doc_id"]]["toxic"] for r in found]) > 0.9
    langs = {r["doc_id"]: r["lang"] for r in queries.read_table(spark, SOURCE, "documents").collect()}
    found = [r for r in queries.document_languages(spark, SOURCE).collect() if r["held_out"]]
    assert np.mean([r["lang_pred"] == langs[r["doc_id"]] for r in found]) > 0.95


def test_toxicity_of_a_text_is_the_same_among_others():
    """Made-up words; a plain loop over one text's words must give the same log-odds."""
    rng = random.Random(4)
    words = ["calm", "vile", "scum", "tree", "walks", "rotten"]
    texts = ["", "vile", "a b", *[" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(60)]]
    y = np.array(["vile scum" in t for t in texts], int)
    model = toxicity.fit(texts, y, np.ones(len(texts)), epochs=3)
    together = model.log_odds([t.encode() for t in texts])
    for text, odds in zip(texts, together, strict=True):
        assert np.allclose(model.log_odds([text.encode()]), odds, atol=1e-5)
        rows = model.vectors[toxicity.word_buckets([text.encode()])[0]].sum(1)
        rows = np.concatenate([rows if len(rows) else np.zeros((1, toxicity.DIMENSIONS)), np.zeros((2, toxicity.DIMENSIONS))])
        best = [max((rows[i : i + len(k)] * k[:, :, f]).sum() for i in range(len(rows) - 2)) for k in model.kernels for f in range(toxicity.FILTERS)]
        plain = np.maximum(np.array(best) + model.kernel_bias, 0) @ model.output + model.bias
        assert np.isclose(plain, odds, atol=1e-4)


def test_toxicity_thresholds_use_all_labels(spark):
    """With few texts to learn from, the other labels still give each language its threshold."""
    rng = random.Random(2)
    words = {"xx": ["alo", "bemi", "cuda", "dori"], "yy": ["wrst", "kvpt", "zhhn", "qgld"]}
    rows = []  # made-up words; "grr" stands for an insult
    for i in range(400):
        lang = ("xx", "yy")[i % 2]
        rows.append((i, " ".join(rng.choices(words[lang], k=30) + ["grr"] * (i % 8 < 2)), lang, int(i % 8 < 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), per_class=30)
    assert set(model.thresholds) == {"xx", "yy"}
    assert np.allclose(model.languages.idf, language.inverse_document_frequencies(docs))
    scored = toxicity.with_toxicity(docs, model).collect()
    stored = toxicity.with_evidence(docs, model).select(toxicity.score_of(model).alias("score")).collect()
    assert np.allclose([r["score"] for r in stored], [r["score"] for r in scored])
    assert np.mean([(r["score"] >= toxicity.THRESHOLD) == r["toxic"] for r in scored]) > 0.95


@pytest.mark.parametrize("trained, cut", [((0, 0), 0.11), ((117, 0), 0.31)])
def test_mistakes_weigh_as_much_as_their_class(trained, cut):
    counts = pd.DataFrame([("a", 0, 0, 10), ("a", 0, 10, 3), ("a", 1, 10, 4), ("a", 1, 20, 10)], columns=["lang", "y", "bin", "count"])
    model = toxicity.fit([], np.zeros(0, int), np.zeros(0))
    toxicity.calibrate(model, counts, trained)
    assert model.default == pytest.approx(cut)


def test_classifiers_on_odd_and_empty_tables(spark):
    rows = [(i, t, None if i % 3 else "xx", "clash") for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, weight string")
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(0, 150, 3)] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    for table, marks in ((docs, labels), (docs.limit(0), labels.limit(0))):
        for scored in (
            quality.with_quality(table, quality.fit_quality(table, marks)),
            toxicity.with_toxicity(table, toxicity.fit_toxicity(table, marks)),
            toxicity.with_toxicity(table, toxicity.fit_toxicity(table, marks, "quality")),
            language.with_language(table, language.fit_language(table)),
        ):
            assert scored.where("score BETWEEN 0 AND 1").count() == table.count()
    found = {r["doc_id"]: r for r in language.with_language(docs, language.fit_language(docs)).collect()}
    assert (found[0]["lang_pred"], found[2]["lang_pred"], found[4]["lang_pred"]) == ("und", "und", "xx")


@pytest.mark.parametrize("block", [7, 1000])
def test_top_vectors_match_brute_force(spark, tmp_path, monkeypatch, block):
    rng = np.random.default_rng(0)
    values = rng.normal(0, 1, (230, 6)).astype(np.float32)
    values[100:140] = values[0]  # ties
    rows = [(i, [float(x) for x in v], "clash") for i, v in enumerate(values)]
    rows += [(250, None, ""), (300, [float("nan")] * 6, ""), (350, [None] * 6, ""), (400, [float("inf")] * 6, "")]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").write.parquet(str(tmp_path / "embeddings.parquet"))
    monkeypatch.setattr(vector_search.top_k, "__defaults__", (block, 3))
    whole = np.floor(values.astype(float) * 256).astype(int)
    expected = []
    for q in range(0, 230, 50):
        ranked = sorted((-int(whole[q] @ whole[i]), i) for i in range(230) if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(ranked, 1)]
    found = queries.nearest_vectors(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == expected
    few = spark.createDataFrame([(0, [1]), (1, [2, 3])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vector_search.top_k(few, few["vec_id"] == 0, 5).collect()] == [(0, 1, 1, 2)]
    assert vector_search.top_k(few.limit(0), few["vec_id"] == 0, 5).count() == 0
