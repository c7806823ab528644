"""The text and vector operators applied to whole tables of a source folder.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame over
``documents``, ``labels`` or ``embeddings``.  Classifiers learn only from rows whose
hashed id leaves them outside the held-out part, which ``held_out`` marks.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import best_fit, language, line_dedup, merkle, minhash, packing, quality, simhash, substring_dedup, toxicity, vector_search, whitening
from dimflow.llm.byte_bpe import ByteBpe
from dimflow.llm.hashing import slabs, utf8
from dimflow.session import ensure_checkpoint_dir

WINDOW_TOKENS = 2048
END_ID = 1
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # of the rank file's vocabulary


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def part_of(parts: int) -> Column:
    """Which of ``parts`` equal parts a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    docs = read_table(spark, source_dir, "documents")
    held_out = part_of(3) == 1
    model = quality.fit_quality(docs, read_table(spark, source_dir, "labels"), learnable=~held_out)
    scored = quality.with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document, and what is left without passages of 20 words seen earlier."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    spans = substring_dedup.repeated_spans(docs, 20).toDF("span_id", "version", "spans")

    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(utf8(texts.tolist()), spans, strict=True):
            words = text.split()
            kept = words
            if own is not None:
                mask = substring_dedup.kept_words(len(words), [(s["start"], s["stop"]) for s in own])
                kept = [words[i] for i in np.flatnonzero(mask)]
            rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])

    same = (docs["doc_id"] == spans["span_id"]) & (substring_dedup.text_version() == spans["version"])
    joined = docs.join(spans, same, "left")
    return joined.select("doc_id", digest("text", "spans").alias("d")).select("doc_id", "d.*")


def near_equal_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct line at its first place, with its copies and the first place of its class of near-equal lines.

    Only empty lines are left out.
    """
    lines = line_dedup.distinct_lines(read_table(spark, source_dir, "documents"), shortest=1, fuzzy=line_dedup.COMPARED)
    return lines.select(
        F.col("place.doc_id").alias("doc_id"), F.col("place.line").alias("line"), "copies",
        F.col("first.doc_id").alias("class_doc_id"), F.col("first.line").alias("class_line"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group it belongs to."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, source_dir, "documents")
    prints = simhash.with_fingerprint(docs.select("doc_id", "text"), shingle=3).select("doc_id", "fingerprint").checkpoint()
    found = simhash.near_duplicates(prints, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, source_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    docs = read_table(spark, source_dir, "documents") if docs is None else docs
    definition = tokenizer_file("word_bpe_49k.json").decode()
    pieces = packing.pack_documents(docs, definition, END_ID, WINDOW_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def best_fit_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces of all documents in as few sequences of 2048 tokens as possible, documents kept whole."""
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    pieces = best_fit.pack_whole(read_table(spark, source_dir, "documents"), definition, 0, WINDOW_TOKENS)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """A Merkle proof for every document, and whether it still holds once half of them lose their line breaks."""
    docs = read_table(spark, source_dir, "documents")

    def leaf(text: Column) -> Column:
        fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
        return merkle.digest(F.concat(*[merkle.counted_value(field) for field in [*fields, text]]))

    altered = F.when((part_of(2) == 0) & F.col("text").contains("\n"), leaf(F.replace(F.col("text"), F.lit("\n"), F.lit(""))))
    rows = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), altered.alias("altered"))
    proven = merkle.with_proofs(rows, "source", "doc_id", "leaf")
    folded = merkle.fold(F.coalesce("altered", "leaf"), F.col("path"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", merkle.digest(merkle.siblings(F.col("path"))).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, read from its text; a fifth is held out."""
    docs = read_table(spark, source_dir, "documents")
    held_out = part_of(5) == 0
    model = language.fit_language(docs, learnable=~held_out)
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def edited_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    docs = read_table(spark, source_dir, "documents")
    partitions = max(docs.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = minhash.with_edited_copy(docs, partitions)
    return found.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.lower(F.hex("signature")).alias("fingerprint"), F.lower(F.hex("edited_signature")).alias("edited_fingerprint"),
        minhash.likeness("signature", "edited_signature").alias("near_edited"),
        minhash.likeness("signature", "next_signature").alias("near_next"),
    )


def whole_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """``vec_id`` and ``vector``: all embeddings without missing entries, in whole steps of 1/256."""
    rows = read_table(spark, source_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return rows.where(finite).select("vec_id", whole.alias("vector"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    return vector_search.top_k(whole_vectors(spark, source_dir), F.col("vec_id") % 50 == 0, 5)


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the first four principal components, scaled to unit variance."""
    rows = whole_vectors(spark, source_dir)
    fitted = whitening.fit_whitening(rows, 4)
    if fitted is None:
        empty = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], empty)
    placed = whitening.with_whitened(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*[F.lit(float(e)) for e in fitted.explained]).cast("array<double>")
    return placed.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "place").alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )


def byte_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, digested, and the digest of their decoding."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        encoding = ByteBpe.of(ranks, SPLIT_PATTERN)
        rows = []
        for part in slabs([t if isinstance(t, str) else "" for t in texts], packing.SLAB_CHARACTERS):
            for ids in encoding.encode(part):
                decoded = hashlib.sha256(encoding.decode(ids)).hexdigest()
                rows.append((len(ids), hashlib.sha256(encoding.decimal(ids)).hexdigest(), decoded))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, source_dir, "documents")
    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out."""
    ensure_checkpoint_dir(spark)
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = part_of(4) == 2
    model = toxicity.train_toxicity(docs, labels, learnable=~held_out)
    evidence = toxicity.with_evidence(docs.select("doc_id", "text"), model).drop("text").checkpoint()
    toxicity.set_thresholds(model, evidence, labels, learnable=~held_out)
    scored = evidence.select("doc_id", held_out.alias("held_out"), toxicity.score_of(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))
