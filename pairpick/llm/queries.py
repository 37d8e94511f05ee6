"""Queries that run each corpus operator on a data directory with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairpick.llm import bpe, exact_dedup, language_id, mixing, pii, quality, sharding
from pairpick.llm.embedding_dedup import embedding_duplicates
from pairpick.llm.jaccard_join import near_duplicates
from pairpick.llm.language_model import score_documents, train_language_model
from pairpick.llm.words import word_count
from pairpick.operators.ordering import with_running_total
from pairpick.sources.scratch import materialize
from pairpick.sources.tables import load_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# PII types that get their own count column.
COUNTED_KINDS = ("email", "ip", "card", "phone")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``n_folds``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def multilingual_codec(vocab_dir: str | None = None) -> bpe.Codec:
    """Load the multilingual BPE codec from ``vocab_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Codec(
        bpe.load_ranks(f"{vocab_dir or os.environ['TOKENIZER_DIR']}/{RANKS_FILE}")
    )


def training_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix budgeted at 1.5x the corpus word count, using each document at most twice."""
    sources = materialize(docs.select("source").distinct())
    numbered = with_running_total(
        sources, [], [F.asc_nulls_last("source")], F.lit(1), "nth"
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[(F.col("nth") - 1) % len(SOURCE_WEIGHTS)]
    weights = numbered.select("source", weight.alias("weight"))
    return mixing.mix_sources(
        docs, weights, word_count("text"), budget_share=1.5, max_epochs=2
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    docs = load_table(spark, data_dir, "documents")
    shards = sharding.assign_shards(
        docs, 16, F.octet_length(text) + 1, text, crc=F.crc32(text)
    )
    return shards.selectExpr(
        "doc_id",
        "size",
        "crc AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label that are linked by cosine similarity >= 0.98."""
    return embedding_duplicates(
        load_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the corpus."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    profiles = language_id.learn_profiles(docs.filter(~held_out))
    return language_id.identify_languages(docs, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(load_table(spark, data_dir, "documents")).usage()


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = multilingual_codec()
    encoded = bpe.encode_documents(
        load_table(spark, data_dir, "documents"), codec, packed=True
    )
    return bpe.decode_documents(encoded, codec).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by Jaccard similarity >= 0.9 over three-word shingles."""
    return near_duplicates(
        load_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def score_by_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 10)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy, comparing whitespace-normalized text."""
    docs = load_table(spark, data_dir, "documents")
    digest = F.sha2(exact_dedup.normalise_whitespace("text"), 256)
    return exact_dedup.exact_duplicates(docs, text_sha256=digest)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for ``COUNTED_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return pii.find_personal_data(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def select_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return importance weights and selection flags, targeting documents labelled high quality."""
    docs, labels = (
        load_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.select_by_quality(docs, labels)
