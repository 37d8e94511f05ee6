"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the table directory. Every stage but the last returns rows of ``docs`` with the schema
unchanged.

Documents are keyed by ``doc_id``: rows with a null id are dropped and the rest are deduplicated by
id. Texts that are null or have no words are dropped in the first stage and never enter the mix.
Exact and near-duplicate removal keep the smallest id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from pairpick.llm.bpe import encode_documents
from pairpick.llm.exact_dedup import exact_duplicates
from pairpick.llm.jaccard_join import near_duplicates
from pairpick.llm.quality import select_by_quality
from pairpick.llm.queries import multilingual_codec, training_mix
from pairpick.llm.stages import filter_documents, apply_mix
from pairpick.sources.scratch import IterationState, scratch_scope
from pairpick.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents based on their similarity to those labelled as high quality."""
    decisions = select_by_quality(docs, load_table(spark, sf_dir, "labels"))
    return filter_documents(docs, decisions.filter("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return filter_documents(docs, exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    clusters = near_duplicates(docs, width=5, threshold=0.8)
    return filter_documents(docs, clusters.filter("doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight. Each document appears zero, one or two times."""
    return apply_mix(docs, training_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mix, returning ``doc_id, n_tokens, token_ids``."""
    return encode_documents(docs, multilingual_codec())


STAGES = [
    ("filter_quality", filter_quality),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    state = IterationState(docs.limit(0))
    for _, stage in STAGES:
        with scratch_scope(spark):
            state.advance(stage(spark, docs, sf_dir))
        docs = state.rows
    return docs
