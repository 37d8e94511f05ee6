"""Test corpus jobs and the pipeline on sample tables, and the pipeline on synthetic data."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from pairpick.llm import queries, sql
from pairpick.llm.bpe import decode_documents
from pairpick.sources.scratch import materialize
from pairpick.sources.tables import load_table
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_matches_sql, table


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def run(spark, data_dir):
    """Return a function that runs a job and pairs each result row with its source document."""
    docs_by_id = {
        row.doc_id: row for row in load_table(spark, data_dir, "documents").collect()
    }

    def run_job(job) -> list[tuple]:
        rows = job(spark, data_dir).collect()
        assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
        return [(row, docs_by_id[row.doc_id]) for row in rows]

    return run_job


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(queries.exact_duplicates, sql.EXACT_DUPLICATES_SQL, id="exact"),
        pytest.param(
            queries.similar_documents, sql.SIMILAR_DOCUMENTS_SQL, id="similar"
        ),
    ],
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_sixteen_shards_are_balanced_by_bytes(run):
    shard_bytes = Counter()
    for row, doc in run(queries.shard_documents):
        text_bytes = doc.text.encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        shard_bytes[row.shard] += row.size
    assert sorted(shard_bytes) == list(range(16)) and max(
        shard_bytes.values()
    ) < 1.001 * min(shard_bytes.values())


def test_language_identification_is_accurate_on_held_out_documents(run):
    pairs = run(queries.identify_languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row, _ in pairs
    )
    is_correct = [row.lang_pred == doc.lang for row, doc in pairs if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_language_model_beats_unigram_baseline_on_held_out_documents(run):
    rows = [row for row, _ in run(queries.score_by_language_model)]
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) >= 0.95 * len(beats_baseline) > 0


def test_encode_decode_round_trip(run):
    for row, doc in run(queries.encode_and_decode):
        assert row.decoded_sha256 == sha256(doc.text)


def test_quality_filter_handles_labelled_and_unlabelled_documents(run):
    confusion_matrix = Counter()
    for row, doc in run(queries.select_by_quality):
        is_low_quality = (
            re.search(r"!!|[#%&*$]{3}| \||( \S+)\1{3} ", doc.text) is not None
        )
        confusion_matrix[is_low_quality, row.kept] += 1
    assert (
        confusion_matrix[False, False] == 0
        and confusion_matrix[True, True] < 0.1 * confusion_matrix[True, False]
    )


def test_pii_spans_are_counted_and_hashed(run):
    for row, doc in run(queries.personal_data):
        counted_spans = [
            span
            for span in row.spans.split(",")
            if span.startswith(queries.COUNTED_KINDS)
        ]
        assert row.n_email == doc.text.count("@")
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(counted_spans)
        assert row.base_sha256 == sha256(",".join(counted_spans))


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, tmp_path):
    rng = random.Random(13)
    texts = dict(enumerate(generate_text(rng, 200) for _ in range(100)))
    texts |= {100 + n: replace_random_words(rng, texts[n], 2) for n in range(10)}
    texts |= {110 + n: texts[n].replace(" ", " \n") for n in range(10)}
    # Deliberately corrupted, low-quality documents.
    texts |= {
        120 + n: generate_text(rng, 200).upper().replace(" ", "!! ") for n in range(30)
    }
    rows = [(n, text, None, ("a", "b", None)[n % 3]) for n, text in texts.items()]
    rows += [rows[0], (None, texts[1]), (200, None), (201, "")]
    labels_df = table(
        spark, LABELS_SCHEMA, [(n, int(n < 120)) for n in range(0, 150, 2)]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    stage_dfs = [documents(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    _, filtered, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    )
    assert [filtered, exact_deduped, near_deduped] == [
        Counter(range(n)) for n in (120, 110, 100)
    ]
    assert (
        mixed.total() == 150
        and mixed <= near_deduped + near_deduped
        and encoded == mixed
    )
    decoded_rows = decode_documents(
        stage_dfs[-1], queries.multilingual_codec()
    ).collect()
    assert all(row.decoded.decode() == texts[row.doc_id] for row in decoded_rows)


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, LABELS_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "token_ids"] and result_df.isEmpty()
    )
