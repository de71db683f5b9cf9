"""Integration tests for the corpus jobs and pipeline, run on the sample corpus."""

import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from tallyloom.llm import jobs, sql
from tallyloom.llm.piece_encoding import decode_pieces
from tallyloom.llm.piece_model import load_piece_model
from tallyloom.sources import workspace
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import assert_matches_sql, read_arrow, rows, get_sample_data_dir

JOBS = [job for name, job in vars(jobs).items() if name.startswith("corpus_")]


@pytest.fixture(scope="module")
def data():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def run(spark, data):
    """Return a function that runs a job and joins its output with the documents and their labels."""
    labelled_docs = (
        read_arrow(data, "documents")
        .to_pandas()
        .merge(read_arrow(data, "labels").to_pandas(), "left")
    )

    def run_and_join(job):
        result = job(spark, data).toPandas()
        assert sorted(result.doc_id) == sorted(labelled_docs.doc_id)
        return result.merge(labelled_docs)

    return run_and_join


@pytest.fixture(scope="module")
def odd_data(data, tmp_path_factory):
    """Write the sample documents plus edge-case rows with unique IDs, and the language model's holdout flags."""
    data_dir = tmp_path_factory.mktemp("odd")
    sample = read_arrow(data, "documents")
    edge_cases = [
        {"doc_id": 10**6 + index, "text": text, "lang": lang, "source": source}
        for index, (_, text, lang, source) in enumerate(EDGE_CASE_ROWS)
    ]
    docs = pa.concat_tables([sample, pa.Table.from_pylist(edge_cases, sample.schema)])
    folds = pa.table(
        {
            "doc_id": docs["doc_id"],
            "held_out": compute_fold_ids(docs.to_pandas(), 7) == 2,
        }
    )
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(folds, data_dir / "folds.parquet")
    return str(data_dir)


def compute_fold_ids(pdf, n_folds):
    return pdf.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


def test_mix_rebalances_languages(run):
    pdf = run(jobs.corpus_mix)
    before, after = (
        tokens.groupby(pdf.lang).sum()
        for tokens in (pdf.n_tokens, pdf.n_tokens * pdf.probability)
    )
    np.testing.assert_allclose(
        after, 0.6 * before.sum() * before**0.8 / sum(before**0.8), rtol=1e-3
    )


def test_shard_manifest_has_expected_sizes_checksums_and_assignments(run):
    pdf = run(jobs.corpus_shards).sort_values("doc_id")
    encoded = pdf.text.str.encode("utf-8")
    assert all(pdf["size"] == encoded.map(len) + 1) and all(
        pdf.text_crc32 == encoded.map(zlib.crc32)
    )
    assert set(pdf.shard) == set(range(8)) and all(
        pdf.slot == pdf.groupby("shard").cumcount()
    )
    assert set(pdf.grown_shard[pdf.grown_shard != pdf.shard]) == {8}


def test_detects_secrets_without_flagging_clean_documents(run):
    for row in run(jobs.corpus_secrets).itertuples():
        high_confidence = [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(high_confidence).encode()).hexdigest()
        )
        assert row.n_hex == len(re.findall("[0-9a-f]{24,}", row.text))
        assert row.n_assign + row.n_access + row.n_hex == len(high_confidence) and bool(
            row.spans
        ) == bool(high_confidence)


def test_exact_duplicates_match_reference_sql(spark, data):
    assert_matches_sql(
        jobs.corpus_exact_duplicates(spark, data), sql.EXACT_DUPLICATES, data
    )


def test_quality_counts_match_reference_sql(spark, odd_data):
    assert_matches_sql(
        jobs.corpus_quality(spark, odd_data).drop("kept", "outliers"),
        sql.QUALITY_COUNTS,
        odd_data,
    )


def test_unigram_scores_match_reference_sql(spark, odd_data):
    scores_df = jobs.corpus_likelihoods(spark, odd_data).drop("score", "perplexity")
    assert_matches_sql(scores_df, sql.UNIGRAM_SCORES, odd_data)


def test_tokenization_round_trips_all_texts(run):
    assert run(jobs.corpus_token_ids).round_trip.all()


def test_exact_duplicates_share_a_component(run):
    pdf = run(jobs.corpus_near_duplicates)
    assert pdf.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert all(pdf.groupby("text").component_id.nunique() == 1)
    assert all(pdf.component_id == pdf.groupby("component_id").doc_id.transform("min"))


def test_language_identification_accuracy_on_holdout(run):
    pdf = run(jobs.corpus_languages)
    assert all(pdf.held_out == (compute_fold_ids(pdf, 4) == 2))
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() > 0.97


def test_quality_rules_agree_with_labels(run):
    pdf = run(jobs.corpus_quality).query("n_words >= 50")
    assert (
        pdf.kept[pdf.quality == 1].mean() > 0.99
        and pdf.kept[pdf.quality == 0].mean() < 0.05
    )


def test_ngram_model_outperforms_unigram_baseline_on_holdout(run):
    pdf = run(jobs.corpus_likelihoods)
    assert all(pdf.held_out == (compute_fold_ids(pdf, 7) == 2))
    assert set(pdf.train_tokens) == {pdf.n_tokens[~pdf.held_out].sum()}
    assert (pdf.score > pdf.base_score)[pdf.held_out].mean() > 0.8


def test_toxicity_recall_and_false_positive_rate_on_holdout(run):
    pdf = run(jobs.corpus_toxicity)
    assert all(pdf.held_out == (compute_fold_ids(pdf, 4) == 2))
    positive_rates = pdf[pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.5 and positive_rates[0] < 0.05


def test_holdout_is_excluded_from_language_and_toxicity_training(
    spark, data, monkeypatch
):
    monkeypatch.setattr(jobs, "fit_languages", lambda docs: docs)
    monkeypatch.setattr(jobs, "fit_toxicity", lambda _, labels: labels)

    def raise_with_training_folds(_, train_df, **_options):
        raise LookupError(set(compute_fold_ids(train_df.toPandas(), 4)))

    for job, scorer in (
        (jobs.corpus_languages, "identify_language"),
        (jobs.corpus_toxicity, "score_toxicity"),
    ):
        monkeypatch.setattr(jobs, scorer, raise_with_training_folds)
        with pytest.raises(LookupError, match="{0, 1, 3}"):
            job(spark, data)


@pytest.mark.parametrize(
    "job",
    [
        jobs.corpus_mix,
        jobs.corpus_shards,
        jobs.corpus_quality,
        jobs.corpus_exact_duplicates,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, job, monkeypatch, capsys):
    original_replace = workspace.RollingScratchTable.replace_with
    monkeypatch.setattr(
        workspace.RollingScratchTable,
        "replace_with",
        lambda table, df: df.explain() or original_replace(table, df),
    )
    job(spark, get_sample_data_dir("sf0.001")).explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "job", [jobs.corpus_secrets, jobs.corpus_token_ids, jobs.corpus_languages]
)
def test_scoring_scans_two_columns_once_without_shuffle(spark, job, capsys):
    job(spark, get_sample_data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "doc_id:bigint,text:string"
    ]
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, data, tmp_path, job):
    for name in ("documents", "labels"):
        pq.write_table(
            pa.Table.from_batches([], read_arrow(data, name).schema),
            tmp_path / f"{name}.parquet",
        )
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, odd_docs, name, stage):
    result = stage(spark, odd_docs, "unused")
    if name == "sentencepiece":
        assert rows(result, "round_trip") == [(True,)] * len(EDGE_CASE_ROWS)
    else:
        actual = rows(result)
        assert (
            result.dtypes == odd_docs.dtypes
            and set(actual) <= set(rows(odd_docs))
            and len(actual) < len(EDGE_CASE_ROWS)
        )


def test_pipeline_applies_every_stage_and_resumes_after_failure(
    spark, data, tmp_path, monkeypatch
):
    # Near-duplicates are rare in a sample this small, so add synthetic ones.
    sample = jobs.read_documents(spark, data)
    data = str(tmp_path / "raw")
    near_duplicate_cols = {
        "doc_id": col("doc_id") + 10**6,
        "text": concat("text", lit(" again")),
    }
    sample.union(
        sample.where("n_chars > 10000").withColumns(near_duplicate_cols)
    ).write.parquet(f"{data}/documents.parquet")
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(corpus_pipeline, "encode_pieces")
        corpus_pipeline.run(spark, data, str(tmp_path))
    monkeypatch.delattr(corpus_pipeline, "filter_quality")
    encoded_df = corpus_pipeline.run(spark, data, str(tmp_path))

    docs = jobs.read_documents(spark, data)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        input_rows = set(rows(docs))
        docs = spark.read.parquet(str(tmp_path / name))
        assert set(rows(docs)) < input_rows and docs.count() > len(input_rows) / 2
    assert rows(decode_pieces(encoded_df, load_piece_model()), *docs.columns) == rows(
        docs
    )
