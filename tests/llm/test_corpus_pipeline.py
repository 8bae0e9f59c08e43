"""The stages of the corpus pipeline on made-up documents with nulls, repeated rows and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars int, n_tokens int"
CLASHES = ("node", "spans", "own", "cut_key", "mix_key", "key", "kept_id", "text_hash", "size", "score")


def sentence(seed, words=40):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i * seed) % 3001}" for i in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents and labels: good prose, made-up junk, copies, a shared passage, nulls and a repeated row."""
    passage = sentence(9999, 60)
    rows = [(i, sentence(i), "ab"[i % 2]) for i in range(60)] + [(100 + i, " ".join(f"{w}$$$" for w in sentence(i + 200).split()), "a") for i in range(60)]
    rows += [(300, sentence(300), "c"), (301, sentence(300), "c"), (302, f"{sentence(302)}\n{passage}", "a"), (303, f"{passage}\n{sentence(303)}", "b")]
    rows += [(400, None, None), (401, "", "a"), (300, sentence(300), "c"), (None, sentence(500), "a"), (None, sentence(500), "b")]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, s, "en", len(t or ""), 0) for i, t, s in rows], SCHEMA)
    docs.withColumns({c: F.lit(f"own {c}") for c in CLASHES}).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i, *_ in rows[:120]], "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def unchanged(found, docs):
    """Whether all columns are there and the clashing ones hold what they held."""
    return found.columns == docs.columns and found.where(" OR ".join(f"{c} <> 'own {c}'" for c in CLASHES)).isEmpty()


def test_quality_stage_drops_junk(spark, docs, folder):
    found = corpus_pipeline.keep_good_quality(spark, docs, folder)
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    assert set(range(60)) <= ids and not ids & set(range(100, 160)) and unchanged(found, docs)


def test_passage_stage_cuts_the_second_copy(spark, docs, folder):
    found = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    texts = {r.doc_id: r.text for r in found.where("doc_id IN (302, 303, 400, 401)").collect()}
    assert texts == {302: f"{sentence(302)}\n{sentence(9999, 60)}", 303: sentence(303), 400: None, 401: ""} and unchanged(found, docs)


def test_duplicate_stage_keeps_one_of_each_group_and_rows_without_id(spark, docs, folder):
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    ids = [r.doc_id for r in found.select("doc_id").collect()]
    assert ids.count(300) == 1 and 301 not in ids and ids.count(None) == 2 and {400, 401, 302, 303} <= {*ids} and unchanged(found, docs)


def test_mix_stage_keeps_columns_and_grows_the_corpus(spark, docs, folder):
    found = corpus_pipeline.mix_by_source(spark, docs, folder)
    assert found.count() > docs.count() and unchanged(found, docs)


def test_whole_run_ends_in_token_ids(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and all(r.n_tokens == len(r.ids) for r in found) and not {r.doc_id for r in found} & {301, *range(100, 160)}
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "repeated passages", "near duplicates", "source mix", "token ids"]
