"""Jobs do each costly step once, and hold no more than a part of a table at a time.

Orders, audits and texts are made up for the tests.
"""

from __future__ import annotations

import glob
import json
import tempfile
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from silverline.jobs import gold, reports, silver, streams
from silverline.llm import kneserney, packing, textarrays, tokens
from silverline.operators.profile import key_profile
from silverline.schemas import BRONZE_ORDER
from silverline.streaming import validation
from tests.test_run_reports import NOW, order, tables


def test_a_large_model_has_few_ranges_and_the_same_scores(spark, monkeypatch):
    texts = spark.createDataFrame([(i, f"one two {i % 7} three {i % 3}") for i in range(60)], "doc_id long, text string")

    def scores():
        model = kneserney.train(texts)
        return model.ranges, sorted(map(tuple, kneserney.score_texts(texts, model).collect()))

    _, small = scores()
    monkeypatch.setattr(kneserney, "chunk_count", lambda docs, text: 750)
    ranges, large = scores()
    assert ranges < 200 and large == small


def test_a_model_is_all_that_training_stores(spark, monkeypatch):
    texts = spark.createDataFrame([("a b a b",), ("B c",), (None,)], "text string")
    stored, place = [], kneserney.work_dir
    monkeypatch.setattr(kneserney, "work_dir", lambda spark, purpose: (stored.append(purpose), place(spark, purpose))[1])
    numbers = kneserney.train(texts).numbers
    assert stored == ["language-model"]
    # Pairs, with | for an end: |a ab ba b| |b bc c| ||, of which ab occurs twice.
    assert (numbers["tokens"], numbers["distinct"], numbers["pairs"]) == (9, 4, 8)


def test_single_versions_are_written_once(spark, monkeypatch):
    folder, written = tempfile.mkdtemp(prefix="tables-"), []
    docs = [(f"k{i}", f"v{i}", NOW, json.dumps({"pipeline_run_id": run, "raw_orders_count": i}))
            for i, run in enumerate(["a", "b", "b", "c"])]
    spark.createDataFrame(docs, "doc_key string, version_id string, written_at timestamp, body string").write.parquet(
        f"{folder}/audit_docs.parquet")
    store = reports.write_documents
    monkeypatch.setattr(reports, "write_documents", lambda rows, path: (
        written.append(sorted(r["pipeline_run_id"] for r in rows.collect())), store(rows, path)))
    got = {r["pipeline_run_id"]: r["raw_orders_count"] for r in reports.write_run_documents(spark, folder).collect()}
    assert got == {"a": 0, "b": 2, "c": 3} and written == [["a", "b", "c"], ["b"]]


def test_gold_reads_orders_that_were_curated_once(spark):
    folder = tables(spark, [order(1, "r"), order(2, "r"), order(1, "r")])
    spark.createDataFrame([], "product_id string, product_name string, category string, brand string, "
                              "effective_date date, end_date date, is_current boolean").write.parquet(
        f"{folder}/product_dim_state.parquet")
    mart = gold.silver_to_gold(spark, folder)
    assert [(r["total_orders"], r["total_sales"]) for r in mart.collect()] == [(2, 5.0)]
    assert not [path for path in mart.inputFiles() if folder in path]


def test_silver_returns_the_stored_orders(spark):
    root = tempfile.mkdtemp(prefix="silver-")
    rows = silver.bronze_to_silver(spark, tables(spark, [order(1, "r"), order(2, "r"), order(1, "r")]), output_dir=root)
    assert sorted(r["order_id"] for r in rows.collect()) == ["o1", "o2"]
    assert all(f"{root}/orders_curated/" in path for path in rows.inputFiles())


def test_streamed_orders_are_not_held_as_state(spark):
    root = tempfile.mkdtemp(prefix="orders-stream-")
    valid = streams.stream_validate_orders(spark, tables(spark, [order(1, "r"), order(2, "r"), order(1, "r")]), root)
    assert sorted(r["order_id"] for r in valid.collect()) == ["o1", "o2"]
    assert glob.glob(f"{root}/checkpoint*/offsets") and not glob.glob(f"{root}/checkpoint*/state")


def test_a_profile_counts_each_column_on_its_own(spark):
    rows = spark.createDataFrame([("a", 0.0), ("a", -0.0), (None, 1.0)], "k string, v double")
    profile = key_profile(rows)
    assert sorted(map(tuple, profile.collect())) == [("k", 3, 1, 2), ("v", 3, 0, 2)]
    assert "Generate" not in profile._jdf.queryExecution().optimizedPlan().toString()


def test_copies_are_dealt_by_id_before_they_are_sorted(spark):
    orders = spark.createDataFrame([order(1, "r", 2), order(1, "r", 1), order(2, "r")], BRONZE_ORDER)
    firsts = validation.first_copies(validation.copies(orders))
    plan = firsts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
    assert sorted((r["key"], r["first"]["quantity"]) for r in firsts.collect()) == [("o1", 1), ("o2", 1)]


def test_more_copies_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(validation, "COPIES_PER_TASK", 20)
    found = spark.range(1000).select(F.col("id").alias("key"), F.struct("id").alias("first"))
    held = validation.first_copies(found).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in held) == 1000 and max(r["count"] for r in held) < 60


def test_pieces_that_keep_coming_are_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_PIECES", 8)
    seen = []

    def lengths(texts):
        seen.extend(texts)
        return np.array([*map(len, texts)]), np.ones(len(texts), np.int64)

    encoder = tokens.PieceEncoder(lengths)
    for i in range(20):
        ids, offsets = encoder.rows(pa.chunked_array([["often", f"rare{i:04}", None, "often"]]))
        assert ids.tolist() == [5, 8, 5] and offsets.tolist() == [0, 1, 2, 2, 3]
    assert len(seen) == len(set(seen)) == 21


def test_a_word_before_different_symbols_is_encoded_once():
    seen = []

    def lengths(texts):
        seen.extend(texts)
        return np.array([*map(len, texts)]), np.ones(len(texts), np.int64)

    ids, offsets = tokens.PieceEncoder(lengths).rows(pa.chunked_array([["word", "word$", "word%%", "word#"]]))
    assert sorted(seen) == ["#", "$", "%%", "word"] and offsets.tolist() == [0, 1, 3, 5, 7]


def test_a_column_of_texts_is_not_copied():
    texts = pa.chunked_array([["some", None, "texts"]]).fill_null("")
    data, offsets = textarrays.utf8(texts)
    assert data.tobytes() == b"sometexts" and offsets.tolist() == [0, 4, 4, 9]
    assert data.ctypes.data == texts.chunk(0).buffers()[2].address


def test_encoding_holds_little_beside_the_texts():
    encoder = tokens.PieceEncoder(lambda texts: (np.array([*map(len, texts)]), np.ones(len(texts), np.int64)))
    table = pa.table({"text": ["some words " * 200] * 2000})
    tracemalloc.start()
    for rows in textarrays.slices(table, "text", tokens.BATCH_BYTES):
        encoder.rows(rows.column("text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * table.nbytes


def test_tokenising_gives_memory_back_after_each_batch(spark, monkeypatch):
    released = []
    docs = spark.createDataFrame([], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, function, schema: function)
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    monkeypatch.setattr(packing, "encoder", lambda path: tokens.PieceEncoder(
        lambda texts: (np.array([*map(len, texts)]), np.ones(len(texts), np.int64))))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(1)))
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": ["some words"]}) for i in range(3)]
    done = pa.Table.from_batches(packing.tokenize(docs, "", "doc_id", "text", 1)(iter(batches)))
    assert done.column("_at").to_pylist() == [0, 3, 6] and len(released) == 3
