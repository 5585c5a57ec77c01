"""The stages of the corpus pipeline on rows that landed twice or lack an id. All texts and credentials are made up."""

from __future__ import annotations

import random

from corpus_pipeline import cut_benchmark_passages, keep_good_quality, keep_one_of_near_duplicates, pack, redact_secrets, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_repeated_rows_and_null_ids(spark, scratch_dir):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    passage = " ".join(rng.choices(words, k=15))
    texts[3] += f" {passage} password=abcdefgh1234"
    ids = [0, 1, 2, 3, 4, 5, 6, 7, None, None, 7, 11]
    rows = [(i, t, "en", "web", len(t)) for i, t in zip(ids, texts)]
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame(rows + rows[:6] * 2 + rows[8:9], SCHEMA)

    # The verdict depends on the text alone, so all copies of a text stay or none.
    good = keep_good_quality(spark, docs, scratch_dir).collect()
    texts_kept = {r.text for r in good}
    assert sorted(good, key=str) == sorted((r for r in docs.collect() if r.text in texts_kept), key=str)
    assert any(r.doc_id is None for r in good)
    # Cut and redact with the copies still there: no row may be multiplied or lost.
    changed = redact_secrets(spark, cut_benchmark_passages(spark, docs, scratch_dir), scratch_dir).collect()
    assert len(changed) == docs.count()
    assert [(r.doc_id, passage in r.text) for r in changed if "[SECRET]" in r.text] == [(3, False)] * 3
    once = keep_one_of_near_duplicates(spark, docs, scratch_dir).collect()
    assert sorted(map(tuple, once), key=str) == sorted(rows, key=str)


def test_clashing_columns_long_texts_and_empty_tables(spark, scratch_dir):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(3000)]
    passage = " ".join(rng.choices(words, k=12))
    long = " ".join(rng.choices(words, k=200_000))
    rows = [(i, " ".join(rng.choices(words, k=150)), "en", "web", 0, i, "b", "c", None) for i in range(8)]
    rows += [(8, f"{long} {passage} password=abcdefgh1234", "en", "web", 0, 8, "b", "c", None), (9, None, None, None, None, 9, "b", "c", "d")]
    schema = "doc_id long, text string, lang string, source string, n_chars int, row int, new string, doc string, id string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for stage in (keep_good_quality, keep_one_of_near_duplicates, cut_benchmark_passages, redact_secrets):
        kept = stage(spark, docs, scratch_dir)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        found = {r.doc_id: r for r in kept.collect()}
        assert all(found[i].row == i and found[i].new == "b" and found[i].doc == "c" for i in found) and 8 in found
    assert found[8].text == f"{long} {passage} [SECRET]" and found[8].n_chars == len(found[8].text)
    packed = run(spark, scratch_dir)
    assert packed.columns == pack(spark, docs, scratch_dir).columns and packed.where("doc_id = 8").count() > 1
    docs.limit(0).write.parquet(f"{scratch_dir}/none/documents.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/none/benchmark.parquet")
    assert run(spark, f"{scratch_dir}/none").isEmpty()
