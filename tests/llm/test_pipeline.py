"""The corpus pipeline on made-up texts with known faults."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_out_its_faults(spark, documents, tmp_path):
    rng = random.Random(3)
    text = lambda n=120: " ".join(rng.choice(["mila", "toren", "vasu", "kelp", "ordin"]) + str(rng.randrange(900)) for _ in range(n))
    notice = "all rights are reserved by the owner"
    clean = [text() for _ in range(30)]
    passage = text(14)
    rows = [(i, t if i % 5 else f"{t}\n{notice}", "en", f"s{i % 7}") for i, t in enumerate(clean)]
    rows += [(100, clean[1], "en", "s1"), (101, clean[1] + " end", "en", "s1"), (102, "too short", "en", "s2"),
             (103, f"{text()} {passage} {text()}", "en", "s3")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(5, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id: r.text for r in docs.collect()})
    everything = {r[0] for r in rows}
    assert set(left[0]) == everything - {102}
    assert set(left[1]) == set(left[0]) and sum(notice in t for t in left[1].values()) == 1
    assert set(left[2]) == everything - {102, 100, 101}
    assert set(left[3]) == set(range(30))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in result.where("restored").collect()} == set(range(30))


def numbered_words(start):
    return " ".join(f"word{i}" for i in range(start, start + 40))


def test_copies_go_even_if_they_share_a_doc_id_or_have_none(spark, documents, tmp_path):
    loaded_twice, unnamed, mixed, other = (numbered_words(1000 * i) for i in range(4))
    rows = [(1, loaded_twice), (1, loaded_twice), (None, unnamed), (None, unnamed), (None, mixed), (7, mixed), (4, mixed),
            (1, other)]
    docs = documents([(i, text, "en", "s1") for i, text in rows])
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert sorted((r.text, r.doc_id) for r in left) == sorted(
        [(loaded_twice, 1), (unnamed, None), (mixed, 4), (other, 1)])


def test_only_rows_with_a_passage_go_where_ids_repeat_or_are_missing(spark, documents, tmp_path):
    passage = numbered_words(0)
    clean = [numbered_words(1000 * i) for i in range(1, 4)]
    docs = documents([(i, text, "en", "s1") for i, text in [
        (None, passage), (None, clean[0]), (5, f"so {passage}"), (5, clean[1]), (6, clean[2])]])
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in left) == sorted(clean)
