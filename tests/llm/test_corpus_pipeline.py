"""Stages of the corpus pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, kept string, row int, base int, other int, learned string, "
          "text_key int, aside int, doc string")


def words(seed, n):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("aeioustnrdl", k=chance.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    passage = words(99, 15)
    texts = [words(1, 60), f"{words(2, 60)} {passage}", f"{words(3, 60)} {passage}", words(1, 60), f"{words(4, 50)} write to me@mail.example", None, ""]
    rows = [(i, t, None if i % 2 else "xx", "s", len(t or ""), "k", 1, 2, 3, "l", 4, 5, "d") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], rows[2], (None, "no id", *rows[0][2:])], SCHEMA)


def test_each_stage_keeps_columns_and_repeated_rows(spark, docs, tmp_path):
    spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        found[name] = sorted((tuple(r) for r in out.collect()), key=lambda r: r[0])
        assert [r[0] for r in found[name]].count(2) == 3 and all(r[5:] == ("k", 1, 2, 3, "l", 4, 5, "d") for r in found[name])
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    ids = {name: sorted({r[0] for r in rows}) for name, rows in found.items()}
    assert ids == {"quality classifier": [0, 1, 2, 3, 4], "n-gram Jaccard join": [0, 1, 2, 4, 5, 6], "suffix-array dedup": [0, 1, 2, 4],
                   "personal data": list(range(7))}
    cut = [r for r in found["suffix-array dedup"] if r[0] == 2]
    assert len({r[1] for r in cut}) == 1 and words(99, 15) not in cut[0][1] and cut[0][4] == len(cut[0][1])
    assert found["personal data"][6][1].endswith("write to <email>") and found["personal data"][7][1] is None


def test_whole_pipeline_packs_what_is_left(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 1, 2, 4}
