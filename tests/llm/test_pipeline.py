"""Each stage of the corpus pipeline on small odd rows. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

DRAW = random.Random(11)
WORDS = [a + b + c for a in "ktmlrp" for b in "aeiou" for c in ("n", "s", "rd", "lm", "pt", "x", "sh")]
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "lines string, score double, size string, weight int")
OWN = ("l", 0.9, "s", 7)


def prose(n):
    return " ".join(DRAW.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels, where the made-up word "blorgan" stands for an insult, and one benchmark item."""
    at = tmp_path_factory.mktemp("corpus")
    item = prose(30)
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(100, 400)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{at}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{at}/benchmark.parquet")
    return str(at), item


@pytest.fixture(scope="module")
def docs(spark, folder):
    repeated = prose(15)
    texts = [(i, prose(30) + (" blorgan" if i % 4 == 0 else "")) for i in range(100, 400)]
    texts += [(1, "first\n" + repeated), (2, repeated + "\n" + prose(40)), (3, folder[1]), (4, None), (5, ""), (6, prose(40_000)),
              (7, "x" * 100_000), (8, prose(30)), (None, prose(30))]
    texts += [texts[-2]] * 2
    rows = [(i, t, None, "a" if i and i % 3 else None, None if t is None else len(t), *OWN) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def test_stages_decide_and_keep_all_columns(spark, folder, docs):
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder[0])
        assert out.columns[:9] == docs.columns and (name == "mixing" or out.columns == docs.columns)
        rows = out.collect()
        assert {(r["lines"], r["score"], r["size"], r["weight"]) for r in rows} == {OWN}
        kept[name] = rows
    ids = {name: [r["doc_id"] for r in rows] for name, rows in kept.items()}
    toxic = {i for i in range(100, 400) if i % 4 == 0}
    assert len(toxic & set(ids["toxicity"])) < 5 and {1, 2, 3, 4, 5, 6, 7, 8, None} <= set(ids["toxicity"])
    assert len(ids["line dedup"]) == docs.count()
    text = {r["doc_id"]: r["text"] for r in kept["line dedup"]}
    assert text[1].startswith("first\n") and "\n" not in text[2] and text[4] is None
    assert ids["near duplicates"].count(8) == 1 and len({4, 5} & set(ids["near duplicates"])) == 1
    assert 3 not in ids["decontamination"] and ids["decontamination"].count(8) == 3
    assert not {4, 5} & set(ids["mixing"]) and all(r["taken"] > 0 for r in kept["mixing"])


def test_stages_take_empty_tables(spark, folder):
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder[0]).count() == 0
