import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skillpulse.runtime.scratch import materialize
from tests.llm.corpus import (
    documents,
    kept_clashing_columns,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_TEXT = generate_text(25, "item")
# The operators' output columns. Input columns with the same names must be preserved.
RESULT_COLUMNS = (
    "lang_pred",
    "score",
    "n_lines",
    "n_removed",
    "class_id",
    "keep",
    "leaks",
    "draws",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    documents(spark, []).withColumn("n_chars", F.lit(0).cast("long")).write.parquet(
        f"{path}/documents.parquet"
    )
    return str(path)


def test_stages_drop_expected_rows_and_preserve_columns(spark, folder):
    clean_texts = {doc_id: generate_text(60, doc_id) for doc_id in range(1, 13)}
    rows = [
        *(
            (doc_id, f"{text}\nshared footer", "xx", f"site{doc_id}")
            for doc_id, text in clean_texts.items()
        ),
        (1, f"{clean_texts[1]}\nshared footer", "xx", "site1"),
        (None, generate_text(60, "no id"), None, None),
        (20, generate_text(60_000, "long"), None, None),
        (30, None, "xx", "site1"),
        (31, "", "xx", "site1"),
        (32, "12 345", None, "site1"),
        (40, "shared footer", "xx", "site1"),
        (50, clean_texts[2], "xx", "site9"),
        (51, clean_texts[3] + " and more", "xx", "site9"),
        (60, f"{generate_text(30, 60)} {BENCHMARK_TEXT}", "xx", "site1"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    )
    docs = docs.withColumns(
        dict.fromkeys(RESULT_COLUMNS, F.create_map(F.lit("is"), F.lit("mine")))
    )
    expected_dtypes = docs.dtypes
    expected_ids = sorted(row[0] or 0 for row in rows)

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[30, 31, 32], [40], [1, 50, 51], [60]]
    ):
        docs = materialize(stage(spark, docs, folder))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert (docs.dtypes, sorted(row.doc_id or 0 for row in docs.collect())) == (
            expected_dtypes,
            expected_ids,
        )

    mixed = corpus_pipeline.mix(spark, docs, folder).collect()
    sampled = sorted(
        (row.doc_id, row.epoch, row.text) for row in mixed if row.doc_id in clean_texts
    )
    assert sampled == [
        (doc_id, epoch, text)
        for doc_id, text in clean_texts.items()
        for epoch in (0, 1)
    ]
    assert all(
        row.n_chars == len(row.text) and row.lang == "xx" and kept_clashing_columns(row)
        for row in mixed
    )
    assert all(row[name] == {"is": "mine"} for row in mixed for name in RESULT_COLUMNS)


@pytest.mark.parametrize(
    "place, kept", list(enumerate([[3], [3], [1, 3], [1, 2, 3], [3]]))
)
def test_stages_handle_unlabeled_null_and_empty_texts(spark, folder, place, kept):
    _, stage = corpus_pipeline.STAGES[place]
    result = stage(
        spark, documents(spark, [(1, None), (2, ""), (3, "two words")]), folder
    )
    assert sorted(row.doc_id for row in result.collect()) == kept


def test_empty_corpus_returns_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
