"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output and the data directory. Nulls, empty or very long
texts and duplicate rows are handled as documented by the underlying operator. Extra columns pass through
regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.llm.decontamination import find_contamination
from skillpulse.llm.jobs import mix_by_source, read_table
from skillpulse.llm.language_id import UNDETERMINED, LanguageModel, has_letter
from skillpulse.llm.line_dedup import remove_boilerplate
from skillpulse.llm.near_dedup import drop_near_duplicates
from skillpulse.llm.rows import IsolatedFrame
from skillpulse.runtime.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def _isolate_inputs(docs: DataFrame, *input_cols: str) -> IsolatedFrame:
    """Expose only `input_cols` to an operator, so its output columns cannot overwrite document columns."""
    return IsolatedFrame(docs, **{name: F.col(name) for name in input_cols})


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not confidently match a labelled language.

    Missing labels are filled with the prediction. If no document is labelled, all texts containing a letter are kept.
    """
    isolated = _isolate_inputs(docs, "text", "lang")
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(has_letter(F.col("text")))
    predictions = model.identify(isolated.rows)
    accepted = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return isolated.restore(accepted, {"lang": F.coalesce("lang", "lang_pred")})


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, recompute `n_chars` and drop documents that end up blank."""
    isolated = _isolate_inputs(docs, "doc_id", "text", "source")
    cleaned = remove_boilerplate(isolated.rows).filter(F.col("text").rlike(r"\S"))
    return isolated.restore(
        cleaned, {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    isolated = _isolate_inputs(docs, "doc_id", "text")
    annotated = find_contamination(
        isolated.rows, read_table(spark, sf_dir, "benchmark")
    )
    return isolated.restore(annotated.filter(F.size("leaks") == 0), {})


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row each time a document is sampled, numbered from 0 in `epoch` (added or overwritten)."""
    isolated = _isolate_inputs(docs, "doc_id", "text", "source")
    sampled = mix_by_source(isolated.rows).docs.select(
        "*", F.posexplode("draws").alias("epoch", "drawn_for")
    )
    return isolated.restore(sampled, {"epoch": F.col("epoch")})


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
