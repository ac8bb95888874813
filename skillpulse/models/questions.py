"""Predict a question's technology from its title, and its probability of being answered within a day."""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.defaults import HOLDOUT_DAY, RUN_DAY, START_DAY
from skillpulse.functions.dates import (
    SECONDS_PER_DAY,
    Period,
    epoch_seconds_to_date,
    epoch_seconds,
)
from skillpulse.functions.text import distinct_tags, tag_mentions
from skillpulse.models.features import build_term_hasher, tokenize_title
from skillpulse.models.store import load_model, model_facts, report_quality, save_model
from skillpulse.operators.posts import get_latest_questions, with_first_answer_wait
from skillpulse.operators.registry import UNTRACKED_LABEL, Registry
from skillpulse.sources.inputs import InputDirs, Inputs
from skillpulse.sources.warehouse import Snapshot, Transaction, Warehouse

TITLE_MODEL = "title_keyword"
TITLE_PREDICTIONS = "title_keyword_predictions"
ANSWER_MODEL = "answer_chance"
ANSWER_PREDICTIONS = "answer_chance_predictions"

# Precision of the Gaussian prior on each term's coefficient (its effect on the log odds of an answer).
_PRIOR_PRECISION = 25


def with_keyword_label(questions: DataFrame, registry: Registry) -> DataFrame:
    """Add a `label` column with the first tag that exactly matches a keyword. It is null only if `tags` is null."""
    exact_matches = F.array_intersect(tag_mentions("tags"), "keywords")
    label = F.when(
        F.col("tags").isNotNull(),
        F.coalesce(F.get(exact_matches, 0), F.lit(UNTRACKED_LABEL)),
    )
    return (
        registry.with_keywords_in(questions, "tags")
        .withColumn("label", label)
        .drop("keywords")
    )


def fit_title_model(transaction: Transaction, questions: DataFrame) -> str | None:
    """Fit and save a model that predicts `label` from `title`. Return the most frequent label, or None if empty.

    Complement naive Bayes trains in a single pass and, unlike standard naive Bayes, does not favour large classes.
    """
    labels = [
        row.label
        for row in questions.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .collect()
    ]
    if not labels:
        return None
    label_index = F.array_position(F.lit(labels), F.col("label")) - 1
    training = questions.select(
        tokenize_title("title").alias("terms"), label_index.alias("label")
    )
    model = Pipeline(
        stages=[build_term_hasher(1 << 15), NaiveBayes(modelType="complement")]
    ).fit(training)
    save_model(transaction, TITLE_MODEL, model, labels=labels)
    return labels[0]


def predict_labels(tables: Snapshot, questions: DataFrame) -> DataFrame:
    """Add the saved model's `predicted_label` to rows with a `title`."""
    scored = load_model(tables, TITLE_MODEL).transform(
        questions.withColumn("terms", tokenize_title("title"))
    )
    predicted = F.get(
        F.lit(model_facts(tables, TITLE_MODEL)["labels"]),
        F.col("prediction").cast("int"),
    )
    return scored.select(*questions.columns, predicted.alias("predicted_label"))


def title_keyword_classifier(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    holdout_day: date = HOLDOUT_DAY,
) -> DataFrame:
    """Train on tagged questions created before `holdout_day`, and predict the technology of the rest by title."""
    inputs = Inputs(spark, data_dir)
    label = F.col("label")
    titled = get_latest_questions(
        inputs["questions"], "tags", "title", "creation_date"
    ).dropna(subset="title")
    is_training = label.isNotNull() & (
        F.col("creation_date") < epoch_seconds(holdout_day)
    )
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        labelled = with_keyword_label(titled, inputs.registry)
        questions = transaction.stage(
            labelled.select("question_id", "title", "creation_date", label)
        )
        majority_label = fit_title_model(transaction, questions.filter(is_training))
        if majority_label is None:
            scored = questions.withColumn("predicted_label", F.lit(None).cast("string"))
        else:
            scored = predict_labels(transaction, questions.filter(~is_training))
        predictions = transaction.replace(
            TITLE_PREDICTIONS, scored.drop("title", "creation_date")
        ).read()
        accuracies = [
            F.avg((label == pred).cast("int"))
            for pred in (F.col("predicted_label"), F.lit(majority_label))
        ]
        report_quality(
            transaction, TITLE_MODEL, "accuracy", *predictions.agg(*accuracies).first()
        )
    return predictions


def question_features(questions: DataFrame) -> DataFrame:
    """Build `terms` from the features available at posting time: tags, title, creation time and owner reputation."""

    def add_prefix(prefix: str, values: Column) -> Column:
        return F.coalesce(
            F.transform(values, lambda value: F.concat_ws(":", F.lit(prefix), value)),
            F.array(),
        )

    quarter_of_day = F.floor(
        F.pmod("creation_date", F.lit(SECONDS_PER_DAY)) * 4 / SECONDS_PER_DAY
    )
    # Encode reputation as cumulative log2 buckets, so that adjacent levels share most of their terms.
    reputation_buckets = F.sequence(
        F.lit(0), F.floor(F.log2("owner_reputation")).cast("int")
    )
    terms = F.concat(
        tokenize_title("title"),
        add_prefix("tag", distinct_tags("tags")),
        add_prefix("reputation", reputation_buckets),
        add_prefix(
            "weekday", F.array(F.weekday(epoch_seconds_to_date("creation_date")))
        ),
        add_prefix("time", F.array(quarter_of_day)),
    )
    return questions.withColumn("terms", terms).drop("tags", "title")


def fit_answer_model(transaction: Transaction, questions: DataFrame) -> None:
    """Fit and save a logistic regression that predicts `answered` from the output of `question_features`.

    One row with no terms is added per class, as in Laplace smoothing. This prevents probabilities of exactly
    0 or 1, even if the training data is empty or contains only one class.
    """
    training = questions.select("terms", F.col("answered").cast("long").alias("label"))
    prior = transaction.spark.range(0, 2, numPartitions=1).select(
        F.array().alias("terms"), F.col("id").alias("label")
    )
    penalty = _PRIOR_PRECISION / (questions.count() + 2)
    regression = LogisticRegression(regParam=penalty, standardization=False, tol=1e-3)
    save_model(
        transaction,
        ANSWER_MODEL,
        Pipeline(stages=[build_term_hasher(1 << 15), regression]).fit(
            training.union(prior)
        ),
    )


def predict_answer_chance(tables: Snapshot, questions: DataFrame) -> DataFrame:
    """Add the saved model's `probability` of an answer within a day to the output of `question_features`."""
    scored = load_model(tables, ANSWER_MODEL).transform(questions)
    return scored.select(
        *questions.columns,
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )


def answer_chance_model(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    start_day: date = START_DAY,
    holdout_day: date = HOLDOUT_DAY,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Train a model of whether a question is answered within a day, and score questions from `holdout_day` onwards.

    The day before the run is excluded because not all of its questions have a full 24-hour observation window.
    """
    inputs = Inputs(spark, data_dir)
    latest = get_latest_questions(
        inputs["questions"], "tags", "title", "creation_date", "owner_reputation"
    )
    eligible = latest.filter(
        Period.until(start_day, run_day - timedelta(days=1)).holds_epoch(
            "creation_date"
        )
    )
    is_answered = (F.col("wait") <= SECONDS_PER_DAY).eqNullSafe(True)
    is_holdout = F.col("creation_date") >= epoch_seconds(holdout_day)
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        labelled = with_first_answer_wait(eligible, inputs["answers"]).withColumn(
            "answered", is_answered
        )
        questions = transaction.stage(question_features(labelled))
        fit_answer_model(transaction, questions.filter(~is_holdout))
        scored = predict_answer_chance(transaction, questions.filter(is_holdout))
        written = transaction.replace(
            ANSWER_PREDICTIONS, scored.select("question_id", "answered", "probability")
        )
        auc = _area_under_roc(written.read()) if written.rows else None
        report_quality(transaction, ANSWER_MODEL, "area under the ROC curve", auc, 0.5)
    return written.read()


def _area_under_roc(predictions: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return evaluator.evaluate(
        predictions.withColumn("label", F.col("answered").cast("double"))
    )
