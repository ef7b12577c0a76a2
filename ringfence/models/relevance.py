"""A classifier, trained on relevance votes, that predicts whether a chunk answers a question."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_intersect, col, expr, lit

from ringfence.functions.text import tokenize
from ringfence.models.folds import N_FOLDS, assign_fold
from ringfence.session import materialize
from ringfence.sources.warehouse import Table

# Longer tokens tend to be rarer, so overlap is more informative measured in characters than in tokens.
_FEATURES = (
    "size(shared) / greatest(size(asked), 1)",
    "length(array_join(shared, '')) / greatest(length(array_join(asked, '')), 1)",
    "log1p(size(shared))",
    "log1p(size(asked))",
    "log1p(size(offered))",
)


def train(table: Table, pairs: DataFrame) -> DataFrame:
    """Train and save a model on all ``pairs``, and return them with a ``fold`` and an out-of-fold ``score``.

    ``pairs`` has ``question``, ``chunked_text`` and ``relevant``. Each fold is scored by a logistic
    regression trained only on the other folds. Identical questions share a fold.
    """
    examples = materialize(
        _with_features(pairs.withColumn("fold", assign_fold("question")))
    )
    non_empty_folds = {row.fold for row in examples.select("fold").distinct().collect()}

    def fit_excluding_fold(fold: int) -> LogisticRegressionModel | None:
        train_df = examples.filter(col("fold") != fold).withColumn(
            "label", col("relevant").cast("double")
        )
        estimator = LogisticRegression(family="binomial", maxIter=10, regParam=0.01)
        return estimator.fit(train_df) if non_empty_folds - {fold} else None

    with ThreadPoolExecutor(N_FOLDS + 1) as pool:
        *fold_models, final_model = pool.map(
            inheritable_thread_target(table.spark)(fit_excluding_fold),
            range(N_FOLDS + 1),
        )
    if final_model is not None:
        model_path = f"models/{uuid.uuid4().hex}"
        final_model.save(table.folder.child(model_path))
        table.set_properties(model=model_path)
    scored_folds = (
        _score_examples(examples.filter(col("fold") == fold), model)
        for fold, model in enumerate(fold_models)
    )
    return reduce(DataFrame.unionByName, scored_folds)


def score(table: Table, pairs: DataFrame) -> DataFrame:
    """Replace ``question`` and ``chunked_text`` with the saved model's ``score``."""
    if "model" not in table.properties:
        raise LookupError(f"Table {table.name!r} holds no relevance model")
    return _score_examples(
        _with_features(pairs),
        LogisticRegressionModel.load(table.folder.child(table.properties["model"])),
    )


def _with_features(pairs: DataFrame) -> DataFrame:
    return (
        pairs.withColumns(
            {
                "asked": array_distinct(tokenize("question")),
                "offered": tokenize("chunked_text"),
            }
        )
        .withColumn("shared", array_intersect("offered", "asked"))
        .withColumn("features", array_to_vector(expr(f"array({', '.join(_FEATURES)})")))
        .drop("question", "chunked_text", "asked", "offered", "shared")
    )


def _score_examples(
    examples: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Replace ``features`` with the model's ``score``, or 0.5 if there was no training data to fit a model."""
    columns = [name for name in examples.columns if name != "features"]
    if model is None:
        return examples.select(*columns, lit(0.5).alias("score"))
    return model.transform(examples).select(
        *columns, vector_to_array("probability")[1].alias("score")
    )
