"""Fraud classifiers that save and load whole.

Both take the feature rows (an array of seven doubles).  The logistic model is a Spark ML
pipeline.  It starts with a ``SQLTransformer`` that z-scores each
position with the training statistics written into its statement, so the
scaler is saved and loaded with the model; the forest reads the raw values.

* Logistic regression minimises the summed log-loss plus half the squared
  weight norm, with an unpenalised intercept: Spark's objective is the mean
  log-loss plus ``regParam / 2 * |w|^2``, so ``regParam = 1 / n_train``.
* The forest grows 100 Gini trees on bootstrap samples, trying 2 features per
  split, to depth 20.  Its probability is the mean over trees of the leaf's
  class shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators import forest
from forecourt.operators.features import FEATURES, LABEL
from forecourt.operators.forest import ForestModel
from forecourt.sources.files import exists

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
_VEC = "_feature_vector"
Model = PipelineModel | ForestModel


def _double(x: float) -> str:
    return f"CAST('{x!r}' AS DOUBLE)"


def _unpack(stats: Sequence[tuple[float, float]]) -> SQLTransformer:
    parts = [f"(features[{i}] - {_double(m)}) / {_double(s)} AS _f{i}" for i, (m, s) in enumerate(stats)]
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def _assembler(size: int) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"_f{i}" for i in range(size)], outputCol=_VEC)


def fit_logistic(train: DataFrame, stats: Sequence[tuple[float, float]],
                 label: str = LABEL, max_iter: int = 500, tol: float = 1e-10,
                 weight_col: str | None = None) -> PipelineModel:
    """Fit the scaled L2 logistic model on ``train``; ``weight_col`` holds weights that add up to its row count."""
    n_train = train.count()
    lr = LogisticRegression(featuresCol=_VEC, labelCol=label, family="binomial",
                            regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
                            probabilityCol="_probability", rawPredictionCol="_raw",
                            predictionCol="_prediction")
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    size = len(stats)
    return Pipeline(stages=[_unpack(stats), _assembler(size), lr]).fit(train)


def fit_forest(train: DataFrame, label: str = LABEL, trees: int = 100, seed: int = 42,
               max_depth: int = 20, features_per_split: int = 2, size: int = len(FEATURES),
               weight_col: str | None = None) -> ForestModel:
    """Fit the random forest on the unscaled features of ``train``, with row weights if ``weight_col`` is given."""
    return forest.fit(train, label, trees, seed, max_depth, features_per_split, size, weight_col)


def training_layout(rows: DataFrame, id_col: str = "txn_id", rows_per_partition: int = 100_000,
                    least: int = 8) -> DataFrame:
    """Rows spread by id over partitions of about ``rows_per_partition``, sorted by id.

    Model fits run one task per partition, so a small or single-file input
    is spread out first.  Hash placement and sorting by id make each
    partition's rows, and so the forest's bootstrap draws, depend only on
    the data; the cluster's size plays no part.
    """
    n = max(least, -(-rows.count() // rows_per_partition))
    return rows.repartition(n, id_col).sortWithinPartitions(id_col)


def model_kind(model: Model) -> str:
    """``Random Forest`` or ``Logistic Regression``."""
    return FOREST if isinstance(model, ForestModel) else LOGISTIC


def with_fraud_probability(model: Model, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``_fraud``; 0 from a model trained on legitimate rows only, which knows one class."""
    if isinstance(model, ForestModel):
        return model.transform(rows)
    p = F.get(vector_to_array(F.col("_probability")), F.lit(1))
    return model.transform(rows).withColumn("_fraud", F.coalesce(p, F.lit(0.0)))


def predict(model: Model, rows: DataFrame, id_col: str = "txn_id",
            label: str = LABEL) -> DataFrame:
    """Fraud probability and 0/1 prediction (probability above 0.5) per row."""
    p = F.col("_fraud")
    return (with_fraud_probability(model, rows)
            .select(id_col, label, p.alias("probability"),
                    (p > 0.5).cast(T.IntegerType()).alias("prediction")))


def score(model: Model, rows: DataFrame, id_col: str = "txn_id") -> DataFrame:
    """Prediction, class probabilities, status and confidence per row."""
    scored = with_fraud_probability(model, rows).select(
        id_col, (1 - F.col("_fraud")).alias("prob_legit"), F.col("_fraud").alias("prob_fraud"))
    prediction = (F.col("prob_fraud") > 0.5).cast(T.IntegerType())
    return scored.select(
        id_col,
        prediction.alias("prediction"),
        "prob_legit",
        "prob_fraud",
        F.when(prediction == 1, "FRAUD").otherwise("LEGITIMATE").alias("status"),
        (F.lit(100.0) * F.greatest("prob_legit", "prob_fraud")).alias("confidence"),
    )


def logistic_regression(train: DataFrame, test: DataFrame,
                        stats: Sequence[tuple[float, float]] | None = None,
                        label: str = LABEL) -> tuple[PipelineModel, DataFrame]:
    """Fit the scaled logistic model on ``train`` and predict ``test``.

    Without ``stats`` the scaling statistics are taken from ``train``.
    """
    from forecourt.operators.features import scale_stats

    stats = stats or scale_stats(train, len(FEATURES))
    model = fit_logistic(train, stats, label=label)
    return model, predict(model, test, label=label)


def random_forest(train: DataFrame, test: DataFrame, trees: int = 100, seed: int = 42,
                  max_depth: int = 20, label: str = LABEL) -> tuple[ForestModel, DataFrame]:
    """Fit the forest on ``train`` and predict ``test``."""
    model = fit_forest(train, label=label, trees=trees, seed=seed, max_depth=max_depth)
    return model, predict(model, test, label=label)


def select_best_model(candidates: dict[str, Model], test: DataFrame,
                      label: str = LABEL) -> tuple[str, DataFrame]:
    """Test accuracy of each candidate, best first; the forest wins a tie.

    Returns the winner's name and a table ``(model_name, accuracy)``.
    """
    from forecourt.operators.evaluation import accuracy

    spark = test.sparkSession
    rows = []
    for name, model in candidates.items():
        acc = accuracy(predict(model, test, label=label)).collect()[0]["accuracy"]
        rows.append((name, float(acc) if acc is not None else 0.0,
                     0 if model_kind(model) == FOREST else 1))
    rows.sort(key=lambda r: (-r[1], r[2]))
    table = spark.createDataFrame([(n, a) for n, a, _ in rows], "model_name string, accuracy double")
    return rows[0][0], table


def score_transactions(model: Model, rows: DataFrame, id_col: str = "txn_id") -> DataFrame:
    """Score feature rows with ``model``: prediction, probabilities, status, confidence."""
    return score(model, rows, id_col)


def feature_importance(model: Model, names: Sequence[str] = FEATURES,
                       spark: SparkSession | None = None) -> DataFrame:
    """Impurity importance of each feature in the forest, largest first."""
    if not isinstance(model, ForestModel):
        raise TypeError("feature importance needs the forest model")
    spark = spark or SparkSession.getActiveSession()
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    rows = [(n, float(v)) for n, v in zip(names, model.importance())]
    return spark.createDataFrame(rows, schema).orderBy(F.desc("importance"), "feature")


def save_model(model: Model, path: str) -> None:
    """Save the whole model (scaler included).  A forest needs a new folder; a pipeline replaces what is at ``path``."""
    if isinstance(model, ForestModel):
        model.save(path)
    else:
        model.write().overwrite().save(path)


def load_model(path: str) -> Model:
    spark = SparkSession.getActiveSession()
    return ForestModel.load(spark, path) if exists(spark, f"{path}/trees") else PipelineModel.load(path)
