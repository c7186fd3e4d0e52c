"""Model operators on Spark ML.

Fitting runs on executors (distributed gradient or IRLS passes, distributed
tree building); only model parameters and small metric tables reach the Spark
driver. Training frames are checkpointed once before iterative fitting so
that every pass reads stored rows instead of recomputing the feature plan.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.forest import Forest

FEATURES = "features"


def assemble(features: list[str], out: str = FEATURES) -> VectorAssembler:
    """Columns to one vector column; NULLs must be filled first."""
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error")


def keyed_split(df: DataFrame, keys: list[str], seed: int, train_share: float = 0.8, name: str = "split") -> DataFrame:
    """Tag rows 'train' or 'test' from a hash of the seed and the row key.

    Unlike ``randomSplit``, the result does not depend on partitioning or row
    order, so reruns and recomputation after a lost executor agree.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1000003)) / F.lit(1000003.0)
    return df.withColumn(name, F.when(u < train_share, F.lit("train")).otherwise(F.lit("test")))


def keyed_folds(df: DataFrame, keys: list[str], seed: int, k: int = 5, name: str = "fold") -> DataFrame:
    """Random but reproducible fold numbers 0..k-1 from a hash of the seed and key."""
    return df.withColumn(name, F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in keys]), F.lit(k)).cast("int"))


def probability_of_one(df: DataFrame, prob_col: str = "probability", out: str = "prob_1") -> DataFrame:
    return df.withColumn(out, vector_to_array(F.col(prob_col))[1])


def score_binary(model, df: DataFrame, keep: list[str], threshold: float = 0.5) -> DataFrame:
    """Score rows: ``prob_1`` and ``prediction`` (1 exactly when prob_1 exceeds the threshold)."""
    scored = probability_of_one(model.transform(df))
    return scored.select(
        *keep, (F.col("prob_1") > threshold).cast("int").alias("prediction"), "prob_1"
    )


# Linear models -----------------------------------------------------------------

def logistic(
    features: list[str], label: str, reg: float = 0.0, elastic_net: float = 0.0,
    standardization: bool = False, max_iter: int = 100, tol: float = 1e-8, intercept: bool = True,
) -> Pipeline:
    """Assembler and logistic regression: mean log loss plus reg * penalty."""
    lr = LogisticRegression(
        featuresCol=FEATURES, labelCol=label, regParam=reg, elasticNetParam=elastic_net,
        standardization=standardization, maxIter=max_iter, tol=tol, fitIntercept=intercept,
        family="binomial",
    )
    return Pipeline(stages=[assemble(features), lr])


def linear_svc(features: list[str], label: str, reg: float, max_iter: int = 100, tol: float = 1e-8) -> Pipeline:
    """Assembler and linear SVM: mean hinge loss plus reg / 2 * ||w||^2 on unscaled features."""
    svc = LinearSVC(
        featuresCol=FEATURES, labelCol=label, regParam=reg, standardization=False,
        maxIter=max_iter, tol=tol,
    )
    return Pipeline(stages=[assemble(features), svc])


def reg_for_c(c: float, n: int) -> float:
    """Spark's regParam for the objective C * sum(loss) + ||w||^2 / 2 over n rows."""
    return 1.0 / (c * n)


def population_standardizer(train: DataFrame, features: list[str], suffix: str = "_z") -> SQLTransformer:
    """A transformer adding ``<feature><suffix>``: the feature centred on its training mean and
    divided by its training population standard deviation (1 when that is 0).

    The statistics are one aggregate over the training rows; the transformer
    keeps them as literals, so it can sit inside a saved pipeline.
    """
    stats = train.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)],
    ).first()
    exprs = []
    for i, c in enumerate(features):
        mean = float(stats[f"m{i}"] or 0.0)
        sd = float(stats[f"s{i}"] or 0.0)
        sd = sd if sd > 0 else 1.0
        exprs.append(f"(`{c}` - ({mean!r})) / ({sd!r}) AS `{c}{suffix}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def coefficient_table(model: PipelineModel, features: list[str]) -> DataFrame:
    """Features and intercept with their coefficients, largest signed coefficient first."""
    fitted = model.stages[-1]
    spark = _spark()
    rows = [(f, float(c)) for f, c in zip(features, fitted.coefficients.toArray())]
    rows.append(("intercept", float(fitted.intercept)))
    df = spark.createDataFrame(rows, "term string, coefficient double")
    return df.orderBy(F.desc("coefficient"), F.asc("term"))


def _spark():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def logit_inference(train: DataFrame, features: list[str], label: str, intercept: bool = True) -> DataFrame:
    """Maximum-likelihood logistic fit with Wald statistics per term.

    Fitted by iteratively reweighted least squares on executors. Standard
    errors come from the inverse information matrix; z = coefficient / error;
    the p-value is two-sided under the standard normal; the interval is
    coefficient -/+ 1.96 errors.
    """
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol=FEATURES, labelCol=label,
        fitIntercept=intercept, maxIter=50, tol=1e-10,
    )
    model = Pipeline(stages=[assemble(features), glm]).fit(train)
    fitted = model.stages[-1]
    summary = fitted.summary
    errors = list(summary.coefficientStandardErrors)
    coefs = [float(c) for c in fitted.coefficients.toArray()]
    terms = list(features)
    if intercept:
        coefs.append(float(fitted.intercept))
        terms.append("intercept")
    n_train = int(summary.numInstances)
    rows = []
    for term, coef, err in zip(terms, coefs, errors):
        z = coef / err if err > 0 else None
        p = math.erfc(abs(z) / math.sqrt(2.0)) if z is not None else None
        rows.append((term, coef, float(err), z, p, coef - 1.96 * err, coef + 1.96 * err, n_train))
    return _spark().createDataFrame(
        rows,
        "term string, coefficient double, std_error double, z double, p_value double, "
        "ci_low double, ci_high double, n_train bigint",
    )


# Forests -------------------------------------------------------------------------

def fixed_layout(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """The rows in ``partitions`` parts by a hash of ``key``, in order of it.

    Stored like this, a table is read in the same parts whatever cluster made
    it. ``key`` must be unique.
    """
    return df.repartition(partitions, key).sortWithinPartitions(key)


def forest_classifier(features: list[str], label: str, trees: int = 1000, depth: int = 5,
                      per_split: str = "5", seed: int = 2018, key: list[str] | None = None) -> Pipeline:
    return Pipeline(stages=[assemble(features), Forest(label, True, trees, depth, per_split, seed, key)])


def forest_regressor(features: list[str], label: str, trees: int = 1000, depth: int = 5,
                     per_split: str = "10", seed: int = 2018, key: list[str] | None = None) -> Pipeline:
    return Pipeline(stages=[assemble(features), Forest(label, False, trees, depth, per_split, seed, key)])


def importance_table(model: PipelineModel, features: list[str]) -> DataFrame:
    """Impurity importances (summing to 1), largest first."""
    imp = model.stages[-1].featureImportances.toArray()
    rows = [(f, float(v)) for f, v in zip(features, imp)]
    return _spark().createDataFrame(rows, "feature string, importance double").orderBy(
        F.desc("importance"), F.asc("feature")
    )


# Tuning ------------------------------------------------------------------------------

def fit_many(jobs: list, parallelism: int = 4) -> list:
    """Run independent fits concurrently; each fit is itself a distributed Spark job."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda job: job(), jobs))


def mean_accuracy(scored: DataFrame, label: str, pred: str = "prediction") -> float:
    row = scored.agg(F.avg((F.col(label) == F.col(pred)).cast("double")).alias("a")).first()
    return row["a"]
