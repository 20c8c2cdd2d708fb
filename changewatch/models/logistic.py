"""Logistic regression on a few numeric features, with a single pass over the training data."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from changewatch.sources.scratch import temporarily


def fit_probability(examples: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a model and return a column expression for the probability that ``label`` is 1.

    Features should be binary or log-scaled. They are rounded to one decimal place and identical
    examples are aggregated into weighted rows, so the optimiser's input barely grows with the
    data. If either class is missing, return a constant given by Laplace's rule of succession.
    """
    rounded_features = array(
        *[F.round(col(name).cast("double"), 1) for name in features]
    )
    example_counts = examples.groupBy(
        rounded_features.alias("point"), col(label).alias("label")
    ).count()
    with temporarily(example_counts, "examples") as weighted_examples:
        class_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
        n_examples = sum(class_counts.values())
        if len(class_counts) < 2:
            return lit((class_counts.get(1, 0) + 1) / (n_examples + 2))
        estimator = LogisticRegression(
            weightCol="count", regParam=1 / n_examples, tol=1e-5
        )
        model = estimator.fit(
            weighted_examples.withColumn("features", array_to_vector("point"))
        )

    # Round the coefficients so scores are reproducible regardless of task summation order.
    logit = lit(round(model.intercept, 4))
    for name, weight in zip(
        features, model.coefficients.toArray().tolist(), strict=True
    ):
        logit = logit + col(name).cast("double") * round(weight, 4)
    return 1 / (1 + exp(-logit))
