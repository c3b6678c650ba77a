"""A persisted bag-of-words classifier trained with Spark ML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, transform

from crosstally.sources.stored import VersionedFolder

# Training merges partial sums in a nondeterministic order, so round off the resulting floating-point noise.
_STABLE_DECIMALS = 6


class TokenModel:
    """Logistic regression on the hashed ``tokens`` column.

    Feature hashing fixes the model size, so neither the model nor training memory grows with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        classes: Sequence[object],
        features: int = 2**13,
    ) -> None:
        self.classes = list(classes)
        self.features = features
        self._versions = VersionedFolder(spark, path)
        self._model: LogisticRegressionModel | None = None

    def train(
        self, df: DataFrame, label_col: str, regularization: float, max_iter: int = 15
    ) -> None:
        """Fit on the rows whose label is in ``classes`` and save the model. Do nothing if there are no such rows."""
        labelled_df = df.filter(col(label_col).isin(self.classes))
        if labelled_df.isEmpty():
            return
        # Set the class count explicitly so that classes absent from the training data are still included.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(self.classes)}}
        label_index = (array_position(lit(self.classes), col(label_col)) - 1).cast(
            "double"
        )
        estimator = LogisticRegression(
            regParam=regularization, maxIter=max_iter, standardization=False
        )
        train_df = self._hashed(labelled_df).select(
            "features", label_index.alias("label", metadata=label_metadata)
        )
        self._model = estimator.fit(train_df)
        self._versions.commit(self._model.save)

    def probabilities(self, df: DataFrame, untrained: Sequence[float]) -> DataFrame:
        """Add a ``probabilities`` array with one entry per class, defaulting to ``untrained`` if no model exists."""
        if self._model is None and not self._versions.exists():
            return df.withColumn("probabilities", lit(list(untrained)))
        model = self._model or LogisticRegressionModel.load(self._versions.location())
        rounded = transform(
            vector_to_array(col("probability")),
            lambda prob: F.round(prob, _STABLE_DECIMALS),
        )
        return model.transform(self._hashed(df)).select(
            *df.columns, rounded.alias("probabilities")
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=self.features,
            binary=True,
        )
        return hashing_tf.transform(df)
