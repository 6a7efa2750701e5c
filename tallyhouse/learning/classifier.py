"""Training, persistence and scoring of binary classifiers."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.warehouse import Warehouse

NUM_HASHED_FEATURES = 2**12
# Training makes hundreds of passes over the data, so tasks must be large enough to amortize
# scheduling overhead.
_EXAMPLES_PER_TASK = 500_000


@dataclass(frozen=True)
class Classifier:
    """A logistic regression that predicts the binary ``label`` column as ``probability``.

    Numeric features are used as is; all others are categorical. Feature hashing avoids building a
    vocabulary and needs no special handling for null or unseen values. ``penalty`` is the L2
    regularization strength, expressed as the precision of a Gaussian prior on each weight: it
    stabilizes the fit on small training sets and has less effect on large ones.
    """

    name: str
    label: str
    probability: str
    features: tuple[str, ...]
    penalty: float

    def train(
        self, examples: DataFrame, warehouse: Warehouse, cutoff_date: date
    ) -> PipelineModel:
        """Fit on examples before ``cutoff_date``, overwrite any saved model, and reload it."""
        examples = examples.where(F.col("transaction_date") < cutoff_date)
        hasher = FeatureHasher(
            inputCols=list(self.features),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        # Add one featureless example per class to keep the fit finite if the data lacks a class.
        dummy_rows = examples.sparkSession.range(2, numPartitions=1).toDF(self.label)
        training = hasher.transform(union_by_name([examples, dummy_rows])).select(
            "features", self.label
        )
        with cached(training):
            num_rows = training.count()
            cores = examples.sparkSession.sparkContext.defaultParallelism
            num_partitions = cores * math.ceil(num_rows / cores / _EXAMPLES_PER_TASK)
            regression = LogisticRegression(
                labelCol=self.label,
                regParam=self.penalty / num_rows,
                standardization=False,
                tol=1e-5,
            )
            model = PipelineModel(
                [hasher, regression.fit(training.coalesce(num_partitions))]
            )
        model.write().overwrite().save(self._path(warehouse))
        warehouse.save_note(f"{self.name}_trained_before", cutoff_date.isoformat())
        return self.load(warehouse)

    def trained_before(self, warehouse: Warehouse) -> date:
        """Return the saved model's training cutoff date (exclusive)."""
        if (cutoff := warehouse.note(f"{self.name}_trained_before")) is None:
            raise FileNotFoundError(
                f"the model {self.name} is missing from {warehouse.root.path}"
            )
        return date.fromisoformat(cutoff)

    def load(self, warehouse: Warehouse) -> PipelineModel:
        """Load the saved model for batch scoring."""
        self.trained_before(warehouse)
        return PipelineModel.load(self._path(warehouse))

    def score(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        """Add the predicted probability. The label column is not required."""
        predicted = vector_to_array(F.col("probability"))[1].alias(self.probability)
        return model.transform(examples).select(*examples.columns, predicted)

    def _path(self, warehouse: Warehouse) -> str:
        return warehouse.root / f"_models/{self.name}"
