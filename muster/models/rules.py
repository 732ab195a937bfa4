"""Rule-based classifiers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from muster.functions.categories import case_when
from muster.stages.base import Step


class RuleClassifier(Step):
    """Predicts the class of the first rule whose SQL condition is true, or `default` if none is."""

    rules: Sequence[tuple[str, int]] = ()
    default: int = 0
    output: str = "prediction"

    def prediction(self) -> Column:
        """Return the predicted class as a column expression that is never null."""
        return case_when(
            [(expr(condition), label) for condition, label in self.rules], self.default
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.output, self.prediction())
