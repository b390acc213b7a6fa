"""Category models trained on human reviews and evaluated with a time-based train/test split."""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.vectors import DIMENSIONS, is_usable
from spendlake.sources.scratch import cached, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """Each text's ``split`` and prediction, and the accuracy on the test split."""

    predictions: DataFrame
    test_accuracy: float | None


class CategoryModel(ABC):
    """Base class for models that are saved to ``path`` and always reloaded for prediction."""

    def __init__(self, path: str):
        self.path = path

    @abstractmethod
    def with_input(self, texts: DataFrame) -> DataFrame:
        """Return the texts that the model can score, with all raw features in ``input``."""

    @abstractmethod
    def stages(self) -> list[Estimator | Transformer]:
        """Return the pipeline stages that turn ``input`` into a prediction."""

    def fit(self, examples: DataFrame) -> None:
        """Train on examples with one row per text and ``category``, then save the model."""
        with cached(self.with_input(examples).select("input", "category")) as train_df:
            indexer = StringIndexer(inputCol="category", outputCol="label").fit(
                train_df
            )
            label_converter = IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=indexer.labels,
            )
            Pipeline(stages=[*self.stages(), label_converter]).fit(
                indexer.transform(train_df)
            ).save(self.path)

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and its predicted probability as ``confidence``."""
        scored = PipelineModel.load(self.path).transform(self.with_input(texts))
        confidence = F.array_max(vector_to_array(F.col("probability")))
        return scored.select(
            *texts.columns, "predicted_category", confidence.alias("confidence")
        )

    def train_and_score(
        self, texts: DataFrame, reviews: DataFrame, split_date: date
    ) -> TrainingRun:
        """Train on the reviews before ``split_date`` and predict a category for every text.

        A text's split is ``train`` if it has such a review, ``test`` if it has only later ones,
        and ``unreviewed`` otherwise. Predictions are null if there is no training data.
        """
        is_train = F.to_date("reviewed_at") < F.lit(split_date)
        review_labels = (
            reviews.filter("category IS NOT NULL")
            .groupBy("text_id")
            .agg(
                F.collect_set("category").alias("truth"),
                F.collect_set(F.when(is_train, F.col("category"))).alias("known"),
            )
        )
        split = F.expr(
            "IF(truth IS NULL, 'unreviewed', IF(size(known) > 0, 'train', 'test'))"
        )
        dataset = (
            self.with_input(texts).drop("input").join(review_labels, "text_id", "left")
        )
        dataset = dataset.withColumn("split", split)

        examples = dataset.withColumn("category", F.explode("known"))
        if examples.isEmpty():
            scored = dataset.selectExpr(
                "*", "string(NULL) AS predicted_category", "double(NULL) AS confidence"
            )
        else:
            self.fit(examples)
            scored = self.predict(dataset)
        predictions = materialize(
            scored.select(
                "text_id", "split", "predicted_category", "confidence", "truth"
            ),
            "predictions",
        )
        accuracy_expr = F.expr("avg(int(array_contains(truth, predicted_category)))")
        accuracy = predictions.filter("split = 'test'").agg(accuracy_expr).first()[0]
        log.info(
            "%s: share of test texts that are right: %s", type(self).__name__, accuracy
        )
        return TrainingRun(predictions.drop("truth"), accuracy)


class TextModel(CategoryModel):
    """Naive Bayes on the tokens of ``description`` and ``merchant``. Requires no encoder.

    Feature hashing lets every token contribute, regardless of vocabulary size.
    """

    def with_input(self, texts: DataFrame) -> DataFrame:
        # Uppercase first to normalize letters that have several lowercase forms.
        text = F.lower(F.upper(F.concat_ws(" ", "description", "merchant")))
        return texts.withColumn("input", F.split(text, r"\P{L}++"))

    def stages(self) -> list[Estimator | Transformer]:
        return [
            HashingTF(
                inputCol="input", outputCol="features", numFeatures=2**17, binary=True
            ),
            NaiveBayes(smoothing=0.01),
        ]


class VectorModel(CategoryModel):
    """Logistic regression on the L2-normalized ``embedding``. Invalid embeddings are skipped."""

    def __init__(self, path: str, dimensions: int = DIMENSIONS):
        super().__init__(path)
        self.dimensions = dimensions

    def with_input(self, texts: DataFrame) -> DataFrame:
        valid_texts = texts.filter(is_usable("embedding", self.dimensions))
        return valid_texts.withColumn("input", array_to_vector(F.col("embedding")))

    def stages(self) -> list[Estimator | Transformer]:
        return [
            Normalizer(inputCol="input", outputCol="features"),
            LogisticRegression(family="multinomial", regParam=0.05, maxIter=10),
        ]
