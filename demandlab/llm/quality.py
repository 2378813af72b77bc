"""Quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary features for its hashed unigrams and bigrams. Case is preserved
and punctuation runs count as words, since both help separate low-quality text from prose. Each
feature is scaled by its log-count ratio between the two classes, and each row is L2-normalised.
Binary features do not capture how short or repetitive a text is, so both measures are added as
cumulative (thermometer-encoded) indicators over log-scale levels.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, size, xxhash64

from demandlab.errors import require_columns
from demandlab.llm import arrays, frames
from demandlab.llm.frames import Columns
from demandlab.llm.linear_svm import SparseRow, fit_calibration, fit_hinge, sigmoid
from demandlab.llm.words import WORDS_AND_PUNCTUATION, split_words

logger = logging.getLogger(__name__)

THRESHOLD = 0.3

_FOLDS = 3
_LEVELS_PER_DOUBLING = 4
_SHORT_NGRAMS = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the quality classifier.

    Labelled documents are sampled by a hash of their ids, up to ``max_rows`` documents and a total
    of ``max_ngrams`` n-grams, counted as distinct per document. Documents are never truncated.
    ``width`` is the number of hashed features, ``smoothing`` is added to every count, and ``cost``
    is the weight of the loss term.
    """

    max_rows: int = 10_000
    max_ngrams: int = 10_000_000
    width: int = 1 << 20
    smoothing: float = 1.0
    cost: float = 1.0


def _extract_feature_indices(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of each text (at least one) and the row offsets."""
    words = split_words(texts, WORDS_AND_PUNCTUATION)
    row_starts = np.arange(len(texts) + 1) * width
    flat_indices = []
    for n in (1, 2):
        starts, offsets = words.ngrams(n)
        indices = (words.hashes.spans(starts, starts + n) % width).astype(np.int64)
        flat_indices.append(np.repeat(row_starts[:-1], np.diff(offsets)) + indices)
    flat_indices = np.sort(np.concatenate(flat_indices))
    flat_indices = flat_indices[arrays.run_start_mask(flat_indices)]

    n_total = 2 * np.diff(words.bounds) + 1
    n_distinct = np.diff(flat_indices.searchsorted(row_starts)) + 1
    for measure_id, measure in enumerate(
        [_SHORT_NGRAMS / n_total, n_total / n_distinct]
    ):
        n_levels = 1 + (_LEVELS_PER_DOUBLING * np.log2(np.maximum(measure, 1))).astype(
            np.int64
        )
        level_indices = (
            2 * arrays.expand_ranges(np.zeros_like(n_levels), n_levels) + measure_id
        )
        flat_indices = np.append(
            flat_indices, np.repeat(row_starts[:-1], n_levels) + level_indices % width
        )
    flat_indices.sort(kind="stable")
    flat_indices = flat_indices[arrays.run_start_mask(flat_indices)]
    return (flat_indices % width).astype(np.int32), np.searchsorted(
        flat_indices, row_starts
    )


def _scale_features(
    ratios: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    values = ratios[indices]
    norms = np.sqrt(np.add.reduceat(values**2, offsets[:-1]))
    return values / np.repeat(np.where(norms > 0, norms, 1), np.diff(offsets))


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier with a log-count ratio and weight per feature, plus a bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each feature row's margin, which is the log odds of label 1 after calibration."""
        values = _scale_features(self.ratios, indices, offsets)
        return np.add.reduceat(values * self.weights[indices], offsets[:-1]) + self.bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return sigmoid(self.margins(*_extract_feature_indices(texts, len(self.ratios))))

    def _score(self, spark: SparkSession) -> Column:
        frames.prepare_text_tasks(spark)
        broadcast_params = spark.sparkContext.broadcast(vars(self))

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            model = QualityModel(**broadcast_params.value)
            scores = [
                model.probabilities(texts[chunk]) for chunk in arrays.chunks(texts)
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return quality_score(frames.text_or_empty())

    def transform(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``).

        The score depends only on the full text, so duplicate rows get the same score. Null text is
        treated as empty, and rows with null ids are still scored. Extra columns are ignored. Empty
        input returns no rows.
        """
        scored = frames.texts(docs).select(
            "doc_id", self._score(docs.sparkSession).alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def filter(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all columns unchanged."""
        require_columns(docs, ["text"], "the documents")
        return docs.filter(self._score(docs.sparkSession) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table at ``path``, which must not exist."""
        table = pa.table({name: [value] for name, value in vars(self).items()})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        table = spark.read.parquet(path).toArrow()
        ratios, weights = (
            table[name][0].values.to_numpy() for name in ("ratios", "weights")
        )
        return cls(ratios, weights, table["bias"][0].as_py())


def _featurise(batch: pa.RecordBatch, width: int) -> Columns:
    return (
        batch["draw"],
        batch["label"],
        arrays.to_list_array(*_extract_feature_indices(batch["text"], width)),
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, config: TrainingConfig
) -> pa.Table:
    """Collect a sample (``draw``, ``label``, ``columns``) that is independent of partitioning."""
    require_columns(labels, ["doc_id", label_col], "the labels")
    binary_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    binary_labels = binary_labels.filter(col("label").isin(0, 1))
    label_means = binary_labels.groupBy("doc_id").agg(avg("label").alias("mean"))
    consistent_labels = label_means.filter(col("mean").isin(0, 1))
    sampled = consistent_labels.join(
        frames.texts(docs).select("doc_id"), "doc_id", "semi"
    ).select(
        "doc_id", (col("mean") == 1).alias("label"), xxhash64("doc_id").alias("draw")
    )
    sampled = broadcast(sampled.orderBy("draw").limit(config.max_rows))
    df = frames.texts(docs).join(sampled, "doc_id")
    schema = "draw long, label boolean, columns array<int>"
    df = frames.map_texts(df, _featurise, schema, width=config.width)
    with frames.workspace(docs.sparkSession, "quality") as materialise:
        df = materialise(
            df.groupBy("draw", "label").agg(F.min("columns").alias("columns"))
        )
        sizes = (
            df.select("draw", size("columns").alias("size")).toArrow().sort_by("draw")
        )
        over_limit = sizes.filter(
            np.cumsum(sizes["size"].to_numpy()) > config.max_ngrams
        )
        if len(over_limit):
            df = df.filter(col("draw") < over_limit["draw"][0].as_py())
        return df.toArrow()


def _alone(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return indices, np.array([0, len(indices)])


@dataclass(frozen=True)
class _ScaledRows(Sequence):
    """Binary feature rows, scaled on access to avoid storing a copy. The bias feature is last."""

    rows: list[np.ndarray]
    ratios: np.ndarray

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, index: int) -> SparseRow:
        indices = self.rows[index].astype(np.intp)
        values = self.ratios[indices]
        values /= np.sqrt(values @ values) or 1
        return np.concatenate([indices, [len(self.ratios)]]), np.concatenate(
            [values, [1.0]]
        )


def _log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return each feature's log-count ratio of label 1 to label 0. Unseen features get 0."""
    counts = np.zeros((2, config.width), np.float32)
    for indices, label in zip(rows, labels, strict=True):
        counts[int(label), indices] += 1
    is_seen = counts.any(axis=0)
    counts += config.smoothing
    counts /= counts.sum(axis=1, keepdims=True)
    return np.log(counts[1] / counts[0]) * is_seen


def _fit(
    rows: list[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> QualityModel:
    """Fit an uncalibrated model."""
    scaled = _ScaledRows(rows, _log_count_ratios(rows, labels, config))
    weights = fit_hinge(
        scaled, np.where(labels, 1.0, -1.0), config.width + 1, config.cost
    )
    return QualityModel(
        scaled.ratios, weights[:-1].astype(np.float32), float(weights[-1])
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a classifier on the 0/1 ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    Scores are calibrated on cross-validated margins. Null, unmatched and conflicting labels are
    skipped, and duplicate ids count once. If either class has fewer than two documents, returns a
    constant model that predicts the smoothed proportion of label 1, or 0.5 if there are no labels.
    """
    sample = _sample_training_data(docs, labels, label_col, config)
    order = np.argsort(sample["draw"].to_numpy())
    targets = sample["label"].to_numpy()[order]
    n_positive = int(targets.sum())
    n_negative = int((~targets).sum())
    if min(n_positive, n_negative) < 2:
        logger.warning(
            "Too few labels to learn from: %d ones, %d zeros", n_positive, n_negative
        )
        odds = (n_positive + 1) / (n_negative + 1)
        return QualityModel(np.zeros(1), np.zeros(1), float(np.log(odds)))
    rows = [sample["columns"][i].values.to_numpy() for i in order.tolist()]

    folds = np.where(targets, np.cumsum(targets), np.cumsum(~targets)) % _FOLDS
    margins = np.zeros(len(rows))
    for fold in range(_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        model = _fit([rows[i] for i in train_indices], targets[train_indices], config)
        for i in np.flatnonzero(folds == fold):
            (margins[i],) = model.margins(*_alone(rows[i]))
    slope, intercept = fit_calibration(margins, targets)
    model = _fit(rows, targets, config)
    return QualityModel(
        model.ratios, model.weights * slope, model.bias * slope + intercept
    )
