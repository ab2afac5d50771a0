"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from the labelled texts, so it supports any language they cover. Examples
are split into folds and featurized with out-of-fold lexicons to prevent target leakage; otherwise
the trees would overfit to words that only look toxic by chance. The last fold is held out for
calibration.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sqrt,
    try_divide,
    when,
)

from stormledger.llm import columns
from stormledger.llm.batches import decode_utf8, slice_batches
from stormledger.llm.scratch import literal_table, temporary_steps
from stormledger.llm.shingles import mix64, shingle_hashes
from stormledger.llm.toxicity_features import Lexicon, TokenizedTexts, text_features
from stormledger.operators.reports import union_all
from stormledger.workspace import register_pickle_by_value

FOLDS = 4
TOXICITY_THRESHOLD = 0.3

_CONFIDENCE_Z = 1.96
_TOP_STRENGTH_RATIO = 0.8
_TEXT_BATCH_BYTES = 4 * 1024 * 1024

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. At most ``max_examples`` labelled rows are randomly sampled."""

    max_examples: int = 20_000
    max_terms: int = 50_000
    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.1
    seed: int = 0


def _feature_vector(lexicon: Lexicon) -> Column:
    def extract_features(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], "text", _TEXT_BATCH_BYTES
        )
        rows = [
            row for batch in batches for row in text_features(batch["text"], lexicon)
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    feature_array = arrow_udf(extract_features, "array<double>")(columns.text_bytes())
    return array_to_vector(feature_array).alias("features")


def _with_raw_score(df: DataFrame, model: GBTClassificationModel) -> DataFrame:
    return model.transform(df).withColumn(
        "raw_score", vector_to_array(col("probability"))[1]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated toxicity classifier.

    If the training data lacks either class, ``trees`` is None and every score is ``base_rate``.
    """

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def _scored(self, docs: DataFrame) -> DataFrame:
        if self.trees is None:
            return docs.select(columns.row_struct(), lit(self.base_rate).alias("score"))
        features = docs.select(columns.row_struct(), _feature_vector(self.lexicon))
        return self.calibration.transform(_with_raw_score(features, self.trees))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is toxic, in one pass with no shuffle.

        The score depends only on the text, and null text is treated as empty. An existing
        ``score`` column is replaced.
        """
        return columns.unpack_row_struct(self._scored(docs), "score")

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return columns.unpack_row_struct(
            self._scored(docs).filter(col("score") < threshold)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory at ``path`` for scoring other corpora."""
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
        record = {"value": json.dumps([self.base_rate, self.lexicon])}
        literal_table(spark, [record], "value string").write.text(f"{path}/lexicon")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        base_rate, lexicon = json.loads(
            spark.read.text(f"{path}/lexicon").first().value
        )
        if lexicon is None:
            return cls(base_rate)
        trees = GBTClassificationModel.load(f"{path}/trees")
        return cls(
            base_rate,
            lexicon,
            trees,
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )


def _sample_deduplicated_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample ``text`` and ``label`` rows, drop near-duplicates and assign each row a ``fold``.

    Without deduplication, every word of a frequently duplicated toxic text would enter the
    lexicon. Rows with the same label are near-duplicates if either of two MinHash values matches.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        hashes_per_text = map(shingle_hashes, decode_utf8(texts))
        keys = [
            [int(hashes.min()) >> 1, int(mix64(hashes).min()) >> 1]
            for hashes in hashes_per_text
        ]
        return pa.array(keys, pa.list_(pa.int64()))

    doc_labels = labels.filter(col("toxic").isNotNull()).groupBy(columns.doc_id())
    doc_labels = doc_labels.agg(
        F.max(col("toxic").cast("int") != 0).cast("double").alias("label")
    )
    sample_key = columns.uniform_hash("doc_id", seed=settings.seed)
    sample = doc_labels.orderBy(sample_key).limit(settings.max_examples)
    examples = docs.select(columns.doc_id(), columns.text()).join(
        broadcast(sample), "doc_id"
    )
    minhashes = arrow_udf(compute_minhashes, "array<long>")(columns.text_bytes())
    examples = examples.withColumn("family", minhashes)
    for hash_idx in range(2):
        window = Window.partitionBy(col("family")[hash_idx], "label").orderBy(
            "doc_id", "text"
        )
        examples = examples.withColumn("place", row_number().over(window)).filter(
            "place = 1"
        )
    return examples.select(
        "text", "label", pmod(F.hash("family"), lit(FOLDS)).alias("fold")
    )


def _wilson_lower_bound(n_toxic: Column, n_total: Column) -> Column:
    """Return the Wilson score lower bound on the toxic fraction of texts containing a term."""
    z = _CONFIDENCE_Z
    margin = z * sqrt(try_divide(n_toxic * (n_total - n_toxic), n_total) + z * z / 4)
    return when(
        n_toxic > 1, (n_toxic + z * z / 2 - margin) / (n_total + z * z)
    ).otherwise(0.0)


def _learn_lexicons(
    examples: DataFrame, base_rate: float, max_terms: int
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all folds."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _TEXT_BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "terms", TokenizedTexts(batch["text"]).terms()
            )

    doc_terms = examples.select("label", "fold", columns.text_bytes()).mapInArrow(
        extract_terms, "label double, fold int, terms array<string>"
    )
    fold_masks = [col("fold") != fold for fold in range(FOLDS + 1)]
    is_toxic = col("label") == 1
    strengths = array(
        *(
            _wilson_lower_bound(count_if(mask & is_toxic), count_if(mask))
            for mask in fold_masks
        )
    )
    terms = (
        doc_terms.withColumn("term", explode("terms"))
        .groupBy("term")
        .agg(strengths.alias("of"))
    )
    min_strength = base_rate + (1 - base_rate) / 5
    predictive_terms = terms.filter(array_max("of") > min_strength)
    top_terms = (
        predictive_terms.orderBy(desc(array_max("of")), "term")
        .limit(max_terms)
        .collect()
    )
    return [
        {term: scores[idx] for term, scores in top_terms if scores[idx] > min_strength}
        for idx in range(FOLDS + 1)
    ]


def _prune_lexicons(lexicons: list[Lexicon], examples: DataFrame) -> list[Lexicon]:
    """Keep terms that are among the strongest in at least two of a lexicon's toxic training texts.

    The other terms merely co-occur with the ones that make those texts toxic.
    """

    def count_top_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes = Counter()
        for batch in slice_batches(batches, "text"):
            doc_terms = TokenizedTexts(batch["text"]).terms().to_pylist()
            for terms, fold in zip(doc_terms, batch["fold"].to_pylist()):
                for idx, lexicon in enumerate(lexicons):
                    hits = [term for term in terms if term in lexicon and idx != fold]
                    min_strength = _TOP_STRENGTH_RATIO * max(
                        map(lexicon.get, hits), default=0
                    )
                    votes.update(
                        (idx, term) for term in hits if lexicon[term] >= min_strength
                    )
        if votes:
            vote_columns = [*zip(*votes), list(votes.values())]
            yield pa.record_batch(vote_columns, ["lexicon", "term", "votes"])

    toxic_examples = examples.filter("label = 1").select("fold", columns.text_bytes())
    votes = toxic_examples.mapInArrow(
        count_top_terms, "lexicon long, term string, votes long"
    )
    top_terms = (
        votes.groupBy("lexicon", "term")
        .agg(F.sum("votes").alias("votes"))
        .filter("votes > 1")
    )
    pruned_lexicons = [{} for _ in lexicons]
    for idx, term, _ in top_terms.collect():
        pruned_lexicons[idx][term] = lexicons[idx][term]
    return pruned_lexicons


def _calibrate(holdout: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic curve, anchored at 0 and 1 so it is defined even if a class is missing."""
    endpoints = [{"raw_score": value, "label": value} for value in (0.0, 1.0)]
    anchors = literal_table(
        holdout.sparkSession, endpoints, "raw_score double, label double"
    )
    isotonic = IsotonicRegression(featuresCol="raw_score", predictionCol="score")
    return isotonic.fit(holdout.select("raw_score", "label").unionByName(anchors))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on the ``docs`` that have a row in ``labels`` (``doc_id``, ``toxic``).

    Null labels are ignored. A document with multiple labels is toxic if any of them is toxic.
    """
    with temporary_steps(docs.sparkSession, "toxicity") as steps:
        examples = steps.store(
            _sample_deduplicated_examples(docs, labels, settings), "examples"
        )
        is_train = col("fold") < FOLDS - 1
        n_classes = count_distinct(when(is_train, col("label")))
        base_rate, n_classes = examples.agg(avg("label"), n_classes).first()
        if n_classes < 2:
            return ToxicityModel(base_rate or 0.0)
        lexicons = _learn_lexicons(examples, base_rate, settings.max_terms)
        *oof_lexicons, lexicon = _prune_lexicons(lexicons, examples)
        folds = [
            examples.filter(col("fold") == fold).select(
                "label", "fold", _feature_vector(oof_lexicon)
            )
            for fold, oof_lexicon in enumerate(oof_lexicons)
        ]
        features = steps.store(union_all(folds), "features")
        # A single sorted partition makes training deterministic. The capped sample is a few MB.
        features = features.coalesce(1).sortWithinPartitions("features", "label")
        trees = GBTClassifier(
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            maxBins=256,
            minInstancesPerNode=10,
            seed=settings.seed,
        ).fit(features.filter(is_train))
        calibration = _calibrate(_with_raw_score(features.filter(~is_train), trees))
        return ToxicityModel(base_rate, lexicon, trees, calibration)
