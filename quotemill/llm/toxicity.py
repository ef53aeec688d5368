"""Train a toxicity classifier on labelled documents, and use it to score or filter a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.llm.arrays import iter_text_batches
from quotemill.llm.cluster import ship_package
from quotemill.llm.subword_model import SubwordModel, TrainingConfig, fit

MAX_EXAMPLES = 6000
MAX_EXAMPLE_BYTES = 32 << 20
THRESHOLD = 0.5

# N-grams are extracted once per distinct word in a batch, so larger batches are more efficient.
_SCORING_BATCH_BYTES = 4 << 20


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> SubwordModel:
    """Fit a `SubwordModel` on a seeded sample of the labelled documents, using only their text.

    The sample is limited to ``max_examples`` untruncated texts and ``max_bytes`` bytes. Toxic
    documents are rare, so a third of ``max_examples`` is reserved for them.

    Null labels and ids are skipped, and null text is treated as empty. A document with multiple
    labels is toxic if any label is true. Rows with the same id are deduplicated to their maximum
    text. Other columns are ignored. With no toxic examples, the model always predicts non-toxic.
    """
    doc_id = F.col(id_col).alias("doc_id")
    doc_labels = labels.select(
        doc_id, F.col(label_col).cast("boolean").alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sort_keys = [F.xxhash64("doc_id", F.lit(training.seed)), "doc_id"]
    max_toxic = max_examples // 3
    toxic = doc_labels.filter("toxic").orderBy(*sort_keys).limit(max_toxic)
    non_toxic = (
        doc_labels.filter("NOT toxic")
        .orderBy(*sort_keys)
        .limit(max_examples - max_toxic)
    )

    texts = docs.select(doc_id, F.col(text_col).cast("binary").alias("text"))
    examples = texts.join(F.broadcast(toxic.union(non_toxic)), "doc_id")
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    examples = examples.filter(n_bytes <= max_bytes)
    examples = examples.withColumn(
        "so_far", F.sum(n_bytes).over(Window.orderBy(*sort_keys))
    )
    sample = examples.filter(F.col("so_far") <= max_bytes).toArrow()
    return fit(
        sample["text"].to_pylist(),
        sample["toxic"].to_numpy().astype(np.int64),
        training,
    )


def toxicity_score(spark: SparkSession, model: SubwordModel, text: Column) -> Column:
    """Return the probability (0 to 1) that each full text is toxic. Null is scored as empty."""
    ship_package(spark)
    model = model.projected()

    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model.scores(batch)
            for batch in iter_text_batches(texts, _SCORING_BATCH_BYTES)
        ]
        return pa.array(np.concatenate([[], *scores]))

    return F.arrow_udf(score, "double")(text.cast("binary"))


def drop_toxic(
    docs: DataFrame,
    model: SubwordModel,
    threshold: float = THRESHOLD,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns and avoiding a shuffle.

    Each row is scored on its text alone, so null ids, duplicates and other columns have no effect.
    """
    return docs.filter(
        toxicity_score(docs.sparkSession, model, F.col(text_col)) < threshold
    )
