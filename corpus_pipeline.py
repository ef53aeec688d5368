"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py TABLES SHARDS

Each stage consumes the full output of the previous one and is materialized before the next starts.
Stages filter rows without modifying them, so nulls, long texts and extra columns pass through
unchanged, and an empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.cluster import settle
from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.jobs import MIXTURE_BUDGET, NUM_SHARDS, read_corpus, toxicity_model
from quotemill.llm.minhash import drop_near_duplicates
from quotemill.llm.mixing import even_sample
from quotemill.llm.sharding import assign_shards, write_shards
from quotemill.llm.toxicity import drop_toxic
from quotemill.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``.

    Each row is classified on its text alone. Null and empty texts are kept.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one row per id.

    Rows with no words or a null id are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark``.

    Each row is checked on its text alone. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Balance the sources, downsampling only where the target weights require it.

    A null source is treated as a separate source. Every row counts, regardless of its id or text.
    """
    return even_sample(docs, MIXTURE_BUDGET)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``, overwriting any columns with those names."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", balance_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("shards", help="a new folder for the result")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.tables), arguments.shards)


if __name__ == "__main__":
    main()
