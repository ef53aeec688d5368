"""Jobs that run each corpus operator with production settings on a full table in a data directory.

Each job returns a report with one row of counts and digests per document, which is enough to audit
a run or compare two runs. Call the underlying operators to get the texts, spans and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.decontamination import find_contamination
from quotemill.llm.embedding_dedup import similar_vector_groups
from quotemill.llm.minhash import near_duplicate_groups
from quotemill.llm.mixing import even_weights, mix_sources, with_target_weight
from quotemill.llm.sharding import assign_shards
from quotemill.llm.substring_dedup import remove_repeated_passages
from quotemill.llm.subword_model import SubwordModel
from quotemill.llm.suffix_dedup import remove_repeated_bytes
from quotemill.llm.token_files import read_tokens, tokenizer_file, write_tokens
from quotemill.llm.toxicity import THRESHOLD, toxicity_score, train_toxicity
from quotemill.llm.warc import read_archives, resolve_revisits, write_archives
from quotemill.sources.tables import repartition_small_input, table_path
from quotemill.storage import resolve_output_folder

NUM_SHARDS = 24
# Each stored document has an eight-byte length field in addition to its text.
FRAMING_BYTES = 8
# Target weights are as uniform as possible while using at least this fraction of all documents.
MIXTURE_BUDGET = 0.8
TOKENIZER, END_ID = "byte_bpe_50k.json", 0


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train the toxicity classifier on the labels outside the holdout set."""
    train_labels_df = read_corpus(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity(read_corpus(spark, data_dir, "documents"), train_labels_df)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with cosine similarity of at least 0.9; mark each group's lowest id as kept."""
    return similar_vector_groups(read_corpus(spark, data_dir, "embeddings"))


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that appear in an earlier document, and hash the remaining words."""
    cleaned_df = remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
    normalised_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    digest = F.sha2(F.coalesce(normalised_text, F.lit("")), 256)
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 24 equally sized shards, stratified by source.

    ``law`` records that shards are balanced by row count. Changing the shard count requires a full
    reshard, so ``grown_shard`` is null. Duplicate texts are distributed like any other rows.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_stats_df = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text).cast("bigint") + FRAMING_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded_df = assign_shards(doc_stats_df, NUM_SHARDS).drop("source")
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched item ids."""
    matches_df = find_contamination(
        _texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag the holdout set for model evaluation."""
    score = toxicity_score(spark, toxicity_model(spark, data_dir), F.col("text")).alias(
        "score"
    )
    scored_df = _texts(spark, data_dir).select(
        "doc_id", held_out().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave documents using the targets from `even_weights` until a source is exhausted."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source")
    weights = even_weights(docs, MIXTURE_BUDGET)
    mixed_df = with_target_weight(mix_sources(docs, weights), weights)
    return mixed_df.select(
        "doc_id", "source", "target_weight", "block", "release", "deadline", "slot"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, read them back and checksum each document's tokens."""
    output_path = resolve_output_folder(spark, "tokens", output_dir)
    docs = read_corpus(spark, data_dir, "documents")
    write_tokens(docs, output_path, tokenizer_file(TOKENIZER), END_ID)
    tokens_df = read_tokens(spark, output_path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicate 400-byte substrings, and hash the remaining bytes."""
    cleaned_df = remove_repeated_bytes(
        read_corpus(spark, data_dir, "documents"), keep_first=False
    )
    return cleaned_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 75% of their five-word shingles."""
    return near_duplicate_groups(_texts(spark, data_dir))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and list the records read back.

    Payloads are deduplicated, with each stored only at its last capture.
    """
    output_path = resolve_output_folder(spark, "archives", output_dir)
    write_archives(read_corpus(spark, data_dir, "pages"), output_path, keep_last=True)
    records_df = resolve_revisits(read_archives(spark, output_path, contents=False))
    refers_to = F.col("original.page_id").alias("refers_to")
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus(spark, data_dir, "documents")
    return repartition_small_input(docs.select("doc_id", "text"), "doc_id")
