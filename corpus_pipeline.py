"""Pipeline that converts raw documents into token ids for language model training.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last preserve their input columns. Every stage handles empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tallyhouse.llm.decontamination import find_overlaps
from tallyhouse.llm.frames import read_table, stored
from tallyhouse.llm.language import fit_language_model
from tallyhouse.llm.lattice import Vocabulary
from tallyhouse.llm.line_dedup import remove_duplicate_lines
from tallyhouse.llm.near_dedup import find_near_duplicates
from tallyhouse.llm.queries import encode_and_verify, held_out

# Text that is ambiguous to both the family and language classifiers scores about 0.25.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no identifiable language, including null text and text without letters.

    The model is trained on the input's ``lang`` labels; if there are none, all documents are
    dropped. Rows with a null ``doc_id`` are also dropped, as later stages cannot reference them.
    """
    predictions_df = fit_language_model(docs.filter(~held_out())).identify(docs)
    rejected_df = predictions_df.filter(col("score") < MIN_LANGUAGE_SCORE)
    return _drop_documents(docs.filter("doc_id IS NOT NULL"), rejected_df)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that become blank as a result.

    ``n_chars`` is recomputed for documents that had lines removed.
    """
    original_row = struct("*").withField("text", lit("")).alias("before")
    deduplicated_df = remove_duplicate_lines(
        docs.select("doc_id", "text", original_row)
    )
    is_unchanged = col("lines_removed") == 0
    updated_row = col("before").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("before.n_chars")).otherwise(length("text"))
        updated_row = updated_row.withField("n_chars", n_chars)
    retained_df = deduplicated_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return retained_df.select(updated_row.alias("after")).select("after.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest ``doc_id``."""
    counts_df = stored(find_near_duplicates(docs).groupBy("doc_id", "kept").count())
    duplicate_ids_df = counts_df.filter("kept AND count > 1").select("doc_id")
    unique_df = _drop_documents(docs, counts_df.filter("NOT kept OR count > 1"))
    if duplicate_ids_df.isEmpty():
        return unique_df
    deduplicated_df = docs.join(duplicate_ids_df, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return unique_df.unionByName(deduplicated_df)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return _drop_documents(
        docs, find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and verify that they decode to the original text."""
    return encode_and_verify(docs, Vocabulary.load())


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _drop_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. The ids are materialised first so Spark knows their row count."""
    ids_df = stored(excluded_df.select("doc_id").distinct())
    return docs.join(ids_df, docs["doc_id"] == ids_df["doc_id"], "left_anti")
