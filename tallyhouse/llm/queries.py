"""Queries that run the corpus operators with default settings on the full tables in a folder.

Each table is stored as ``<name>.parquet``: ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
quality, toxic) for a subset of the documents, ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, regexp_extract, size

from tallyhouse.llm import pieces, warc
from tallyhouse.llm.decontamination import flag_contaminated
from tallyhouse.llm.frames import read_table, stored
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.language import fit_language_model
from tallyhouse.llm.lattice import Vocabulary
from tallyhouse.llm.line_dedup import remove_duplicate_lines
from tallyhouse.llm.near_dedup import find_near_duplicates
from tallyhouse.llm.toxicity import fit_toxicity_model
from tallyhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tallyhouse.llm.urls import extract_path
from tallyhouse.runtime import create_scratch_folder

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
TOXICITY_THRESHOLD = 0.3
NEAR_DUPLICATE_PERCENT = 85


def held_out() -> Column:
    """Flag the 25% of documents that are held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its path template's labels.

    A page is labelled if the last number in its path matches the id of a labelled document. The
    label is bad if that document is toxic or low quality.
    """
    doc_id = regexp_extract(
        extract_path("url"), r"(?<![0-9])([0-9]++)[^0-9]*+\z", 1
    ).try_cast("long")
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_bad = (col("toxic") == 1) | (col("quality") == 0)
    labels = (
        read_table(spark, folder, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    return classify_urls(pages.join(stored(labels), "doc_id", "left"), URL_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model fitted on the training split's confirmed toxic examples.

    Non-toxic labels are used only to estimate the class prior.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, folder, "labels")
        .select("doc_id", "toxic")
        .filter(~held_out())
    )
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    unlabelled = documents.filter(~held_out())
    toxic_ids = stored(labels.filter("toxic = 1").select("doc_id"))
    model = fit_toxicity_model(
        unlabelled.join(toxic_ids, "doc_id", "left_semi"), unlabelled, prior
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(documents).select("doc_id", held_out(), "score", predicted)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, in which the smallest id is kept."""
    documents = read_table(spark, folder, "documents")
    return find_near_duplicates(documents, percent=NEAR_DUPLICATE_PERCENT)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage and report the matching items."""
    documents = read_table(spark, folder, "documents")
    return flag_contaminated(documents, read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with its n-best segmentations and verify the round trip."""
    return encode_and_verify(read_table(spark, folder, "documents"), Vocabulary.load())


def encode_and_verify(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode documents, adding ``n_tokens`` and ``round_trip`` (whether decoding is lossless)."""
    encoded = pieces.encode(documents.select("doc_id", "text"), vocabulary, verify=True)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return remove_duplicate_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared scratch folder and read the records back."""
    archive_path = f"{create_scratch_folder(spark)}/archive"
    warc.write_archive(read_table(spark, folder, "pages"), archive_path)
    return warc.resolve_revisits(warc.read_archive(spark, archive_path))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language with a model fitted on the training split."""
    documents = read_table(spark, folder, "documents")
    predictions = fit_language_model(documents.filter(~held_out())).identify(documents)
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "family")
