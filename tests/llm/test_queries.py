"""Tests for the LLM corpus queries against the sample tables."""

import zlib

import duckdb
import pytest
from pyspark.sql.functions import avg, col

from tallyhouse.llm import expected, queries
from tallyhouse.llm.frames import read_table
from tests.builders import rows
from tests.cross_check import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, expected.MATCHING_RULES_SQL),
        (queries.near_duplicate_groups, expected.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.archived_pages, expected.ARCHIVED_PAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "pages"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        reference = connection.sql(statement).to_arrow_table()
    assert_same_rows(
        query(spark, folder).select(reference.column_names).toArrow(), reference
    )


def test_language_detection_is_accurate_on_held_out_documents(spark, folder):
    predictions_df = queries.document_languages(spark, folder)
    labelled_df = predictions_df.join(read_table(spark, folder, "documents"), "doc_id")
    results = rows(labelled_df, "doc_id", "held_out", col("lang") == col("lang_pred"))

    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _ in results
    )
    correct = [is_correct for _, held_out, is_correct in results if held_out]
    assert sum(correct) >= 0.98 * len(correct)


def test_toxicity_has_high_recall_and_few_false_positives_on_held_out_documents(
    spark, data_dir
):
    folder = str(data_dir / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labelled_df = predictions_df.join(read_table(spark, folder, "labels"), "doc_id")

    positive_rate_by_label = dict(
        rows(labelled_df.groupBy("toxic").agg(avg("predicted")))
    )

    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.04
