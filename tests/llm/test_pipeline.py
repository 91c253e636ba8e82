import pyarrow as pa

import corpus_pipeline
from tallyhouse.llm.frames import stored
from tests.builders import rows
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_text,
    replace_words,
    table,
)

CORPUS_SCHEMA = pa.schema(
    [*DOCUMENT_SCHEMA, ("lang", pa.string()), ("n_chars", pa.int64())]
)
QUESTION = generate_text("question", 25)


def write_corpus(spark, folder, records):
    doc_rows = ((*record, len(record[1] or "")) for record in records)
    table(spark, CORPUS_SCHEMA, doc_rows).write.parquet(
        str(folder / "documents.parquet")
    )
    table(spark, BENCHMARK_SCHEMA, [(1, QUESTION)]).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_filters_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_docs = [
        (i, generate_text(i, 40, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 10)
    ]
    words = generate_text("wrapped", 120).split()
    unique_line = generate_text("own", 30)
    records = [
        *clean_docs,
        *(
            (100, None, "en"),
            (101, "404 !!!", None),
            (None, generate_text("no id", 40), "en"),
        ),
        *(
            (102, clean_docs[0][1], "en"),
            (103, f"{clean_docs[4][1]}\n{unique_line}", "en"),
        ),
        (104, " ".join(words), "en"),
        (105, "\n".join(" ".join(words[i : i + 10]) for i in range(0, 120, 10)), "en"),
        *[(106, generate_text("twice", 40), None)] * 2,
        (107, f"{generate_text('around', 40)} {replace_words(QUESTION, (12,))}", "en"),
    ]
    folder = write_corpus(spark, tmp_path, records)
    df = input_df = spark.read.parquet(f"{folder}/documents.parquet")

    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = stored(stage(spark, df, folder))
        assert df.dtypes == input_df.dtypes
        doc_ids_by_stage[name] = rows(df, "doc_id")

    assert doc_ids_by_stage == {
        "language_id": [*range(40), 102, 103, 104, 105, 106, 106, 107],
        "line_dedup": [*range(40), 103, 104, 105, 106, 106, 107],
        "near_dedup": [*range(40), 103, 104, 106, 107],
        "decontamination": [*range(40), 103, 104, 106],
    }
    assert rows(df.filter("doc_id = 103"), "text", "n_chars") == [
        (unique_line, len(unique_line))
    ]
    encoded_df = corpus_pipeline.encode_pieces(spark, df, folder)
    assert rows(encoded_df.filter("round_trip AND n_tokens > 0"), "doc_id") == rows(
        df, "doc_id"
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
