import random

from tallyhouse.llm.line_dedup import find_duplicate_lines, remove_duplicate_lines
from tests.builders import rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    cluster_similar_sets,
    replace_words,
    table,
    windows,
)


def test_duplicate_lines_match_brute_force(spark):
    rng = random.Random(2)
    long_line = generate_text("long", 30_000, "fr")
    lines = [
        *(generate_text(seed, rng.randint(1, 25), "de") for seed in range(120)),
        *(
            replace_words(
                generate_text(seed, 24, "es"), rng.sample(range(24), rng.randint(0, 3))
            )
            for seed in "abcd"
            for _ in range(25)
        ),
        *["Accept all cookies"] * 90,
        *(
            long_line,
            long_line + "!",
            "ab",
            "ab",
            "abc",
            "😀é",
            "😀é",
            "",
            "",
            " \t",
            " \t",
        ),
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]

    result = find_duplicate_lines(documents(spark, texts), block_rows=4)

    shingle_sets = {
        divmod(i, 6): windows(line, 5) for i, line in enumerate(lines) if line.strip()
    }
    clusters = cluster_similar_sets(shingle_sets, 80)
    assert rows(result) == [
        (*key, *root) for key, root in clusters.items() if key != root
    ]


def test_removes_duplicate_lines_and_keeps_first_occurrence(spark):
    notice = "Sign up for our newsletter to hear about offers first"
    records = [
        (1, f"first\n{notice}\n\nfirst\n"),
        (2, f"{notice}!\n\nsecond"),
        *[(3, f"{notice}\nthird")] * 2,
        *((4, notice), (5, None), (6, ""), (None, notice)),
    ]
    input_df = table(spark, DOCUMENT_SCHEMA, records)

    result = remove_duplicate_lines(input_df)

    assert result.columns == [*input_df.columns, "lines_removed"]
    assert rows(result, "doc_id", "text", "lines_removed", "cuts") == [
        (*expected, "extra")
        for expected in [
            *((None, notice, 0), (1, f"first\n{notice}\n\n", 1), (2, "\nsecond", 1)),
            *((3, "third", 1), (3, "third", 1), (4, "", 1), (5, None, 0), (6, "", 0)),
        ]
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(documents(spark, [])).isEmpty()
