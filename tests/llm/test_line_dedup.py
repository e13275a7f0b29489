from bursalens.llm import id_filter
from bursalens.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpus import EDGE_CASE_ROWS, corpus
from tests.samples import collect_sorted_rows

DUPLICATE_LINE = "Twenty code points 😀"


def run_line_dedup(docs_df, **options):
    return collect_sorted_rows(
        apply_bitmaps(docs_df, build_keep_bitmaps(docs_df, **options))
    )


def test_removes_long_lines_shared_by_three_documents_except_from_highest_id(spark):
    short_line = DUPLICATE_LINE[1:]
    two_doc_line = "this line is in two documents"
    accented_line = "ÉÉ accents keep their case"
    rows = [
        (
            1,
            f"\t{DUPLICATE_LINE.upper()}\r\n{DUPLICATE_LINE}\n{short_line}\n{two_doc_line}\n{two_doc_line}\n{DUPLICATE_LINE}\n{accented_line}",
        ),
        (2, f"{short_line}\n{accented_line}\n{DUPLICATE_LINE}\n"),
        (3, DUPLICATE_LINE),
        (
            4,
            f"{DUPLICATE_LINE}\n{short_line}\n{two_doc_line}\n{accented_line.lower()}\n{DUPLICATE_LINE}",
        ),
    ]
    docs_df = corpus(spark, rows)
    assert collect_sorted_rows(build_keep_bitmaps(docs_df), "doc_id", "flips") == [
        (1, [0, 2, 5, 6]),
        (2, [2, 3]),
        (3, [0, 1]),
    ]
    assert run_line_dedup(docs_df) == [
        (1, f"{short_line}\n{two_doc_line}\n{two_doc_line}\n{accented_line}", 7, 3),
        (2, f"{short_line}\n{accented_line}\n", 4, 1),
        (3, "", 1, 1),
        (*rows[3], 5, 0),
    ]


def test_splitting_skewed_line_keys_does_not_change_result(spark):
    repeated_text = "\n".join(
        ["a refrain that only two documents hold", DUPLICATE_LINE] * 20_000
    )
    docs_df = corpus(
        spark,
        [
            (0, repeated_text),
            (1, repeated_text),
            *[(n, f"own {n}\n{DUPLICATE_LINE}") for n in range(2, 300)],
        ],
    )
    actual = run_line_dedup(docs_df, slice_rows=7)
    assert [n_dropped for *_, n_dropped in actual] == [20_000] * 2 + [1] * 297 + [0]
    assert actual == run_line_dedup(docs_df, slice_rows=10**9)


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        EDGE_CASE_ROWS[-2],
        (None, DUPLICATE_LINE),
        (10, DUPLICATE_LINE),
        (11, DUPLICATE_LINE),
    ]
    docs_df = corpus(spark, rows)
    original_rows = collect_sorted_rows(docs_df, "doc_id", "text")
    assert run_line_dedup(docs_df) == [
        (n, text, (text or "").count("\n") + 1, 0) for n, text in original_rows
    ]

    duplicate_id_rows = [
        (1, f"a\n{DUPLICATE_LINE}"),
        (1, f"{DUPLICATE_LINE}\nb"),
        (2, DUPLICATE_LINE),
        (3, DUPLICATE_LINE),
    ]
    assert run_line_dedup(corpus(spark, duplicate_id_rows))[:2] == [
        (1, "a", 2, 1),
        (1, "b", 2, 1),
    ]
    assert run_line_dedup(corpus(spark, [])) == []


def test_id_filter_collisions_do_not_drop_unique_lines(spark, monkeypatch):
    monkeypatch.setattr(id_filter, "_WORDS", 1)
    rows = [
        (-(2**63), DUPLICATE_LINE),
        (-64, "own"),
        (-1, DUPLICATE_LINE),
        (0, None),
        (63, "own"),
        (2**63 - 1, DUPLICATE_LINE),
    ]
    assert [text for _, text, *_ in run_line_dedup(corpus(spark, rows))] == [
        "",
        "own",
        "",
        None,
        "own",
        DUPLICATE_LINE,
    ]
