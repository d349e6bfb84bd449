"""Tests for per-document quality metrics and per-host boilerplate removal."""

from pyspark.sql import functions as F

from kerbflow.llm.quality import MEASURES, QualityRules, assess_quality, filter_quality
from tests.llm.support import (
    DOCUMENT_WITH_SOURCE_SCHEMA,
    collect_by_id,
    random_text,
    table,
)


def test_metrics_match_hand_computed_values(spark):
    cases = {
        1: ("a b c x a b c", (7, 7, 0, 0, 6)),
        2: ("go go go go", (4, 8, 0, 0, 4)),
        3: ("x|y\n \nx|y\n \nx|y \n😀\x0b< >", (5, 13, 5, 1, 0)),
        4: ("one two", (2, 6, 0, 0, 0)),
        5: ("", (0, 0, 0, 0, 0)),
        6: (None, (0, 0, 0, 0, 0)),
    }
    docs = table(
        spark,
        [(n, text, "s") for n, (text, _) in cases.items()],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    actual = collect_by_id(assess_quality(docs), *MEASURES, "base_failed", "kept")
    assert actual == {n: (*metrics, True, False) for n, (_, metrics) in cases.items()}


def test_thresholds_are_inclusive(spark):
    repeated = f"{random_text('p', 25)} gap {random_text('p', 25)}"
    texts = [
        random_text(0, 49),
        random_text(1, 50),
        f"{repeated} {random_text(2, 49)}",
        f"{repeated} {random_text(3, 48)}",
    ]
    docs = table(
        spark,
        [(n, text, "s") for n, text in enumerate(texts)],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    assert collect_by_id(assess_quality(docs), "kept") == {
        0: False,
        1: True,
        2: True,
        3: False,
    }


def test_removes_host_boilerplate_and_drops_documents_left_too_short(spark):
    menu = random_text("menu", 40)
    rows = [
        (n, f"{menu}\n{random_text(n, 60)}\nPage  {n * 7} of 90", None)
        for n in range(3)
    ]
    rows += [(3, f"{menu.upper()}\n{random_text(3, 15)}\npage 1 of 2", None)]
    rows += [(4, f"{menu}\n{random_text(4, 15)}", "other host")]
    retained = collect_by_id(
        filter_quality(table(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA)), "text"
    )
    assert retained == {
        0: random_text(0, 60),
        1: random_text(1, 60),
        2: random_text(2, 60),
        4: rows[4][1],
    }


def test_duplicate_documents_and_rare_lines_are_not_boilerplate(spark):
    rows = [(n // 2, random_text("copy", 60), "https://a.example/x") for n in range(12)]
    footers = ["footer"] * 4 + [""] * 16
    rows += [
        (n, f"{random_text(n, 60)}\n{footer}", "https://b.example/")
        for n, footer in enumerate(footers)
    ]
    host = F.parse_url("source", F.lit("HOST"))
    result = assess_quality(
        table(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA),
        host,
        QualityRules(max_line_share=0.2),
    )
    assert result.filter(
        "kept AND n_removed_lines = 0 AND clean_text = text"
    ).count() == len(rows)


def test_removes_template_despite_low_share_of_large_host(spark):
    shared_lines = (
        [random_text("template", 60)] * 20
        + [random_text("quotation", 60)] * 19
        + [""] * 2500
    )
    rows = [
        (n, f"{line}\n{random_text(n, 5)}", "s") for n, line in enumerate(shared_lines)
    ]
    actual = collect_by_id(
        assess_quality(table(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA)),
        "n_removed_lines",
        "kept",
    )
    assert [actual[n] for n in range(39)] == [(1, False)] * 20 + [(0, True)] * 19


def test_long_text_is_measured_without_truncation(spark):
    docs = table(
        spark,
        [(1, f"{random_text('long', 100_000)}\n" * 2, "s")],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    assert collect_by_id(assess_quality(docs), "n_repeat_words", "n_dup_lines") == {
        1: (200_000, 1)
    }
