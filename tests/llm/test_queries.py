"""Tests that compare the built-in reports with their reference SQL definitions."""

import random

import pytest

from kerbflow.llm import __main__ as command_line
from kerbflow.llm import queries
from kerbflow.sql_definitions import get_definition
from tests.llm.support import run_corpus_sql, random_text, write_corpus
from tests.support.results import assert_same_rows, collect_sorted


@pytest.fixture(scope="module")
def corpora(spark, folders, tmp_path_factory):
    """Return paths to the recorded corpus and a synthetic one built from random text fragments."""
    rng = random.Random(0)
    phrases = [
        random_text(n, rng.choice([1, 4, 15, 30]), "abÉé😀Z7") for n in range(25)
    ]
    fragments = [
        *phrases,
        *map(str.upper, phrases),
        *["\n"] * 40,
        " ",
        "\r\n",
        "\x0b",
        " ",
        "|",
        ", ",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)),
    ]
    synthetic_dir = write_corpus(
        tmp_path_factory.mktemp("pieced"),
        documents=[
            (n, text, None, rng.choice(["a", None])) for n, text in enumerate(texts)
        ],
        benchmark=[(n * 4, text) for n, text in enumerate([*phrases[:8], None, "..."])],
    )
    return {"recorded": folders["medium"], "pieced": synthetic_dir}


@pytest.mark.parametrize("corpus", ["recorded", "pieced"])
@pytest.mark.parametrize(
    "name", ["quality_verdicts", "deduplicated_lines", "benchmark_overlap"]
)
def test_report_matches_reference_sql(spark, corpora, corpus, name):
    actual = collect_sorted(getattr(queries, name)(spark, corpora[corpus]))
    assert_same_rows(actual, run_corpus_sql(corpora[corpus], get_definition(name)))


def test_source_mix_is_within_half_a_document_of_each_target(spark, folders):
    plan = queries.source_mix(spark, folders["medium"]).toPandas()
    by_source = plan.groupby("source")
    assert by_source["target"].first().sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (by_source["source_size"].first() == by_source["size"].sum()).all()
    abs_error = abs(by_source["taken"].sum() - by_source["target"].first())
    assert (abs_error <= by_source["size"].max() / 2).all()
    assert (plan["taken"] <= 2 * plan["size"]).all()


def test_cli_saves_report(spark, folders, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["licence_findings", "--data", folders["small"], "--save", f"{tmp_path}/out"]
    )
    [(document_count,)] = run_corpus_sql(
        folders["small"], "SELECT count(*) FROM documents"
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == document_count
