"""Tests for the built-in text jobs against their reference SQL, and for their CLI."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from starloom.llm import cli, jobs, sql
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, replace_random_words
from tests.support import assert_matches_sql, sample_folder

REFERENCE_SQL = {
    jobs.repeats: sql.REPEATS_SQL,
    jobs.near_duplicates: sql.NEAR_DUPLICATES_SQL,
}


@pytest.fixture
def odd_folder(tmp_path) -> str:
    """Write a synthetic chain of near-duplicates plus two copies of each edge-case text."""
    rng = Random(15)
    texts = [generate_text(rng, 150)]
    for _ in range(20):
        texts.append(replace_random_words(rng, texts[-1], rng.choice([1, 2, 4])))
    texts += 2 * EDGE_CASE_TEXTS[:-1]
    rng.shuffle(texts)
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    return str(tmp_path)


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql_on_sample_data(spark, job):
    data_dir = sample_folder("sf0.01")
    assert_matches_sql(job(spark, data_dir), REFERENCE_SQL[job], data_dir)


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql_on_edge_cases(spark, odd_folder, job):
    assert_matches_sql(job(spark, odd_folder), REFERENCE_SQL[job], odd_folder)


def test_cli_writes_output_and_refuses_to_overwrite(spark, odd_folder, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    argv = ["repeats", odd_folder, f"{odd_folder}/result"]
    cli.main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(argv)
    assert_matches_sql(spark.read.parquet(argv[-1]), sql.REPEATS_SQL, odd_folder)


def test_cli_help_describes_every_job(capsys):
    for argv in (["--help"], *([name, "--help"] for name in cli.JOBS)):
        with pytest.raises(SystemExit, match="0"):
            cli.main(argv)
    help_text = " ".join(capsys.readouterr().out.split())
    assert all(help_text.count(job.__doc__) == 2 for job in cli.JOBS.values())
