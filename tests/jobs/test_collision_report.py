"""Tests for collision reporting with length-limited pseudonyms. All PII is synthetic."""

from tests.support.samples import SECRET, create_text_df
from understudy.functions import notes
from understudy.jobs.database import anonymize_database
from understudy.jobs.settings import Settings
from understudy.sources.database import Database
from understudy.sources.lexicon import Lexicon


def test_originals_and_collisions_are_counted_in_one_pass(spark, calls_of, tmp_path):
    lexicon = Lexicon(
        frozenset({("Ana", "given", "pt_PT"), ("Paz", "family", "pt_PT")})
    )
    people_df = create_text_df(spark, ["Eva Luz", "Rui Mar", "Eva Luz", None], "name")
    database = Database(
        {"people": people_df.selectExpr("*", "'eva@x.example' AS email")}
    )
    read_calls = calls_of(notes, "read_fingerprints")
    run = anonymize_database(
        database, f"{tmp_path}/out", Settings(SECRET, lexicon, max_length=40)
    )
    assert run.report["distinct_originals"] == {"name": 2, "email": 1, "phone": 0}
    assert run.report["colliding_originals"] == {"name": 2, "email": 0, "phone": 0}
    assert len(read_calls) == 1
