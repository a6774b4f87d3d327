"""On a large corpus no lookup fits a broadcast. Joining them by shuffle must change no result."""

from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from rotorline import workspace
from rotorline.llm import jobs

JOBS = (
    corpus_pipeline.run,
    jobs.fuzzy_line_dedup,
    jobs.secret_scan,
    jobs.substring_dedup,
    jobs.toxicity_scores,
)


def test_results_do_not_depend_on_broadcasts(spark, odd_corpus, monkeypatch):
    def run_all(session) -> dict[str, list]:
        with ThreadPoolExecutor() as pool:
            results = pool.map(lambda job: job(session, odd_corpus).collect(), JOBS)
            return {
                job.__name__: sorted(rows, key=repr) for job, rows in zip(JOBS, results)
            }

    expected = run_all(spark)
    assert all(expected.values())

    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 0)
    shuffling = spark.newSession()
    shuffling.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert run_all(shuffling) == expected
