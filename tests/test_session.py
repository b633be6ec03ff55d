"""Settings that jobs apply to their session."""

from __future__ import annotations

from penscore.session import apply_job_conf

JOINED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_jobs_bound_the_shuffled_input_of_a_task(spark):
    fresh, tuned = spark.newSession(), spark.newSession()
    tuned.conf.set(JOINED, "3m")
    for session in (fresh, tuned):
        apply_job_conf(session)
    assert (fresh.conf.get(JOINED), tuned.conf.get(JOINED)) == ("8m", "3m")


def test_jobs_bound_the_files_read_by_a_task(spark):
    session = spark.newSession()
    apply_job_conf(session)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
