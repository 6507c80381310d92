import pytest
from tessera.plans import loading


def test_loads_are_repeatable(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = loading.load_tickets(spark, folder).collect()
    second = loading.load_tickets(spark, folder).collect()
    assert sorted(first) == sorted(second)
    ids = sorted(r.ticket_id for r in first)
    assert ids == list(range(1, len(ids) + 1))


def test_full_reload_reruns_identically(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    once = sorted(loading.full_reload_gallery(spark, folder).collect())
    twice = sorted(loading.full_reload_gallery(spark, folder).collect())
    assert once == twice and len(once) == 11


def test_more_runs_of_an_incremental_load_add_only_commits(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    cuts = loading.monthly_cutoffs(spark.read.parquet(f"{folder}/tickets.parquet"))

    def jobs(cutoffs):
        group = f"runs-{len(cutoffs)}"
        spark.sparkContext.setJobGroup(group, "incremental load")
        loading.incremental_ticket_load(spark, folder, cutoffs=cutoffs)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(cuts) - jobs(cuts[-1:]) <= 4 * len(cuts)
