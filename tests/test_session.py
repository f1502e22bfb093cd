"""Session settings that jobs change for a moment."""

from concurrent.futures import ThreadPoolExecutor

from linkrank.session import cut_lineage


def test_concurrent_lineage_cuts_leave_adaptive_execution_on(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(lambda n: cut_lineage(spark.range(n).repartition(3)).count(), range(12)))
    assert counts == list(range(12))
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_a_site_run_restarts_after_any_iteration(spark):
    from linkrank.plans.site import site_rank_restart
    from tests.conftest import data_dir

    reports = [{(r.title, round(r.rank, 12)) for r in site_rank_restart(spark, data_dir("sf0.001"), k).collect()} for k in (0, 3)]
    assert reports[0] == reports[1] and reports[0]
