import pytest

from shelftrace.session import cached, run_concurrently, default_settings


def test_default_settings_preserve_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with pytest.raises(KeyError), default_settings(
        spark, {configured_key: "UTC", unset_key: "7"}
    ):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "America/Toronto",
            "7",
        )
        raise KeyError
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "America/Toronto",
        None,
    )


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    results = []

    def divide(divisor: int) -> None:
        results.append(6 // divisor)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, divide, [0, 1, 2, 3])
    assert sorted(results) == [2, 3, 6]


def test_concurrent_actions_inherit_caller_scheduler_pool(spark):
    sc = spark.sparkContext
    pool_key = "spark.scheduler.pool"
    sc.setLocalProperty(pool_key, "nightly")
    try:
        assert run_concurrently(spark, sc.getLocalProperty, [pool_key]) == {
            pool_key: "nightly"
        }
    finally:
        sc.setLocalProperty(pool_key, None)


def test_cached_dataframe_is_unpersisted_on_exit(spark):
    with cached(spark.range(3)) as df:
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk
