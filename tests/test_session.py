"""Jobs give the same answers whatever session they are handed."""

from ledgerkit import queries as q
from ledgerkit.session import checkpoint_dir, scale_settings

from parity import rows_of


def test_jobs_pin_utc_on_the_given_session(spark, sf001):
    utc = rows_of(q.hourly_activity(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        again = rows_of(q.hourly_activity(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert again == utc
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_checkpoint_folder_comes_from_the_session(spark):
    assert checkpoint_dir(spark)


def test_scale_settings_size_partitions():
    conf = scale_settings(100 * 1024 ** 4)
    assert int(conf["spark.sql.shuffle.partitions"]) >= 400_000
    assert conf["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)
