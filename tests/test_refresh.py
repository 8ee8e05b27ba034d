"""Streams over a growing listing of landings."""

from reviewyard.plans.build import Warehouse
from reviewyard.sources.landing import FEEDS
from reviewyard.streaming.refresh import Refresh
from reviewyard.streaming.sources import CATCH_UP_BATCHES, LANDING_SCHEMA, landing_stream, table_lines

from conftest import make_landing


def test_replaced_feed_is_loaded_again(spark, scratch):
    landing = make_landing(spark, [
        ("business", "business/a.json", "k1", None, ['{"business_id":"b1"}']),
        ("users", "users/a.json", "k2", None, ['{"user_id":"u1"}', '{"user_id":"u2"}']),
        ("reviews", "reviews/a.json", "k3", None, ['{"review_id":"r1"}', "{bad", '{"review_id":"r2"}']),
        ("reviews", "reviews/b.json", "k4", None, ['{"review_id":"r3"}']),
    ])
    landing.files.select(*LANDING_SCHEMA.fieldNames()).write.parquet(f"{scratch}/listing")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    refresh = Refresh(warehouse, f"{scratch}/listing", {feed: table_lines(landing.feed_lines(feed)) for feed in FEEDS})

    def counts():
        return {feed: warehouse.raw[feed].table().count() for feed in FEEDS}

    refresh.catch_up_raw()
    full = counts()
    assert full == {"business": 1, "users": 2, "reviews": 3}
    warehouse.raw["reviews"].replace()
    assert counts() == {**full, "reviews": 0}
    refresh.catch_up_raw()
    assert counts() == full


def test_long_listings_take_few_micro_batches(spark, scratch):
    rows = [(i, f"reviews/{i}.json", "reviews", 1, None, str(i)) for i in range(40)]
    files = spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1)
    files.write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/listing")
    seen = []
    (landing_stream(spark, f"{scratch}/listing").writeStream.foreachBatch(
        lambda batch, _: seen.append([x.file_id for x in batch.collect()]))
     .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    assert sorted(sum(seen, [])) == list(range(40))
    assert 1 < len(seen) <= CATCH_UP_BATCHES


def test_a_load_of_one_file_takes_few_tasks(spark, scratch):
    """Pending landings don't fill the partitions of a large shuffle."""
    landing = make_landing(spark, [("reviews", "reviews/a.json", "k", None, ['{"review_id":"r1"}'])])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    spark.sparkContext.setJobGroup("one file", "")
    try:
        Warehouse(spark, scratch).raw["reviews"].load(landing.feed_files("reviews"), landing.feed_lines("reviews"))
        status = spark.sparkContext.statusTracker()
        stages = {x for job in status.getJobIdsForGroup("one file") for x in status.getJobInfo(job).stageIds}
        assert 0 < sum(info.numTasks for x in stages if (info := status.getStageInfo(x))) < 150
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
