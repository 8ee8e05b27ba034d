"""Physical plans: built-in expressions only, no shuffle in layer transforms, bounded broadcasts."""

from reviewyard.plans import jobs, reports
from reviewyard.plans.build import LayerPlans


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_layers_have_no_python_and_no_shuffle(spark, data_dir):
    p = LayerPlans.from_folder(spark, f"{data_dir}/sf0.001")
    for df in (p.silver_review(), p.fact_review(), p.dim_user(), p.dim_business()):
        plan = _plan(df)
        assert "Python" not in plan
        assert plan.count("parseJson") == 1
        # The only shuffle picks the first arrival of each landed file (one row per file).
        shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert all("hashpartitioning(path" in line for line in shuffles)


def test_calendar_joins_broadcast(spark, data_dir):
    p = LayerPlans.from_folder(spark, f"{data_dir}/sf0.001")
    plan = _plan(reports.quarterly_review_trends(p.fact_review(), p.dim_date()))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_reports_prune_columns(spark, data_dir):
    df = jobs.top_rated_businesses(spark, f"{data_dir}/sf0.001")
    scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line]
    lines_scan = [s for s in scans if "business_lines" in s]
    assert lines_scan and all("line_id" not in s for s in lines_scan)
    listing = [s for s in scans if "landed_files" in s]
    assert listing and all("size_bytes" not in s for s in listing)


def test_top_k_per_category_limits_before_shuffle(spark, data_dir):
    plan = _plan(jobs.category_top_businesses(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_praise_words_are_counted_per_category(spark, data_dir):
    """Counts per business would fill the memory of tasks, as nearly every word of a text is new to its business."""
    frame = jobs.category_praise_words(spark, f"{data_dir}/sf0.001")
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    keys = [line.split("Aggregate [")[1].split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    words = [x for x in keys if "word#" in x]
    assert words and all("primary_category#" in x and "business_id#" not in x for x in words)


def test_raw_text_is_never_shuffled(spark, data_dir):
    """Even if no table can be broadcast, only the columns that a report reads move."""
    p = LayerPlans.from_folder(spark, f"{data_dir}/sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        frames = [reports.quarterly_review_trends(p.fact_review(), p.dim_date()), reports.top_rated_businesses(p.dim_business()),
                  reports.user_engagement_by_tenure(p.dim_user()), reports.elite_user_comparison(p.dim_user()),
                  reports.weekend_review_patterns(p.fact_review(), p.dim_date()), reports.quarterly_review_volume(p.fact_review())]
        moved = set()
        for frame in frames:
            nodes = [frame._jdf.queryExecution().executedPlan()]
            while nodes:
                node = nodes.pop()
                if "Exchange" in node.nodeName():
                    moved |= {node.output().apply(i).name() for i in range(node.output().length())}
                nodes += [node.children().apply(i) for i in range(node.children().length())]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "_stg_file_id" in moved
    assert not moved & {"raw", "_wrapped", "raw_data", "review_text"}
