"""Current-state merges: the latest landing wins, and a second merge updates in place."""

from reviewyard.operators.bronze import bronze_rows
from reviewyard.operators.current_state import (
    BUSINESS_STATE, CurrentStateTable, present,
)
from reviewyard.operators.silver import silver_business

from conftest import make_landing


def _rows(spark, landings):
    landing = make_landing(spark, landings)
    raw = bronze_rows(landing.feed_files("business"), landing.feed_lines("business"), None)
    return silver_business(raw, keep_source=True).withColumnRenamed(
        "stars", "current_stars").withColumnRenamed("review_count", "current_review_count")


def test_latest_landing_wins_and_repeats_change_nothing(spark, scratch):
    rows = _rows(spark, [
        ("business", "business/a.json", "k1", 1, ['{"business_id":"b1","stars":3.0}',
                                                    '{"business_id":"b1","stars":3.5}']),
        ("business", "business/b.json", "k2", 5, ['{"business_id":"b2","stars":2.0}']),
        ("business", "business/c.json", "k3", 9, ['{"business_id":"b1","stars":4.0}',
                                                    '{"business_id":"b3","stars":5.0}',
                                                    '{"business_id":null,"stars":1.0}']),
    ])
    first = rows.where("_source_file != 'business/c.json'")
    state = CurrentStateTable(spark, f"{scratch}/state", "business_id", BUSINESS_STATE)
    merged = present(state.merge(first), "business_id", BUSINESS_STATE)
    got = {r.business_id: (float(r.current_stars), r.versions, r.source_line_no) for r in merged.collect()}
    assert got == {"b1": (3.5, 2, 2), "b2": (2.0, 1, 1)}

    again = state.merge(first)
    assert {r.business_id: r.versions for r in again.collect()} == {"b1": 2, "b2": 1}

    # All rows are passed once more; only those of the new file count.
    merged = present(state.merge(rows), "business_id", BUSINESS_STATE)
    got = {r.business_id: (float(r.current_stars), r.versions) for r in merged.collect()}
    assert got == {"b1": (4.0, 3), "b2": (2.0, 1), "b3": (5.0, 1)}
    assert merged.count() == merged.select("business_id").distinct().count()
