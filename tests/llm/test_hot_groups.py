"""Skew join tests: a hot key with a third of all rows is split across tasks without broadcasts."""

import pytest

from farehouse.llm import components, near_dedup, warc

HOT_KEY = "if(id % 3 = 0, 0, id)"


@pytest.fixture(scope="module")
def ids(spark):
    """Return an ID range in a session with auto-broadcast off and kilobyte-scale AQE thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    return session.range(30_000, numPartitions=4)


def collect_and_assert_skew_join(df):
    """Collect the rows and assert that the executed plan split a skewed partition."""
    rows = df.collect()
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    return rows


def test_pair_with_bucket_leaders_handles_skewed_bucket(ids):
    nodes = ids.selectExpr("id AS node", "1 AS size", f"array({HOT_KEY}) AS buckets")
    assert [
        row.leader
        for row in collect_and_assert_skew_join(
            near_dedup._pair_with_bucket_leaders(nodes)
        )
    ] == [0] * 9_999


def test_filter_mixed_buckets_handles_skewed_bucket(ids):
    members = ids.selectExpr("id AS component", "1 AS size", f"{HOT_KEY} AS bucket")
    assert (
        len(collect_and_assert_skew_join(near_dedup._filter_mixed_buckets(members)))
        == 10_000
    )


def test_large_star_links_children_of_hot_node_to_its_parent(ids):
    edges = ids.selectExpr(
        "id AS node", "if(id % 3 = 0 AND id > 0, 0, id - 1) AS parent"
    )
    parent_by_node = dict(collect_and_assert_skew_join(components._large_star(edges)))
    assert {parent_by_node[node] for node in range(3, 30_000, 3)} == {-1}


def test_small_star_links_parents_of_hot_node_to_min_parent(ids):
    edges = ids.selectExpr(f"{HOT_KEY} AS node", "id - 30000 AS parent")
    parent_by_node = dict(collect_and_assert_skew_join(components._small_star(edges)))
    assert {parent_by_node[node] for node in range(-29_997, 1, 3)} == {-30_000}


def test_mark_revisits_handles_skewed_payload(ids):
    pages = ids.selectExpr(
        "id AS page_id", "string(id) AS url", f"string({HOT_KEY}) AS html"
    )
    rows = collect_and_assert_skew_join(warc._mark_revisits(pages, min_revisit_bytes=0))
    assert [row.refers_to for row in rows if row.refers_to is not None] == [0] * 9_999
