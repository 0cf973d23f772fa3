"""Physical plans: no cartesian products or Python in the core chain, partial aggregation
for the dedup, filters pushed to the Parquet scan of the fact."""

from __future__ import annotations

from gamelens.jobs import model


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_chain_is_jvm_only(spark, small):
    plan = _plan(model.mart(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan


def test_dedup_aggregates_before_shuffle(spark, small):
    plan = _plan(model.staged_reviews(spark, small))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_mart_never_reads_review_text(spark, small):
    plan = _plan(model.mart(spark, small))
    schemas = [part.split("]", 1)[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and not any("review:" in s for s in schemas)


def test_prefix_dedup_matches_full_dedup(spark, small):
    keep = ("voted_up", "timestamp_created")
    slim = model.staged_reviews(spark, small, keep=keep).select(
        "steamid", "appid", *keep)
    full = model.staged_reviews(spark, small).select("steamid", "appid", *keep)
    assert slim.exceptAll(full).count() == 0 and full.exceptAll(slim).count() == 0


def test_null_appids_spread_when_join_shuffles(spark, small):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        plan = _plan(model.mart(spark, small))
        joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
        assert joins and all("_salt" in line for line in joins)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
