"""Test that a run's writes do not use generated methods too large for the JVM to JIT-compile."""

from fedstar.queries.loads import create_initial_load
from fedstar.sources import store

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_run_sets_huge_method_limit_and_restores_session_config(
    spark, small_dir, monkeypatch
):
    original_limit = spark.conf.get(HUGE_METHOD_LIMIT_KEY)
    observed_limits = []

    def write_parquet_spy(df, *args, original_write=store.write_parquet):
        observed_limits.append(spark.conf.get(HUGE_METHOD_LIMIT_KEY))
        original_write(df, *args)

    monkeypatch.setattr(store, "write_parquet", write_parquet_spy)
    create_initial_load(spark, small_dir).save("dim_gender")
    create_initial_load(spark, small_dir).attempt(["dim_gender"])
    assert (
        observed_limits == ["8000", "8000"]
        and spark.conf.get(HUGE_METHOD_LIMIT_KEY) == original_limit
    )
