import pytest


@pytest.fixture
def without_python(spark, monkeypatch):
    """Fail the test if it writes a DataFrame whose plan runs Python on the executors."""
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def check_plan_and_write(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
        )
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(check_plan_and_write))
