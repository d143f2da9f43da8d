import pytest


@pytest.fixture
def without_python_workers(spark, monkeypatch) -> None:
    """Fail any Spark task that needs a Python worker."""
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
