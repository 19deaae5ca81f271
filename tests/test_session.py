import zipfile

import pytest
from pyspark.errors import AnalysisException

from custodia import session
from custodia.plans import rosters
from custodia.sources.tables import read_if_present


def test_package_zip_is_local_whatever_the_checkpoint_folder(monkeypatch):
    monkeypatch.setattr(session, "checkpoint_root", lambda spark: "hdfs://cluster/checkpoints")
    archive = session.package_archive()
    assert "hdfs" not in archive
    assert "custodia/session.py" in zipfile.ZipFile(archive).namelist()


def test_only_a_missing_table_counts_as_not_written(spark, tmp_path):
    assert read_if_present(spark, "a long", f"{tmp_path}/none") is None
    with pytest.raises(AnalysisException):
        read_if_present(spark, "a long, a string", f"{tmp_path}")


def test_roster_parses_intake_pages_only(spark, data_dir):
    plan = rosters.active_roster(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    parsed = plan[plan.index("ArrowEvalPython"):]
    assert "source" in parsed[: parsed.index("FileScan")] and "intake" in parsed[: parsed.index("FileScan")]
