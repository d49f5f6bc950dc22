"""Stored findings equal those of a full run, whatever changed and wherever a run stopped."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from noonguard import session
from noonguard.config import RunSettings, Thresholds, profile_thresholds
from noonguard.operators import kpis, validation
from noonguard.operators.validation import validate
from noonguard.plans import archive as plans
from noonguard.plans import incremental
from noonguard.session import broadcast_if_fits, shared_dir
from noonguard.sources.tables import load_archive
from noonguard.streaming.landing import replay, validate_landing

AS_OF = dt.date(2025, 12, 30)


@pytest.fixture(scope="module")
def archive(spark, small_archive):
    return load_archive(spark, small_archive)


def rows(findings):
    return sorted(map(str, findings.collect()))


def test_a_stop_and_new_thresholds(spark, archive, tmp_path, monkeypatch):
    settings, store = RunSettings(Thresholds.of(), AS_OF), str(tmp_path)
    early = archive.restrict_files(archive.report_files.where(F.col("landed_at") < F.lit(dt.datetime(2025, 1, 1))))
    first = rows(incremental.revalidate(early, settings, store))
    validated = []

    def stopped(archive, settings, files):
        validated.append(files.count())
        found = validate(archive, settings, files)
        found.findings.withColumn("run", F.lit("stopped")).write.mode("append").partitionBy("run").parquet(f"{store}/findings")
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "validate", stopped)
        with pytest.raises(InterruptedError):
            incremental.revalidate(archive, settings, store)
    assert rows(incremental.stored_findings(spark, store)) == first
    full = rows(validate(archive, settings).findings)
    assert rows(incremental.revalidate(archive, settings, store)) == full
    assert 0 < validated[0] < archive.report_files.count()
    other = RunSettings(Thresholds.of({"slip_max": 0.1}), AS_OF)
    assert rows(incremental.revalidate(archive, other, store)) == rows(validate(archive, other).findings) != full


def test_sums_of_files_add_up_to_a_full_run(spark, archive, tmp_path):
    settings, store = RunSettings(Thresholds.of(), AS_OF), str(tmp_path)
    early = archive.restrict_files(archive.report_files.where(F.col("landed_at") < F.lit(dt.datetime(2025, 3, 1))))
    for part in (early, archive):
        incremental.revalidate(part, settings, store)
        scores = kpis.report_scores(validate(part, settings).evaluated)
        assert rows(incremental.stored_daily_kpis(spark, store)) == rows(kpis.daily_kpis(scores))
        assert rows(incremental.stored_vessel_summary(spark, store)) == rows(kpis.vessel_summary(scores))


def test_turns_without_files_or_findings(spark, archive, tmp_path):
    settings, store = RunSettings(Thresholds.of(), AS_OF), str(tmp_path)
    unreadable = archive.report_files.withColumn("sheet_name", F.lit(None).cast("string"))
    assert rows(incremental.revalidate(archive.restrict_files(unreadable), settings, store)) == []
    found = rows(incremental.revalidate(archive, settings, store))
    assert found == rows(validate(archive, settings).findings) != []
    assert rows(incremental.revalidate(archive.restrict_files(unreadable), settings, store)) == []
    assert rows(incremental.revalidate(archive, settings, store)) == found


def test_a_file_that_lands_again_unchanged_is_not_validated_again(spark, archive, tmp_path, monkeypatch):
    settings, store = RunSettings(Thresholds.of(), AS_OF), str(tmp_path)
    found = incremental.revalidate(archive, settings, store)
    some = found.first()
    again = archive.report_files.where(F.col("file_id") == some.file_id).withColumns(
        {"file_id": F.lit(7).cast("bigint"), "landed_at": F.lit(dt.datetime(2026, 1, 1))})
    validated = []
    monkeypatch.setattr(incremental, "validate", lambda *given: validated.append(given[2].count()) or validate(*given))
    landed = archive.restrict_files(archive.report_files.union(again))
    expected = rows(found.withColumn("file_id", F.when(F.col("file_id") == some.file_id, 7).otherwise(F.col("file_id"))))
    assert rows(incremental.revalidate(landed, settings, store)) == expected and validated == [0]


def test_only_rows_of_changed_files_are_read(archive, capsys):
    few = archive.report_files.orderBy("file_id").limit(2)
    archive.rows_of(few).noon_reports.explain()
    assert "PushedFilters: [In(file_id" in capsys.readouterr().out


def test_a_second_query_validates_nothing(spark, small_archive, monkeypatch):
    first = rows(plans.findings(spark, small_archive))
    monkeypatch.setattr(validation, "validate", None)
    assert rows(plans.findings(spark, small_archive)) == first
    assert plans.daily_kpis(spark, small_archive).count() > 0


def test_run_folders_are_removed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "_run_dirs", [])
    monkeypatch.setattr(session, "shared_dir", lambda spark: str(tmp_path))
    table = session.write_table(spark.range(3), f"{session.run_dir(spark, 'job')}/table")
    assert table.count() == 3 and list(tmp_path.rglob("*.parquet"))
    session.remove_run_dirs(spark)
    assert not list(tmp_path.rglob("*.parquet"))


def test_a_stream_that_starts_with_unreadable_files(archive, tmp_path):
    settings, landing, store = RunSettings(Thresholds.of(), AS_OF), str(tmp_path / "landing"), str(tmp_path / "store")
    replay(archive.report_files.withColumn("sheet_name", F.lit(None).cast("string")).limit(2), landing, [])
    assert validate_landing(archive, settings, landing, store).count() == 0


def test_stream_goes_on_after_a_stop(archive, tmp_path):
    settings, landing, store = RunSettings(Thresholds.of(), AS_OF), str(tmp_path / "landing"), str(tmp_path / "store")
    cut = F.lit(dt.datetime(2025, 3, 1))
    replay(archive.report_files.where(F.col("landed_at") < cut), landing, [])
    validate_landing(archive, settings, landing, store)
    replay(archive.report_files.where(F.col("landed_at") >= cut), landing, [])
    assert rows(validate_landing(archive, settings, landing, store)) == rows(validate(archive, settings).findings)


def test_unknown_thresholds_are_errors(spark):
    profiles = spark.createDataFrame([("default", "slip_max", 0.2), ("typo", "slip_maxx", 0.3), ("half", "date_max_days_ahead", 1.5)],
                                     "profile string, config_key string, value double")
    for name, error in (("typo", KeyError), ("missing", KeyError), ("half", ValueError)):
        with pytest.raises(error):
            profile_thresholds(profiles, name)
    assert profile_thresholds(profiles)["slip_max"] == 0.2


def test_a_cluster_without_a_shared_folder_is_an_error():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError, match="share"):
        shared_dir(Session)


def test_joins_hold_only_small_tables_whole(spark):
    rows, files = spark.range(40), spark.range(5)
    for most, kind in ((5, "BroadcastHashJoin"), (4, "SortMergeJoin")):
        plan = rows.join(broadcast_if_fits(files, most), "id")._jdf.queryExecution().executedPlan().toString()
        assert [name for name in ("BroadcastHashJoin", "SortMergeJoin") if name in plan] == [kind]
