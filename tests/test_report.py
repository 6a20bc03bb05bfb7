"""The report suite writes every report to its own folder and lists it in the manifest."""

from __future__ import annotations

from tallyframe.plans import ratings
from tallyframe.plans.report import REPORTS, run_reports

from conftest import assert_rows_match, data_dir, duck_rows


def test_report_suite_writes_every_report(spark, tmp_path):
    folder = data_dir("odd")
    manifest = {r.report: r for r in run_reports(spark, folder, str(tmp_path / "reports")).collect()}
    assert set(manifest) == set(REPORTS)
    for name, row in manifest.items():
        assert spark.read.parquet(row.path).count() == row.n_rows, name
    histogram = spark.read.parquet(manifest["rating_histogram"].path).collect()
    assert_rows_match(histogram, duck_rows(folder, ratings.RATING_HISTOGRAM_SQL))
    assert manifest["line_count"].n_rows == 1
