"""Issue-tracker report and summaries against DuckDB SQL, plus hand-built cases."""


import pytest

from rentalytics import queries as q
from rentalytics.config import ReportConfig
from rentalytics.plans import issues as iss
from rentalytics.plans import report_sql as ref
from rentalytics.sources.tables import SCHEMAS
from tests.conftest import assert_same

CASES = [
    (q.issue_status_report, ref.ISSUE_STATUS_REPORT_SQL),
    (q.issue_column_profile, ref.ISSUE_COLUMN_PROFILE_SQL),
    (q.issue_backlog_by_region, ref.ISSUE_BACKLOG_BY_REGION_SQL),
    (q.issue_resolution_days, ref.ISSUE_RESOLUTION_DAYS_SQL),
    (q.issue_weekly_flow, ref.ISSUE_WEEKLY_FLOW_SQL),
    (q.issue_type_mix_by_region, ref.ISSUE_TYPE_MIX_BY_REGION_SQL),
    (q.issue_export_validation, ref.ISSUE_EXPORT_VALIDATION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf001, duck001, fn, sql):
    assert_same(fn(spark, sf001), duck001, ref.render_issues(sql, q.DEFAULT))


def test_unmapped_values(spark, sf001, duck001):
    assert_same(q.unmapped_issue_values(spark, sf001), duck001, ref.render_unmapped(q.DEFAULT))


def _issues(spark, rows):
    full = [dict(issue_key=None, security_level=None, issue_type="Bug", summary="s", reporter="u",
                 status="New", priority=None, created="2021-09-01 10:00", updated="", labels=None,
                 description=None) | r for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in SCHEMAS["issues"].fields) for r in full],
                                 SCHEMAS["issues"])


def test_key_order_and_dates(spark):
    rows = [
        dict(issue_key="TASK-10", status="Closed", updated="2021-09-05 10:11"),
        dict(issue_key="TASK-2", status="New", updated="2021-09-05 10:11"),
        dict(issue_key="TASK-3", status="Blocked", updated="2021-09-05 10:11"),
        dict(issue_key="TASK-", status="Done", created="31/12/2021 10:00", updated="2021-09-05 10:11"),
    ]
    out = iss.issue_status_report(_issues(spark, rows), ReportConfig()).orderBy("row_no").collect()
    assert [(r.row_no, r.id) for r in out] == [(1, "TASK-2"), (2, "TASK-3"), (3, "TASK-10"), (4, "TASK-")]
    assert (out[2].status, out[2].resolved_date, out[2].reported_date) == ("Done", "05-Sep-2021", "01-Sep-2021")
    assert (out[0].status, out[0].resolved_date) == ("In review", None)
    assert (out[1].status, out[1].resolved_date) == ("Blocked", None)
    assert (out[3].reported_date, out[3].resolved_date) == (None, "05-Sep-2021")


def test_numbering_is_gap_free_across_partitions(spark):
    rows = [dict(issue_key=f"TASK-{i}", summary=str(i % 7)) for i in range(500)]
    rows += [dict(issue_key="TASK-7", summary="6")]  # a repeated key with another summary
    df = _issues(spark, rows).repartition(7)
    out = iss.issue_status_report(df, ReportConfig()).collect()
    assert sorted(r.row_no for r in out) == list(range(1, 502))
    by_no = {r.row_no: r.id for r in out}
    assert [by_no[i] for i in (1, 2, 8, 9, 10)] == ["TASK-0", "TASK-1", "TASK-7", "TASK-7", "TASK-8"]


def test_profile_ties_go_to_smallest_value(spark):
    rows = [dict(issue_key="TASK-1", reporter="b"), dict(issue_key="TASK-2", reporter="a"),
            dict(issue_key="TASK-3", reporter="b"), dict(issue_key="TASK-4", reporter="a")]
    prof = {r.column_name: r for r in iss.issue_column_profile(_issues(spark, rows), ReportConfig()).collect()}
    assert (prof["reporter"].top, prof["reporter"].freq, prof["reporter"].unique) == ("a", 2, 2)
    assert (prof["resolved_date"]["count"], prof["resolved_date"]["top"]) == (0, None)


def test_lower_median(spark):
    rows = [dict(issue_key=f"TASK-{i}", status="Done", created="2021-09-01 00:00",
                 updated=f"2021-09-{d:02d} 00:00") for i, d in enumerate([2, 5, 9, 30])]
    out = iss.issue_resolution_days(_issues(spark, rows), ReportConfig()).collect()[0]
    assert (out.done_issues, out.median_days, out.max_days, out.mean_days) == (4, 4, 29, 10.5)


def test_profile_of_an_empty_export(spark):
    prof = iss.issue_column_profile(_issues(spark, []), ReportConfig()).collect()
    assert sorted(r.column_name for r in prof) == sorted(iss.PROFILED_COLUMNS)
    assert all((r["count"], r["unique"], r["top"], r["freq"]) == (0, 0, None, None) for r in prof)


def test_maps_of_any_size_recode_alike(spark):
    rows = [dict(issue_key=f"TASK-{i}", reporter=f"user{i % 40}", status=("Closed", "New", "Blocked")[i % 3])
            for i in range(120)] + [dict(issue_key="TASK-999", reporter=None)]
    df = _issues(spark, rows)
    small = {f"user{i}": f"unit{i % 4}" for i in range(39)} | {"user5": None}
    large = dict(small, **{f"ghost{i}": "nobody" for i in range(300)})
    a = iss.issue_status_report(df, ReportConfig(reporter_map=small)).collect()
    b = iss.issue_status_report(df, ReportConfig(reporter_map=large)).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    assert {r.reporter for r in b} == {"unit0", "unit1", "unit2", "unit3", "user39", None}
    assert sum(r.reporter is None for r in b) == 4


def test_repeated_and_missing_headers(spark, tmp_path):
    from rentalytics.sources.issue_export import EXPORT_COLUMNS, read_issue_export

    headers = [*EXPORT_COLUMNS, "Status", "Labels", "Labels"]
    (tmp_path / "a.csv").write_text(",".join(headers) + "\n" + ",".join(f"v{i}" for i in range(len(headers))) + "\n")
    assert read_issue_export(spark, str(tmp_path / "a.csv")).first().status == "v5"
    (tmp_path / "b.csv").write_text("Issue key,Summary\nTASK-1,x\n")
    with pytest.raises(ValueError, match="Security Level"):
        read_issue_export(spark, str(tmp_path / "b.csv"))


def test_a_key_followed_by_a_line_break_is_reported(spark):
    df = _issues(spark, [dict(issue_key="TASK-1", created="2021-01-01 10:00", updated="2021-01-01 10:00"),
                         dict(issue_key="TASK-2\n", created="2021-01-01 10:00", updated="2021-01-01 10:00")])
    assert [r.issue_key for r in iss.issue_export_validation(df, ReportConfig()).collect()] == ["TASK-2\n"]


def test_report_of_an_empty_export(spark):
    assert iss.issue_status_report(_issues(spark, []), ReportConfig()).count() == 0


def test_an_open_quote_costs_one_row(spark, tmp_path):
    from rentalytics.sources.issue_export import broken_export_rows, read_issue_export

    def row(key, summary, status="New"):
        return f'{key},North,Bug,{summary},ann,{status},2023-10-01,2023-10-02'

    # The third row is made up with a quote that is never closed.
    rows = ["Issue key,Security Level,Issue Type,Summary,Reporter,Status,Created,Updated", row("TASK-1", '"two\nlines, ""quoted"""'),
            row("TASK-2", "plain"), row("TASK-3", '"open'), row("TASK-4", '"with, comma"', "Done"), row("odd key", "kept"),
            row("TASK-5", '"a\n\nb"'), row("TASK-6", "last")]
    (tmp_path / "export.csv").write_text("\n".join(rows) + "\n")
    got = {r.issue_key: (r.summary, r.status) for r in read_issue_export(spark, str(tmp_path / "export.csv")).collect()}
    assert got == {"TASK-1": ('two\nlines, "quoted"', "New"), "TASK-2": ("plain", "New"), "TASK-4": ("with, comma", "Done"),
                   "odd key": ("kept", "New"), "TASK-5": ("a\n\nb", "New"), "TASK-6": ("last", "New")}
    assert [(r.line, r.text) for r in broken_export_rows(spark, str(tmp_path / "export.csv")).collect()] == [(5, rows[3])]
    (tmp_path / "export.csv").write_text("\n".join(rows[:3] + rows[4:]) + "\n")
    assert broken_export_rows(spark, str(tmp_path / "export.csv")).count() == 0
