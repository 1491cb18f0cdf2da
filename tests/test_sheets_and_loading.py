"""Sheet layouts, the load job and its sinks on small made-up workbooks."""

import os
import tempfile
from podium.operators import sheets as S
from podium.schemas import SHEET_ROWS_SCHEMA
from tests.conftest import data_dir

HDR = ["Pos", "Name", "Surname", "Club", "Time", "Gender", "Race No", "Age"]


def sheet(path, name, rows):
    book = os.path.basename(path).rsplit(".", 1)[0]
    return [(path, book, name, i, cells) for i, cells in enumerate(rows)]


def made_up_rows():
    # made-up result sheets for the test; names and clubs are invented
    p1 = "/r/2019/Mar/bayrun2019.xlsx"
    rows = sheet(p1, "10km", [["Bayrun 10km Results", None], HDR,
                              ["1", "Ann", "Lee", "Kestrel Park AC", "45:30", "F", "wp8023", "41"],
                              ["2", "Bob", None, "KPAC", "DNF", "m", "8023.0", "41.0"],
                              ["3", "Cy", "Dee", "Other Club", "50:00", "M", "1", "30"],
                              ["Results compiled by the committee. kestrel"]])
    late = [[None, None]] * 21 + [HDR, ["1", "Dan", "Eve", "Kestrel", "40:00", "m", "2", "20"]]
    rows += sheet(p1, "late header", late)
    empty_time = [HDR, ["1", "Eve", "Fox", "Kestrel", None, "f", "3", "33"]]
    rows += sheet("/r/2019/Apr/x2019.xlsx", "21km", empty_time)
    positional = [["Harbour Lights Marathon", "21km", str(i), "Gil", f"Hart{i}", "99", "Finished",
                   "1:50:00", "40", "SEN", "1", "Male", "1", "Kestrel Park AC"] for i in range(3)]
    rows += sheet("/r/2020/May/hl2020.csv", "Sheet1", positional)
    combo = [["Position", "Name", "Name 2", "Name 3", "Club", "Club 2", "RaceTime"],
             ["1", "Ina", "Jo", None, "Valley", "kestrel park", "1:00:00"]]
    rows += sheet("/r/2020/Jun/y2020.xlsx", "sheet2", combo)
    return rows


def test_conform_made_up_sheets(spark):
    rows = spark.createDataFrame(made_up_rows(), SHEET_ROWS_SCHEMA)
    status = {(r["path"], r["sheet"]): r["status"] for r in S.sheet_report(rows).collect()}
    assert status[("/r/2019/Mar/bayrun2019.xlsx", "late header")] == "no header row"
    assert status[("/r/2019/Apr/x2019.xlsx", "21km")] == "empty time column"
    assert status[("/r/2020/May/hl2020.csv", "Sheet1")] == "ok"
    got = {(r["sheet"], r["row_idx"]): r for r in S.conform_result_sheets(rows).collect()}
    assert set(got) == {("10km", 2), ("10km", 3), ("Sheet1", 0), ("Sheet1", 1), ("Sheet1", 2),
                        ("sheet2", 1)}
    assert got[("10km", 2)]["name"] == "Ann Lee"
    assert got[("10km", 3)]["name"] == "Bob "
    assert got[("10km", 2)]["lic_no"] == "wp8023"
    assert got[("Sheet1", 1)]["name"] == "Gil Hart1"
    assert got[("Sheet1", 1)]["time"] == "1:50:00"
    assert got[("sheet2", 1)]["name"] == "Ina Jo "
    assert got[("sheet2", 1)]["time"] == "1:00:00"


def test_jobs_run_on_odd_tables(spark):
    from podium.plans import jobs
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for name in ["build_results", "build_members", "search_results", "top_finishers",
                 "forecast_all_runners", "harvest_result_links", "dedupe_results_by_key",
                 "conform_result_sheets", "list_unreadable_files"]:
        getattr(jobs, name)(spark, odd).write.mode("overwrite").format("noop").save()


def test_cleaning_plans_stay_in_the_jvm(spark):
    from podium.plans import jobs
    for name in ["clean_time", "normalize_text", "search_results", "conform_result_sheets",
                 "top_finishers"]:
        plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution() \
            .executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, name
