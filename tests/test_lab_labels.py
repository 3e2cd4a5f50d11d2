"""Lab reports whose status contradicts the measured value. The tests and results are made up."""

from wardline.plans import labs
from wardline.schemas import TABLES

RANGES = {1: "70-100 mg/dL", 2: "LDL < 100 mg/dL", 3: "> 40", 4: "Positive", 5: None, 6: "Vitamin B12 200 - 900 pg/mL", 7: "", 8: "<5.7%"}
# test, value, status, and the value and issue expected
REPORTS = [
    (1, "100", "normal", None), (1, " 100.1 mg/dL ", "normal", (100.1, "missed")), (1, "70", "critical", (70.0, "false_alarm")),
    (1, "69", "abnormal", None), (1, "Sugar: 120 mg/dL", "normal", (120.0, "missed")), (1, "120, 90", "normal", None),
    (1, "-5", "normal", None), (1, "120", "pending", None), (1, None, "normal", None), (1, "120 mg per dL", "normal", None),
    (2, "ldl : 142 mg/dL, TG: 210 mg/dL", "normal", (142.0, "missed")), (2, "TG: 210 mg/dL", "normal", None), (2, "100", "normal", (100.0, "missed")),
    (2, "LDL: 99.9, HDL: 50", "abnormal", (99.9, "false_alarm")), (2, "LDL: 99, LDL: 150", "abnormal", None), (2, "LDL: 150,", "normal", None),
    (3, "40", "normal", (40.0, "missed")), (3, "40.5%", "critical", (40.5, "false_alarm")), (4, "5", "normal", None), (5, "5", "normal", None),
    (6, "Vitamin b12: 150 pg/mL, Iron: 3", "normal", (150.0, "missed")), (7, "5", "normal", None), (8, "5.7", "normal", (5.7, "missed")),
    (1, "see attached report " + "… " * 5000, "normal", None), (99, "5", "normal", None)]


def test_contradictions(spark, scratch):
    def write(name, rows):
        table = spark.createDataFrame([tuple(r.get(c) for c in TABLES[name].names) for r in rows], TABLES[name])
        table.write.parquet(f"{scratch}/labels/{name}.parquet")

    write("lab_tests", [{"test_id": i, "normal_range": text} for i, text in RANGES.items()])
    reports = [{"report_id": i, "test_id": t, "result_value": v, "result_status": s} for i, (t, v, s, _) in enumerate(REPORTS)]
    write("lab_reports", reports + reports[:3])  # some come twice
    found = labs.check_lab_labels(spark, f"{scratch}/labels").collect()
    assert {r.report_id: (r.value, r.issue) for r in found} == {i: want for i, (*_, want) in enumerate(REPORTS) if want}
    assert len(found) == len({r.report_id for r in found})
