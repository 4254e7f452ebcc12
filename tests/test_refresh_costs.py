import re

import pytest
from cohortlab.plans.roster_refresh import RosterRefresh
from cohortlab.plans.study import Study
from cohortlab.storage import table
from tests.support import (
    assert_same_rows,
    measured_work,
    session_settings,
    write_sources,
)
from tests.test_export_costs import VISIT, make_single_school_sources
from tests.test_scaling import NO_BROADCAST_NO_COALESCE_CONF


def test_school_transfer_shuffles_both_rosters_but_not_unaffected_charts_or_encounters(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "CHEAP_SHUFFLE_BYTES", 0, raising=False)
    visits = [{"encounter_id": n, "record_no": f"R{n}", **VISIT} for n in range(5_000)]
    study = Study(
        spark,
        write_sources(
            tmp_path / "in", **make_single_school_sources(5_000), visits=visits
        ),
        output_dir=tmp_path,
    )
    school_expr = "if(patient_id = 'P7', 'Ash', school) AS school"
    with session_settings(spark, NO_BROADCAST_NO_COALESCE_CONF):
        refresh = RosterRefresh(study)
        with measured_work(spark) as metrics:
            refresh.apply(
                study.sources["roster"].selectExpr(
                    "patient_id", school_expr, "student_no"
                )
            )
    changes_df = refresh.changes.select(
        "encounter_id", "school", "copies_before", "copies_after"
    )
    assert_same_rows(changes_df, [(7, "Oak", 1, 0), (7, "Ash", 0, 1)])
    assert_same_rows(
        refresh.encounters.read().groupBy("school").count(),
        [("Ash", 1), ("Oak", 4_999)],
    )
    assert 10_000 <= metrics["shuffled"] < 11_000
