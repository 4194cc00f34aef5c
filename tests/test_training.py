"""End-to-end workflow tests, from raw files to stored results, on a small synthetic cohort with known markers."""

import json
import logging
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from panelsmith.plans import (
    importing,
    older_workflow,
    predictions,
)
from panelsmith.settings import MethodConfig
from tests.support import confusion, mcc, collect_sorted_rows, read_job_output

MARKERS = {"AA": ["P00", "P01", "P02"], "BB_RARE": ["P03", "P04"]}
METHOD = MethodConfig(score_repeats=3)
SETTINGS = {
    "c_values": [0.2, 1.0],
    "l1_ratios": [0.5],
    "elnet_repeats": 4,
    "nested_repeats": 2,
    "run_date": "2026-01-05",
}
TARGETS = [
    {**SETTINGS, "name": "AA", "split_size": 0.3},
    {**SETTINGS, "name": "BB_RARE"},
    {**SETTINGS, "name": "CC", "split_size": 0.3, "c_values": [1e-4]},
    {**SETTINGS, "name": "RARE"},
]


def make_cohort():
    rng = np.random.default_rng(2)
    codes = (
        ["AA"] * 60
        + ["BB"] * 40
        + ["CC"] * 50
        + ["DD"] * 40
        + ["RARE"] * 2
        + ["XNOS"] * 8
    )
    classes = pd.Series(codes, [f"S{i:03}" for i in range(len(codes))])
    intensities = pd.DataFrame(
        rng.normal(7, 0.3, (len(codes), 14)),
        classes.index,
        [f"P{n:02}" for n in range(14)],
    )
    for target, markers in MARKERS.items():
        intensities.loc[classes.isin(target.split("_")), markers] += 0.9
    return classes, intensities.where(intensities > 6.5).assign(EMPTY=np.nan).round(3)


CLASSES, VALUES = make_cohort()
ELIGIBLE_SAMPLES = CLASSES.index[CLASSES != "XNOS"]
WELL_DETECTED_FEATURES = [
    feature for feature in VALUES.columns if feature not in ("P13", "EMPTY")
]


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    for subdir in ("quant", "zscore"):
        (raw_dir / "deliveries" / subdir).mkdir(parents=True)
    evidence_pdf = pd.DataFrame("num_peptides=3;", VALUES.index, VALUES.columns).assign(
        P13="num_peptides=1;"
    )
    quant_pdf = pd.concat(
        [
            VALUES.T.add_prefix("pat_"),
            evidence_pdf.T.add_prefix("Identification metadata "),
        ],
        axis=1,
    )
    quant_pdf.to_csv(raw_dir / "deliveries/quant/cohort.csv", index_label="Gene names")
    zscores_pdf = (
        ((VALUES - VALUES.mean()) / VALUES.std())
        .drop(CLASSES.index[100:104])
        .T.add_prefix("zscore_pat_")
    )
    zscores_pdf.to_csv(
        raw_dir / "deliveries/zscore/cohort.tsv", sep="\t", index_label="Gene names"
    )
    edge_case_entries = pd.Series(
        {" S000\t": "DD", "S070": "missing", "": "AA", "TBD": "AA", "unmeasured": "AA"}
    )
    sample_sheet_pdf = pd.concat([edge_case_entries, CLASSES]).to_frame("code_oncotree")
    tumour_content_columns = {
        "Tumor cell content": 60,
        "TCC_Bioinfo": "NA",
        "TCC GROUP": "high",
    }
    sample_sheet_pdf.assign(**tumour_content_columns).to_csv(
        raw_dir / "sheet.csv", index_label="Sample name"
    )
    (raw_dir / "targets.json").write_text(json.dumps(TARGETS))
    report_df = importing.import_study(
        spark,
        f"{raw_dir}/study",
        f"{raw_dir}/sheet.csv",
        f"{raw_dir}/deliveries",
        f"{raw_dir}/targets.json",
    )
    assert collect_sorted_rows(report_df, "status") == [("ok",), ("ok",)]
    return f"{raw_dir}/study"


@pytest.mark.parametrize(("job", "floor"), [(older_workflow.train_older_workflow, 0.2)])
def test_targets_with_enough_positives_meet_min_held_out_mcc(
    spark, sample_study, job, floor
):
    mcc_by_target = dict(
        collect_sorted_rows(
            job(spark, sample_study).where("train_positives >= 50"),
            "target_name",
            "held_out_mcc",
        )
    )
    assert mcc_by_target["VELM"] >= 0.7 and min(mcc_by_target.values()) >= floor
