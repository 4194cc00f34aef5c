"""Test data for a small study that covers edge cases. All data, including malformed files and logs, is synthetic."""

from datetime import UTC, date, datetime
from math import inf, nan

SUNDAY_NIGHT = datetime(2024, 3, 3, 23, 59, 59, tzinfo=UTC)
MONDAY = datetime(2024, 3, 4, tzinfo=UTC)
FEATURE_WITH_COMMA = 'C, "short" β'

SAMPLE_SHEET_ROWS = [
    (1, "A-M1", "AA", "40", "NA", "high"),
    (2, "\xa0A-M1\t", "BB", "55%", "inf", "missing"),
    (3, "B-T1", "AA", "10", " 7e1 ", "low"),
    (4, "b-t1", "AA ", "62,5", None, "very low "),
    (5, "C-M2", "XNOS", "5", "", "very low"),
    (6, "D", "missing", "1d", "0x10", None),
    (7, "E-m3", "AA", "-1", "NaN", "notdefined"),
    (8, " NA ", "Xnos", ".5", "5.", "medium"),
    (9, "NA", "AA", "1", "1", "high"),
    (10, " \t", "AA", "1", "1", "high"),
    (11, None, "AA", "1", "1", "high"),
    (12, "F", "AA", "80", "1e999", "high"),
    (13, "D", None, None, None, None),
    (14, "G", "BB", "30", None, "unknown"),
]

QUANT_ROWS = [
    (1, 1, 1, "PA", "pat_A-M1", 7.0, "num_peptides=2;", SUNDAY_NIGHT),
    (1, 1, 1, "PA", "pat_A-M1", 7.0, "num_peptides=2;", SUNDAY_NIGHT),
    (
        1,
        1,
        2,
        "PA",
        "pat_B-T1\xa0",
        8.0,
        "num_peptides=1;num_peptides=1;",
        SUNDAY_NIGHT,
    ),
    (1, 1, 3, "PA", "pat_POOL", 6.0, "detected in batch;", SUNDAY_NIGHT),
    (1, 1, 4, "PA", "pat_ ", 1.0, "num_peptides=9;", SUNDAY_NIGHT),
    (1, 2, 1, "PB", "pat_A-M1", 6.5, "num_peptides=3;shared;", SUNDAY_NIGHT),
    (1, 2, 2, "PB", "pat_B-T1\xa0", inf, "", SUNDAY_NIGHT),
    (1, 3, 1, None, "pat_A-M1", 5.0, None, SUNDAY_NIGHT),
    (1, 4, 5, "", "pat_NOFEATURE1", 5.0, None, SUNDAY_NIGHT),
    (1, 5, 4, "NOSAMPLE", "pat_ ", 5.0, None, SUNDAY_NIGHT),
    (1, 6, 1, "EMPTY", "pat_A-M1", nan, "num_peptides=4", SUNDAY_NIGHT),
    (2**40, 1, 1, "PB", "A-M1", None, None, MONDAY),
    (2**40, 1, 2, "PB", "pat_POOL", 6.25, " num_peptides=2; ", MONDAY),
    (2**40, 2, 2, "PA", "pat_POOL", 6.5, "Num_Peptides=5;", MONDAY),
    (2**40, 3, 2, "PA", "pat_POOL", 6.75, "num_peptides=1;detected in batch;", MONDAY),
    (2**40, 3, 3, "PA", "pazscore_t_F", -0.0, "num_peptides=2.5;", MONDAY),
    (2**40, 3, 4, "PA", "Identification metadata D", 9.0, "num_peptides=;", MONDAY),
    (2**40, 3, 5, "PA", "pat_NA", 9.0, "num_peptides=2;", MONDAY),
    (2**40, 4, 3, FEATURE_WITH_COMMA, "pazscore_t_F", 0.1, "num_peptides=2;", MONDAY),
    (2**40, 5, 3, " PA", "pazscore_t_F", 3.0, "num_peptides=2;", MONDAY),
    (
        -5,
        9,
        9,
        "PA",
        "pat_B-T1",
        1.0,
        "num_peptides=7;",
        datetime(1969, 12, 28, 12, tzinfo=UTC),
    ),
]

ZSCORE_ROWS = [
    (1, 1, 1, "PA", "zscore_A-M1", 0.5),
    (1, 1, 1, "PA", "zscore_A-M1", 0.5),
    (2, 1, 1, "PA", "zscore_pat_A-M1", -inf),
    (1, 1, 2, "PA", "zscore_pat_B-T1", -1.5),
    (1, 2, 2, "PB", "zscore_pat_B-T1", 2.0),
    (1, 3, 3, "ZONLY", "zscore_Z9", nan),
    (1, 3, 4, "PA", "zscore_", 1.0),
]

MATRIX_FILES = {
    "quant/a.CSV": [
        "Gene names,pat_A-M1,pat_N1,pat_,Identification metadata N1,Identification metadata A-M1,"
        "Identification metadata N1,extra",
        "PA,1.5,,9,num_peptides=9;,num_peptides=3;,num_peptides=2;,x",
        '"C, ""short"" β","2,5", 3 ,9,,junk',
        "",
        ",1,2,3",
        "PB,1,2,3,4,5,6,7,8",
        "PB",
        "PA,nan,4",
    ],
    "quant/b.tsv": [
        "key\tpat_N1\tpat_N2\tIdentification metadata N2\tIdentification metadata N1",
        "PA\t5\t6\t\t2",
    ],
    "quant/c.txt": [
        "key\tpat_N3\tIdentification metadata N4",
        '"P\tT"\t5\tnum_peptides=2;',
        'say "hi\t1\t2',
    ],
    "quant/commas.tsv": ["key,pat_N1,Identification metadata N1", "PA,1,2"],
    "quant/header_only.csv": ["key,pat_N1,Identification metadata N1"],
    "quant/old.csv.bak": ["key,pat_N1,Identification metadata N1", "PA,1,2"],
    "zscore/z.txt": [
        "key\tzscore_pat_N1\tzscore_N1\tzscore_",
        "PA\t-1\t1e-2\t3",
        "PB\tinf",
        "PC\t1\t2\t3\t4",
        " ",
    ],
    "other/z.csv": ["key,a,b,c", "PA,1"],
}

EXTERNAL_FILES = [
    (
        "moved.csv",
        2,
        99,
        'id,Gene names,pat_x,pat_,y ,Gene names\r\n1,PA,1,2,3,PB\r\n2,PA,,2,4\r\n3,"C, ""short"" β",7\r\n',
    ),
    (
        "plain.csv",
        -3,
        2,
        "Gene names,s1,s2\nPA,8,9,10\npa,1,1\n,5,5\n\nPB,junk,2\nGene names,1,1",
    ),
    ("header_only.csv", 1, 2, "Gene names,s1"),
    ("no_range.csv", 2, 1, "Gene names,s1\nPA,1\n"),
    ("no_key.csv", 1, 2, "gene names,s1\nPA,1\n"),
    ("blank.csv", 0, 2, ""),
    ("null.csv", 0, 2, None),
]

TARGET_ROWS = [
    (
        "VELM",
        0.3,
        [0.5],
        [1.0],
        2,
        1,
        date(2026, 1, 5),
        f"PB\r\n \r\nPA\xa0\r\npa\r\nPB\r\nFLAT\r\n{FEATURE_WITH_COMMA}",
        "PA",
    ),
    ("AA", 0.25, [0.5], [1.0], 2, 1, date(2026, 1, 5), "PA\nUNKNOWN\n", None),
    ("AA_BB", 0.3, [0.5], [1.0], 1, 1, date(2026, 1, 6), None, "PB"),
    ("NONE", 0.3, [0.5], [1.0], 1, 1, date(2026, 1, 6), "FLAT\nPA", ""),
]

SPLIT_ROWS = [
    (1, "A-M1", "train", "AA", 40.0, "high", [1.0, 2.0, 0.1, 3.0]),
    (2, "A-M1", "held_out", "VELM", nan, None, [1.25, -2.5, 0.1, 3.5]),
    (3, "A-M1", "train", "AA", 1.0, "low", [1.0, nan, 0.1, 3.0]),
    (4, "B-T1", "train", "AA", None, "low", [2.0, 2.0, 0.1, 1.0]),
    (5, "B-T1 ", "train", "BB", 5.0, "low", [2.0, 2.0, 0.1, 1.0]),
    (6, "C-M2", "train", "VELM", inf, "low", [-0.3, 7.0, 0.1, 0.0]),
    (7, None, "train", "AA", 1.0, "low", [1.0, 1.0, 0.1, 1.0]),
    (8, "D", "test", "AA", 1.0, "low", [1.0, 1.0, 0.1, 1.0]),
    (9, "E", "train", "AA", 1.0, "low", [1.0, 1.0, 0.1]),
    (10, "F", "train", "AA", 1.0, "low", [1.0, None, 0.1, 1.0]),
    (11, "G", "train", "AA", 1.0, "low", [1.0, -inf, 0.1, 1.0]),
    (12, "", "train", "VELM", 1.0, "low", [4.0, 1.0, 0.1, 1.7]),
    *(
        (20 + i, f"copy{i}", "held_out", "CC", 1.0, "low", [2.0, 2.0, 0.1, 1.0])
        for i in range(8)
    ),
]

MODEL_ROWS = [
    ("AA", "Intercept", -1.0, None, None),
    ("AA", "PA", 2.0, 1.5, 0.25),
    ("AA", FEATURE_WITH_COMMA, -0.5, nan, 0.0),
    ("AA_BB", "PB", nan, 1.0, -1.0),
    ("AA_BB", "PA", 1.0, 2.0, inf),
    ("only intercept", "Intercept", 0.0, None, None),
    ("Ünknown/feature", "NOWHERE", 1.0, 0.0, 1.0),
    ("Ünknown/feature", "PA", -0.25, 0.0, None),
    ("", "PB", 30.0, 0.0, 1.0),
]

FIT_COEFFICIENTS = {
    (1, "AA"): {
        "PA": [1, 1.2, 0.8, 1],
        "PB": [0, 0.4, 0, 0],
        "PC": [0, 0, 0, 0],
        "PD": [-0.5, -0.7, -0.3, -0.5],
        "PE": [0.1, 0.1, 0.1],
        "PF": [0.1, 0.1, nan, None],
        "PG": [0.25, -0.25],
        "Intercept": [-2, -2.2, -1.8, -2],
        "MCC_score": [0.7, 0.7, 0.7, inf],
    },
    (2, "AA"): {
        "PA": [0.5],
        "PB": [-0.5],
        "NOWHERE": [1],
        "F1_1": [0.9],
        "MCC_score": [0],
    },
    (3, "BB"): {"PA": [1, 2], "MCC_score": [0.79996, 0.79996]},
    (4, "BB"): {"PA": [nan], "MCC_score": [None]},
}

PREDICTION_ROWS = [
    (1, 1, "AA", "held_out", "A-M1", "AA", 0.9),
    (1, 1, "AA", "held_out", "A-M1", "AA", 0.9),
    (2, 1, "AA", "train", "A-M1", "AA", nan),
    (3, 1, "AA", "held_out", "B-T1", "AA", 0.5),
    (4, 1, "AA", "held_out", "G", None, 0.5),
    (5, 1, "AA", "held_out", "stranger", "AA", 0.0),
    (6, 1, "AA", "held_out", "D", "BB", -0.0),
    (7, 1, "AA", "held_out", "F", "BB", 0.7),
    (8, 1, "AA", "train", "F", "BB", 1.0),
    (9, 1, "AA_BB", "held_out", "G", "BB", 0.8),
    (10, 2, "AA", "train", "A-M1", "BB", 0.2),
    (11, 3, "AA", "train", "A-M1", "AA", 1.5),
    (12, 3, "AA", "train", "B-T1", "AA", None),
    (13, 0, "AA", "held_out", "A-M1", "AA_BB", 0.6),
]

VOTE_LINE_TEMPLATE = "1 Inner fold best parameter={{'C': {}}}, Score=-0.1, Outer Validation MCC Score: {}\n"
FULL_LOG = (
    "Target Class:  ['AA', 'BB']\r\nBest parameters: {'C': 5, 'l1_ratio': 0.3, 'max_iter': 10000}\r\n"
    "• Number of significant proteins: 3\r\nSelected hyperparameter C: 0.1;\r\n"
    "Train MCC Score: -0.9100 ± 0.0400 (CV)\r\nMCC test: -0.875\r\n"
    "•Confusion Matrix:\r\n  TN | FP\r\n[[ 5 10]\r\n [ 2  1]]\r\n  FN | TP\r\n"
)
TIED_VOTES = [(1, 0.1), ("1.0", 0.2), (10, 0.15), (10, 0.15), (0.1, 0.15), (5, -0.9)]

RUN_FILES = [
    ("full.txt", FULL_LOG, SUNDAY_NIGHT),
    ("later.txt", FULL_LOG + FULL_LOG.replace("5", "6"), MONDAY),
    (
        "same time.txt",
        FULL_LOG
        + VOTE_LINE_TEMPLATE.format(10, 0.9)
        + 2 * VOTE_LINE_TEMPLATE.format(0.1, 0.7),
        MONDAY,
    ),
    (
        "votes.txt",
        "Target Class: [ 'AA' ]\n"
        + "".join(VOTE_LINE_TEMPLATE.format(*vote) for vote in TIED_VOTES),
        MONDAY,
    ),
    (
        "junk.txt",
        "Target Class: []\nBest parameters: {'l1_ratio': 1}\nMCC test: 1.2.3\nMCC test: 0.5\n",
        MONDAY,
    ),
    (
        "numpy.txt",
        "Best parameters: {'C': np.float64(1.0), 'l1_ratio': .5}\nMCC test: nan\n"
        + VOTE_LINE_TEMPLATE.format(1, 1),
        MONDAY,
    ),
    ("empty.txt", "", datetime(1999, 1, 1, tzinfo=UTC)),
    ("unreadable.txt", None, MONDAY),
    ("upper.TXT", FULL_LOG, MONDAY),
    ("archive/full.txt", FULL_LOG, MONDAY),
    ("a_final/AA_selected_features.txt", " PA \r\n\r\nPB\nPA\nÖ\n", MONDAY),
    ("b_final/AA2_selected_features.txt", "", MONDAY),
    ("b_final/AA_BB_selected_features.txt", "PA", MONDAY),
    ("b_final/shortlist3 ü.txt", "PA\n", MONDAY),
    ("b_final/7_selected_features.txt", "PZ\n", MONDAY),
    ("c_final/AA_selected_features.txt", None, MONDAY),
    ("c_final/old/AA_selected_features.txt", "PA\n", MONDAY),
    ("c/AA_selected_features.txt", "PA\n", MONDAY),
]

EDGE_CASE_TABLES = {
    "sample_metadata": SAMPLE_SHEET_ROWS,
    "quant_cells": QUANT_ROWS,
    "zscore_cells": ZSCORE_ROWS,
    "matrix_lines": [
        *(
            (path, line_no, text)
            for path, lines in MATRIX_FILES.items()
            for line_no, text in enumerate(lines)
        ),
        ("quant/headless.csv", 1, "PA,1,2"),
        ("quant/b.tsv", 2_000_000_000, "PB\t7\t8"),
    ],
    "external_files": EXTERNAL_FILES,
    "target_settings": TARGET_ROWS,
    "split_columns": [("PB", 20), ("PA", -1), (FEATURE_WITH_COMMA, 400), ("FLAT", 30)],
    "saved_split": SPLIT_ROWS,
    "saved_models": MODEL_ROWS,
    "fold_coefficients": [
        (*run_key, fit_no, term, value)
        for run_key, terms in FIT_COEFFICIENTS.items()
        for term, values in terms.items()
        for fit_no, value in [*enumerate(values), (0, values[0])]
    ],
    "run_predictions": PREDICTION_ROWS,
    "run_files": RUN_FILES,
}
