"""Add edge-case rows to the monitoring tables. All added rows, including malformed text, are synthetic test data."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gapcast.layout import ALGAE_PANEL, TARGETS
from gapcast.operators.evaluation import prediction_column_names
from tests.builders import INF, NAN

FIRST_ID = 900_000
QUOTED_SITE = ' Lake "Å", north '
CREATED_AT = datetime(2025, 3, 1)
RUN_FILES = [
    "run_summary.json",
    "config.yml",
    "model_io_schema.yml",
    "model_selection.yml",
    "f/m.json",
    "../m.json",
]


def _site_days() -> list[dict]:
    null_values = (None, None, None)
    constant_values = (0.1, 0.1, 0.1)
    observations = [
        (QUOTED_SITE, date(2020, 12, 31), (1.0, 0.0, -2.0), (0.0, 0.0, 0.0)),
        (QUOTED_SITE, date(2021, 1, 1), (NAN, INF, -INF), constant_values),
        (QUOTED_SITE, date(2021, 1, 3), (5.0, None, None), constant_values),
        (QUOTED_SITE, date(2024, 12, 30), null_values, constant_values),
        (QUOTED_SITE, None, (3.0, 3.0, 3.0), (NAN, INF, -1.0)),
        ("", date(2023, 6, 1), (0.0, 0.0, 0.0), null_values),
        ("", date(2023, 6, 2), null_values, (0.0, -0.0, 4.0)),
        (None, date(2022, 2, 28), (9.0, 9.0, 9.0), constant_values),
        (None, date(2022, 2, 28), (NAN, None, None), constant_values),
        (None, date(2022, 2, 28), null_values, constant_values),
    ]
    return [
        {
            "row_id": FIRST_ID + i,
            "site": site,
            "obs_date": obs_date,
            "obs_time": datetime(2021, 3, 28, 23, 59, 59, 123456),
            "received_at": datetime(2020 + i % 6, 7, 1),
            "site_lat": NAN,
            "lstm_lswt_c": 0.1,
            **dict(zip(ALGAE_PANEL.gap_sensors, sensor_values)),
            **dict(zip(TARGETS, target_values)),
        }
        for i, (site, obs_date, sensor_values, target_values) in enumerate(observations)
    ]


def _pixel_extracts() -> list[dict]:
    retrievals = [
        ("2021-12-31 23:30:00", "c2x", 1.0),
        ("2022-01-01T01:30:00.000+02:00", "c2x", NAN),
        ("2021-12-31T18:00:00-05:30", None, 3.0),
        ("2022-06-01T10:00:00.000001Z", "complex", 4.0),
        ("2022-06-02", "c2rcc", 5.0),
        ("2022-06-02 00:00:00Z", "c2rcc", INF),
        ("2025-01-01", "c2x", -1.0),
        ("2025-01-01 00:00:00.5", "c2x", 7.0),
        ("1969-12-31 23:59:59.9", "c2x", 7.0),
    ]
    invalid_timestamps = [
        "2021-02-30",
        "2021-01-01\n",
        " 2021-01-01",
        "2021-1-1",
        "2021-01-01 10:00",
        "2021-01-01 24:00:00",
    ]
    base_row = {
        "file_name": "teskmoor_x_pixels.csv",
        "site": QUOTED_SITE,
        "sat_system": "S2",
        "tur_865": 2.0,
    }
    rows = [
        base_row | {"pixel_time": time, "net": net, "conc_chl": value}
        for time, net, value in retrievals
    ]
    rows += [
        base_row | {"pixel_time": time, "net": "c2x"} for time in invalid_timestamps
    ]
    rows += [
        rows[0] | {"file_name": name} for name in ("pixels.csv", "teskmoor_PIXELS.CSV")
    ]
    rows += [rows[0] | {"site": None}, rows[0] | {"sat_system": None}]
    return [row | {"pixel_id": FIRST_ID + i} for i, row in enumerate(rows)]


def _net_rules() -> list[dict]:
    base_rule = {
        "default_net": "c2rcc",
        "param_nets": [{"column_name": "conc_chl", "net": "c2x"}],
    }
    rule_keys = [
        (QUOTED_SITE, "S2"),
        (QUOTED_SITE, "S3"),
        (QUOTED_SITE, "S9"),
        ("nowhere", "S2"),
    ]
    return [
        base_rule | {"rule_id": FIRST_ID + i, "site": site, "sat_system": system}
        for i, (site, system) in enumerate(rule_keys)
    ]


def _area_stats() -> list[dict]:
    base_row = {
        "file_name": "far_stats.csv",
        "source_system": "unlisted",
        "param": "chla",
        "region_type": "BAY",
        "region_id": "unmapped",
        "stat_date": "2022-05-05",
        "flag": "ok",
        "median_value": 1.0,
    }
    overrides = [
        {},
        {},
        {"median_value": 4.0, "stat_date": "2022-05-05T02:00:00+02:00"},
        {"median_value": INF},
    ]
    overrides += [
        {"flag": "OK"},
        {"param": "other"},
        {"region_type": None},
        {"param": "sst", "stat_date": "2022-05-06"},
    ]
    return [base_row | override for override in overrides]


def _insitu_files() -> list[dict]:
    raw_values = [
        "1d",
        "0x1p3",
        "1e999",
        "Infinity",
        " 2.5 ",
        '"3e-1"',
        "+.5",
        "7.",
        '"4,5"',
        '"6',
        "",
    ]
    file_contents = {
        "far_numbers_v1.csv": "time,chl_ug_per_l\n"
        + "".join(f"2022-06-02,{value}\n" for value in raw_values),
        f"far_{QUOTED_SITE}_v1.csv": '\r\n\nchl_ug_per_l,"a ""b"", c",chl_ug_per_l,chl_ug_per_l\r\n'
        '"2022-06-02","x,y",1.5,9\r\n\r\n \r\n2022-06-02,"left open,2.5\r\n2022-06-02,5" nail,3.5,9,9\r\nlater',
        "far_v1.csv": "tid, pH ,pH,--,,Färg (mg/l),m²,_x_\n",
        "far_empty_v1_daily.csv": "",
        "far_copy_v1_weekly.csv": "",
        "far_a_b_c_daily.csv": "time\n2022-01-01\n",
        "far_v2.CSV": "time\n2022-01-01\n",
    }
    return [
        {"file_name": name, "file_text": text} for name, text in file_contents.items()
    ]


def _dataset_folders() -> list[dict]:
    def make_folder_row(
        name: str,
        input_path: str,
        input_kind: str = "dataset",
        files: tuple[str, ...] = ("provenance.yml",),
    ) -> dict:
        return {
            "dataset_path": f"odd/{name}",
            "base_key": "odd",
            "version_id": name,
            "stage": "feature_engineering",
            "input_kind": input_kind,
            "input_path": input_path,
            "file_list": list(files),
            "config_json": None if input_kind == "raw" else "{}",
            "written_at": CREATED_AT,
        }

    output_files = (
        "config.yml",
        "metadata.yml",
        "feature_schema.yml",
        "a.csv",
        "a.csv",
        "fold_1/val_X.csv",
        "fold_x",
    )
    return [
        make_folder_row("step0", "far_v1.csv", "raw"),
        *(make_folder_row(f"step{i + 1}", f"odd/step{i}") for i in range(20)),
        *(make_folder_row(f"ring{i}", f"odd/ring{(i + 1) % 3}") for i in range(3)),
        make_folder_row("into_ring", "odd/ring1"),
        make_folder_row("itself", "odd/itself"),
        make_folder_row("raw_like_a_folder", "odd/raw_like_a_folder", "raw"),
        make_folder_row("unrecorded", "odd/step3", files=output_files),
        make_folder_row("after_unrecorded", "odd/unrecorded"),
    ]


def _dataset_registry() -> list[dict]:
    return [
        {
            "dataset_path": f"odd/{name}",
            "base_key": "odd",
            "version_id": name,
            "created_at": CREATED_AT,
        }
        for name in ("gone", "step1", "unrecorded")
    ]


def _training_runs() -> list[dict]:
    base_model = {
        "fold": "f",
        "model_name": "m",
        "model_path": "f/m.json",
        "input_columns": [],
    }
    base_run = {
        "run_name": "odd",
        "dataset_path": "odd/unrecorded",
        "schema_version": 1,
        "model_mode": "per_target",
        "metric_names": ["rmse"],
        "selection_metric": "rmse",
        "direction": "minimize",
        "selection_mode": "median",
        "rolling_windows": [],
        "rolling_statistics": ["mean"],
        "include_features": ["doy-sin", "doy sin"],
        "exclude_features": [" lstm lswt c"],
        "file_list": RUN_FILES,
        "models": [
            base_model | {"input_columns": ["doy_sin", *ALGAE_PANEL.other_sensors[1:]]}
        ],
    }
    overrides = [
        {},
        {
            "direction": "maximize",
            "selection_mode": "worst",
            "models": [base_model, base_model | {"model_path": "../m.json"}],
        },
        {"selection_target": "no such target", "models": []},
        {"metric_names": [], "schema_version": None},
        {"selection_metric": "r2", "dataset_path": "odd/step1"},
    ]
    return [
        base_run | override | {"run_id": FIRST_ID + i}
        for i, override in enumerate(overrides)
    ]


def _validation_scores() -> list[dict]:
    tied_scores = {"fold_b": (2.0, 4.0, 0.0), "fold_a": (4.0, 2.0, 0.0)}
    run_scores = [
        tied_scores,
        {**tied_scores, "fold_c": (-1.0, 8.0, 0.5)},
        tied_scores,
        tied_scores,
        {"fold_a": (NAN, -1.0, None), "fold_b": (INF,)},
    ]
    return [
        {
            "run_id": FIRST_ID + i,
            "fold": fold,
            "stage": stage,
            "trial": trial,
            "metric": "rmse",
        }
        | {"target_name": target, "score": score}
        for i, scores_by_fold in enumerate(run_scores)
        for fold, scores in scores_by_fold.items()
        for stage, trial in (("fit", 0), ("tuning", -3), ("tuning", 70_000))
        for target, score in zip(TARGETS, scores)
    ]


def _fold_predictions() -> list[dict]:
    rows = [
        (0, "fold_a", "final_test", row_offset, (0.1, 0.35, 0.1 * row_offset))
        for row_offset in (1, 1, 2, 3, 4, 77)
    ]
    rows += [
        (
            0,
            "fold_b",
            "final_test",
            row_offset,
            (-1.0, NAN if row_offset == 3 else 2.0, 0.1),
        )
        for row_offset in (1, 2, 3, 77)
    ]
    rows += [
        (4, "fold_a", "final_test", 0, (0.0, 0.0, 1.0)),
        (9, "fold_1234567890", "test", 7, (None, INF, 0.1)),
    ]
    return [
        {
            "run_id": FIRST_ID + run_offset,
            "fold": fold,
            "split_name": split,
            "row_id": FIRST_ID + row_offset,
        }
        | dict(zip(prediction_column_names(TARGETS), predictions))
        for run_offset, fold, split, row_offset, predictions in rows
    ]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rows_by_table = {
        "site_days": _site_days(),
        "pixel_extracts": _pixel_extracts(),
        "net_rules": _net_rules(),
        "area_stats": _area_stats(),
        "area_sites": [],
        "insitu_files": _insitu_files(),
        "dataset_folders": _dataset_folders(),
        "dataset_registry": _dataset_registry(),
        "training_runs": _training_runs(),
        "validation_scores": _validation_scores(),
        "fold_predictions": _fold_predictions(),
        "bundle_models": [],
    }
    for name, rows in rows_by_table.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [source_table, pa.Table.from_pylist(rows, source_table.schema)]
            ),
            target_dir / f"{name}.parquet",
        )
