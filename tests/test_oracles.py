"""Every query with reference SQL, compared with DuckDB on the smallest tables and on the odd-row copy."""

import importlib
import os

import pytest

from oracle import assert_same, duck
from conftest import data_root

KEYS = {
    "windows": {
        "unpivot_windows": ["athlete_id", "anchor", "offset"],
        "dedupe_days": ["athlete_id", "t"],
        "fill_missing_days": ["athlete_id", "t"],
        "panel_gaps": ["athlete_id", "gap_start"],
        "lag_features": ["athlete_id", "t"],
        "complete_windows": ["athlete_id", "anchor"],
        "build_windows": ["athlete_id", "anchor"],
        "assemble_features": ["athlete_id", "anchor"],
        "stack_sequences": ["athlete_id", "anchor"],
        "baseline_stats": ["athlete_id"],
        "zscore_by_entity": ["athlete_id", "t"],
        "minmax_scale": ["athlete_id", "t"],
        "normalise_windows": ["athlete_id", "anchor"],
        "thin_baselines": ["athlete_id"],
        "constant_baselines": ["athlete_id", "metric"],
        "panel_conflicts": ["athlete_id", "t"],
        "window_roundtrip_check": ["athlete_id"],
    },
    "scores": {
        "ensemble_mean": ["exp_id", "split", "athlete_id", "anchor"],
        "confusion_matrix": ["exp_id", "split"],
        "classification_metrics": ["exp_id", "split"],
        "f_beta": ["exp_id", "split", "beta"],
        "roc_auc": ["exp_id", "split"],
        "bag_roc_auc": ["exp_id", "split", "bag"],
        "auc_uncertainty": ["exp_id", "split"],
        "alarm_threshold": ["exp_id"],
        "threshold_sweep": ["exp_id", "split", "threshold"],
        "calibration_bins": ["exp_id", "split", "bin"],
        "experiment_summary": ["split"],
        "score_coverage": ["exp_id", "split"],
        "holdout_scores_by_team": ["exp_id", "team_id"],
    },
    "logs": {
        "fit_history_resolved": ["run_id", "epoch"],
        "best_epoch": ["run_id"],
        "early_stop_epoch": ["run_id"],
        "running_best_loss": ["run_id", "epoch"],
        "cv_summary": ["mode", "config_id"],
        "cv_report_export": ["mode", "config"],
        "latest_report": ["kind"],
        "read_cv_report": ["path", "config", "fold"],
        "learning_curve": ["path", "epoch"],
        "final_report_summary": ["path"],
        "rank_configs": ["path", "config", "fold"],
        "leaderboard": ["kind", "config"],
        "top_config_folds": ["kind", "config", "fold"],
        "loss_distribution": ["path", "config"],
        "config_grid": ["mode", "architecture", "optimiser_params"],
        "feature_importance": ["exp_id", "bag", "feature_index"],
        "sum_importances": ["feature_index", "bag"],
        "importance_ranking": ["feature_index"],
        "regression_loss": ["run_id"],
        "parity_table": ["run_id", "bin"],
        "inference_error_by_athlete": ["athlete_id"],
    },
    "training": {
        "prepare_training_data": ["athlete_id", "anchor"],
        "leak_free_training_data": ["athlete_id", "anchor"],
        "eligible_entities": ["athlete_id"],
        "balanced_bootstrap": ["bag", "athlete_id", "label", "draw"],
        "random_split": ["athlete_id", "anchor"],
        "kfold_assign": ["athlete_id", "anchor"],
        "grouped_random_split": ["athlete_id", "anchor"],
        "holdout_entities": ["athlete_id", "anchor"],
        "class_counts": ["split", "label"],
    },
    "uploads": {
        "ingest_window_uploads": ["athlete_id", "anchor"],
        "window_upload_quality": ["source_file"],
        "export_training_csv": ["masked_id", "anchor"],
        "late_window_arrivals": ["athlete_id", "anchor", "loaded_at", "source_file"],
        "arrivals_by_day": ["arrival_date", "team_id"],
        "team_injury_summary": ["team_id"],
        "athlete_window_summary": ["athlete_id"],
    },
}

CASES = [(mod, name) for mod, names in KEYS.items() for name in names]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_reference_sql(spark, folder, mod, name):
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no tables in {base}")
    plans = importlib.import_module(f"panelrisk.plans.{mod}")
    sql = getattr(importlib.import_module(f"panelrisk.plans.{mod}_sql"), f"{name.upper()}_SQL")
    assert_same(getattr(plans, name)(spark, base), duck(base, sql), KEYS[mod][name], tol=1e-7)
