"""Tests for the training queries on datasets with a known decision rule and on degenerate datasets."""

import logging
import math
import random
from collections import Counter
from functools import cache
from statistics import fmean

import pytest

from tests import datasets
from tests.datasets import LEARNABLE_FEATURES
from tests.support import (
    accuracy,
    assert_binomial,
    labels_by_row,
    accuracy_over_baseline,
    parse_number,
    read_raw_records,
)
from wingtally.plans.catalog import QUERIES
from wingtally.sources.tables import read_table

HOLD_OUT_QUERIES = ["train_logistic", "train_boosted_trees", "train_perceptron"]


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return cache(
        lambda name, tables="learnable": QUERIES[name](
            spark, data_dir(tables)
        ).collect()
    )


def filter_by_split(split: str, rows: list) -> list:
    return [row for row in rows if row.side == split]


def log_loss(rows: list) -> float:
    return fmean(
        -math.log(row.probability if row.label else 1 - row.probability) for row in rows
    )


def weighted_precision(pairs: list[tuple]) -> float:
    prediction_counts = Counter(prediction for _, prediction in pairs)
    return fmean(
        pairs.count((label, label)) / max(prediction_counts[label], 1)
        for label, _ in pairs
    )


def read_valid_cells(table_dir: str, table: str, position: int) -> dict[int, str]:
    """Return the trimmed cell at ``position`` by line ID, skipping records with the malformed feature value."""
    _, records = read_raw_records(table_dir, table)
    return {
        line_id: cells[position].strip()
        for line_id, cells in records.items()
        if cells[4] != "7d"
    }


def line_labels(table_dir: str, position: int = 26) -> dict[int, int]:
    cells = read_valid_cells(table_dir, "labeled_lines", position)
    counts = {
        line_id: {"X": 1, "?": 0}.get(cell, parse_number(cell))
        for line_id, cell in cells.items()
    }
    return {
        line_id: int(count >= 1)
        for line_id, count in counts.items()
        if count is not None
    }


@pytest.mark.parametrize("name", HOLD_OUT_QUERIES)
def test_every_labeled_row_is_split_and_predicted(run, data_dir, name):
    rows = run(name)
    assert sorted((row.row_id, row.label) for row in rows) == sorted(
        labels_by_row(data_dir("learnable")).items()
    )
    assert_binomial(len(filter_by_split("train", rows)), len(rows), 0.7)
    assert all(row.prediction == (row.probability > 0.5) for row in rows)


@pytest.mark.parametrize(
    "name",
    ["train_logistic", "train_boosted_trees", "train_on_imputed", "train_large_forest"],
)
def test_models_learn_known_rule(run, name):
    assert accuracy(filter_by_split("test", run(name))) > 0.9


def test_perceptron_loss_does_not_exceed_constant_baseline(run):
    train_rows = filter_by_split("train", run("train_perceptron"))
    prior = fmean(row.label for row in train_rows)
    assert (
        log_loss(train_rows)
        <= -prior * math.log(prior) - (1 - prior) * math.log(1 - prior) + 1e-6
    )


def test_tuned_forest(run, data_dir):
    rows = run("train_tuned_forest")
    assert sorted((row.line_id, row.label) for row in rows) == sorted(
        line_labels(data_dir("learnable")).items()
    )
    [(depth, reported_accuracy)] = {(row.max_depth, row.accuracy) for row in rows}
    assert depth in (10, 15, 20, 30)
    assert reported_accuracy == pytest.approx(accuracy(filter_by_split("test", rows)))
    assert reported_accuracy > 0.9


def test_quick_forest_samples_half_percent_of_records(spark, tmp_path):
    tables = datasets.learnable()
    tables["labeled_lines"] = datasets.make_line_rows(
        {"a.csv": 10 * [line["line_text"] for line in tables["labeled_lines"]]}
    )
    table_dir = datasets.write_tables(tmp_path, **tables)
    cells = read_valid_cells(table_dir, "labeled_lines", 26)
    rows = QUERIES["train_quick_forest"](spark, table_dir).collect()
    assert rows and all(
        row.true_class == cells[row.line_id].replace("?", "0") for row in rows
    )
    assert_binomial(len(rows), len(cells), 0.005)


def test_large_forest(run, data_dir):
    cells = read_valid_cells(data_dir("learnable"), "extract_lines", 26)
    labels = {
        line_id: int(cell == "1") for line_id, cell in cells.items() if cell != "2"
    }
    rows = run("train_large_forest")
    assert all(row.label == labels[row.line_id] for row in rows)
    assert_binomial(len(rows), len(labels), 0.2)
    pairs = [(row.label, row.prediction) for row in filter_by_split("test", rows)]
    assert rows[0].weighted_precision == pytest.approx(weighted_precision(pairs))


def test_trains_models_for_top_five_species(run, data_dir):
    labels = {
        position: line_labels(data_dir("learnable"), position)
        for position in range(19, 28)
    }
    top_positions = sorted(
        labels, key=lambda position: -sum(labels[position].values())
    )[:5]
    rows = run("train_per_species_forests")
    assert {row.col_pos for row in rows} == set(top_positions)
    for position in top_positions:
        species_rows = [row for row in rows if row.col_pos == position]
        assert {row.line_id: row.label for row in species_rows} == labels[position]
        assert accuracy(filter_by_split("test", species_rows)) > 0.9


def test_comparison_counts_match_individual_models(run):
    comparison = sorted(
        run("compare_classifiers"), key=lambda row: (-row.accuracy, row.model_kind)
    )
    assert [row.accuracy_rank for row in comparison] == [1, 2, 3]
    for kind, name in (
        ("logistic", "train_logistic"),
        ("boosted", "train_boosted_trees"),
    ):
        [result] = [row for row in comparison if row.model_kind == kind]
        confusion = Counter(
            (row.label, row.prediction) for row in filter_by_split("test", run(name))
        )
        row_counts = (
            len(run(name)),
            sum(row.label for row in run(name)),
            len(filter_by_split("train", run(name))),
        )
        assert result[1:8] == (
            *row_counts,
            confusion[1, 1],
            confusion[0, 1],
            confusion[0, 0],
            confusion[1, 0],
        )


def test_boosting_loss_decreases_to_final_model_loss(run):
    curve = sorted(run("boosting_loss_by_round"))
    predictions = run("train_boosted_trees")
    assert [row.round_no for row in curve] == list(range(1, 11))
    assert curve == sorted(curve, key=lambda row: -row.train_loss)
    test_rows = filter_by_split("test", predictions)
    assert curve[-1][3:] == pytest.approx(
        (
            log_loss(filter_by_split("train", predictions)),
            log_loss(test_rows),
            accuracy(test_rows),
        )
    )


def test_logistic_coefficients_reflect_location_rule(run):
    coefficients = {row.term: row.coefficient for row in run("logistic_coefficients")}
    assert list(coefficients) == [*LEARNABLE_FEATURES, "intercept"]
    assert coefficients["latitude"] + 2 * coefficients["longitude"] > 5


def test_depth_grid(run, data_dir):
    grid = sorted(run("forest_depth_grid"))
    n_used = len(labels_by_row(data_dir("learnable")))
    assert [row[:3] for row in grid] == [
        (depth, fold, n_used) for depth in (10, 15, 20, 30) for fold in range(4)
    ]
    for row in grid:
        folds = [other for other in grid if other.max_depth == row.max_depth]
        assert row.mean_accuracy == pytest.approx(
            fmean(fold.n_correct / fold.n_validation for fold in folds)
        )
        assert row.mean_accuracy > 0.9
    assert {row.max_depth for row in grid if row.chosen} == {
        max(grid, key=lambda row: row.mean_accuracy).max_depth
    }


def test_depth_by_f1(run):
    grid = run("quick_forest_depth_by_f1")
    assert [row.max_depth for row in grid if row.mean_f1 > 0.9] == [5, 10]
    assert [row for row in grid if row.chosen] == [
        max(grid, key=lambda row: row.mean_f1)
    ]


def test_out_of_fold_predictions_assign_each_site_to_one_fold(run, data_dir):
    rows = run("out_of_fold_by_site")
    assert sorted((row.row_id, row.label) for row in rows) == sorted(
        labels_by_row(data_dir("learnable")).items()
    )
    assert len({(row.loc_id, row.fold) for row in rows}) == len(
        {row.loc_id for row in rows}
    )
    assert accuracy(rows) > 0.9


def test_grouping_folds_by_site_prevents_label_leakage(spark, tmp_path):
    rng = random.Random(1)
    sites = [
        {"loc_id": f"L{i}", "latitude": i, "agelaius_phoeniceus": rng.randrange(2)}
        for i in range(80)
    ]
    checklists = [site | {"row_id": row_id} for row_id, site in enumerate(10 * sites)]
    table_dir = datasets.write_tables(
        tmp_path,
        checklists=checklists,
        feature_names=datasets.make_names_rows(["LATITUDE"]),
    )
    assert (
        accuracy(
            filter_by_split(
                "test", QUERIES["train_on_imputed"](spark, table_dir).collect()
            )
        )
        > 0.8
    )
    assert accuracy(QUERIES["out_of_fold_by_site"](spark, table_dir).collect()) < 0.65


def test_f1_penalizes_ignoring_minority_class(spark, tmp_path):
    """With uninformative features, the forest always predicts 0: accuracy is 0.8, but F1 is only 0.8 * 8 / 9."""
    checklists = [
        {"row_id": i, "latitude": i % 2, "agelaius_phoeniceus": float(i % 5 == 0)}
        for i in range(1000)
    ]
    table_dir = datasets.write_tables(
        tmp_path,
        checklists=checklists,
        feature_names=datasets.make_names_rows(["LATITUDE"]),
    )
    grid = QUERIES["quick_forest_depth_by_f1"](spark, table_dir).collect()
    assert [row.mean_f1 for row in grid] == pytest.approx(2 * [0.8 * 8 / 9], abs=0.01)


def test_feature_importance_ranks_predictive_features_first(run):
    ranking = sorted(
        run("forest_feature_importance"), key=lambda row: row.importance_rank
    )
    assert {row.feature_name for row in ranking[:2]} == {"latitude", "longitude"}
    assert ranking[-1] == ("bcr", 2, 0.0, 5)
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def test_sample_curve(run):
    *samples, full_sample = sorted(run("forest_sample_curve"))
    assert full_sample.n_train + full_sample.n_test == full_sample.n_used
    assert full_sample.accuracy > 0.9
    for sample in samples:
        assert sample.n_test == full_sample.n_test
        assert_binomial(
            sample.n_train, full_sample.n_train, sample.sample_permille / 1000
        )


@pytest.mark.parametrize(
    "name",
    ["train_logistic", "train_boosted_trees", "train_on_imputed", "train_tuned_forest"],
)
def test_models_outperform_baseline_on_supplied_tables(run, name):
    test_rows = filter_by_split("test", run(name, "sf0.01"))
    assert accuracy_over_baseline(test_rows) >= 0.04
    assert (
        accuracy(test_rows) < 0.95
    ), "only a leak of the label explains these tables so well"


@pytest.mark.parametrize("name", [*HOLD_OUT_QUERIES, "train_on_imputed"])
def test_single_class_data_yields_constant_predictions(run, name):
    assert {(row.label, row.prediction) for row in run(name, "always_seen")} == {(1, 1)}


@pytest.mark.parametrize("tables", ["featureless", "empty"])
@pytest.mark.parametrize(
    "name",
    [
        *HOLD_OUT_QUERIES,
        *(
            "train_tuned_forest",
            "train_quick_forest",
            "train_large_forest",
            "train_on_imputed",
            "compare_classifiers",
        ),
        *(
            "logistic_coefficients",
            "boosting_loss_by_round",
            "forest_depth_grid",
            "quick_forest_depth_by_f1",
        ),
        *(
            "forest_feature_importance",
            "export_trained_forest_nodes",
            "model_save_load_parity",
        ),
        *("raw_to_submission_resumable", "score_any_saved_model"),
    ],
)
def test_returns_no_rows_without_training_data(run, name, tables):
    assert run(name, tables) == []


def test_reports_keep_their_rows_when_no_model_can_be_fitted(run):
    assert {row.prediction for row in run("out_of_fold_by_site", "narrow")} == {None}
    assert {
        row.prediction for row in run("train_per_species_forests", "featureless")
    } == {None}
    assert [row.accuracy for row in run("forest_sample_curve", "empty")] == [
        None,
        None,
        None,
    ]
    assert (
        run("forest_depth_grid", "narrow")
        == run("logistic_coefficients", "always_seen")
        == []
    )


@pytest.mark.parametrize(
    "name",
    [
        "train_logistic",
        "train_boosted_trees",
        "train_on_imputed",
        "out_of_fold_by_site",
    ],
)
def test_rows_with_corrupt_values_are_still_scored(run, data_dir, name):
    rows = run(name, "awkward")
    assert sorted((row.row_id, row.label) for row in rows) == sorted(
        labels_by_row(data_dir("awkward")).items()
    )
    assert {row.prediction for row in rows} <= {0, 1}
