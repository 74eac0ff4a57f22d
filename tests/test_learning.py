"""Evaluate the machine learning jobs on holdout data and synthetic duplicates."""

import random
import string
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest

from lorehouse.plans.learning import body_types, matching, queries
from lorehouse.schema import PEOPLE
from lorehouse.sources.dataset import Dataset
from tests.catalogue import feed_row, make_df, person, write_tables
from tests.comparing import collect_sorted_rows


def test_mass_model_beats_linear_baseline_on_holdout(spark, sample_dir):
    predictions = queries.impute_mass(spark, sample_dir).toPandas()
    labelled = predictions.dropna(subset="mass")
    training = labelled[~labelled.holdout]
    holdout = labelled[labelled.holdout]
    assert (
        predictions.holdout.sum() == len(holdout)
        and 0.15 <= len(holdout) / len(labelled) <= 0.25
    )
    baseline = np.polynomial.Polynomial.fit(
        np.log(training.height), np.log(training.mass), 1
    )
    baseline_mae = np.abs(
        baseline(np.log(holdout.height)) - np.log(holdout.mass)
    ).mean()
    assert (
        np.abs(np.log(holdout.predicted_mass / holdout.mass)).mean()
        < 0.8 * baseline_mae
    )


def test_eye_color_model_is_at_least_as_accurate_as_mode_per_skin_color(
    spark, sample_dir
):
    skin_by_id = dict(
        collect_sorted_rows(
            Dataset(spark, sample_dir).read(PEOPLE), "api_id", "skin_color"
        )
    )
    labelled = (
        queries.impute_eye_color(spark, sample_dir)
        .where("eye_color IS NOT NULL")
        .collect()
    )
    holdout = [row for row in labelled if row.holdout]
    counts_by_skin = defaultdict(Counter)
    for row in labelled:
        if not row.holdout:
            counts_by_skin[skin_by_id[row.api_id]][row.eye_color] += 1
    mode_by_skin = {
        skin: min(counts, key=lambda color: (-counts[color], color))
        for skin, counts in counts_by_skin.items()
    }
    assert 0.15 <= len(holdout) / len(labelled) <= 0.25
    baseline_accuracy = np.mean(
        [mode_by_skin.get(skin_by_id[row.api_id]) == row.eye_color for row in holdout]
    )
    assert (
        np.mean([row.predicted_color == row.eye_color for row in holdout])
        >= baseline_accuracy
    )


def test_predictions_are_valid_on_edge_case_data(spark, awkward_dir, large_cluster):
    masses = queries.impute_mass(spark, awkward_dir).toPandas()
    assert (
        len(masses)
        and (masses.predicted_mass > 0).all()
        and np.isfinite(masses.predicted_mass).all()
    )
    colors = queries.impute_eye_color(spark, awkward_dir).collect()
    training_labels = {row.eye_color for row in colors if not row.holdout} - {None}
    assert len(colors) == Dataset(spark, awkward_dir).read(PEOPLE).count()
    assert all(
        row.predicted_color in training_labels and 0 < row.confidence <= 1
        for row in colors
    )


@pytest.mark.parametrize(
    "query, label, prediction",
    [
        (queries.impute_mass, "mass", "predicted_mass"),
        (queries.impute_eye_color, "eye_color", "predicted_color"),
    ],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, tmp_path_factory, query, label, prediction
):
    def predict(people):
        return query(
            spark, write_tables(tmp_path_factory.mktemp("people"), people=people)
        )

    people = [
        person(i, height=str(100 + i), mass=str(i), eye_color=str(i % 3))
        for i in range(1, 80)
    ]
    original_df = predict(people)
    holdout_ids = {
        api_id
        for (api_id,) in collect_sorted_rows(original_df.where("holdout"), "api_id")
    }
    relabelled_df = predict(
        [
            row | {label: "9999"} if row["api_id"] in holdout_ids else row
            for row in people
        ]
    )
    assert holdout_ids and collect_sorted_rows(
        relabelled_df, "api_id", prediction
    ) == collect_sorted_rows(original_df, "api_id", prediction)


@pytest.mark.parametrize(
    "known, mass, color", [({}, None, None), ({"mass": "1", "eye_color": ""}, 1, "")]
)
def test_imputation_with_zero_or_one_training_row(spark, tmp_path, known, mass, color):
    data_dir = write_tables(
        tmp_path,
        people=[
            person(1, height="170", **known),
            person(2, height="90", skin_color="x"),
        ],
    )
    assert (
        collect_sorted_rows(
            queries.impute_mass(spark, data_dir), "holdout", "predicted_mass"
        )
        == [(False, mass)] * 2
    )
    assert (
        collect_sorted_rows(
            queries.impute_eye_color(spark, data_dir), "predicted_color"
        )
        == [(color,)] * 2
    )


def assert_converged(assignments_df, num_clusters):
    points = assignments_df.toPandas()
    centroids = np.unique(
        points[["cluster", "center_log_height", "center_log_mass"]].to_numpy(), axis=0
    )
    assert centroids[:, 0].tolist() == list(range(1, num_clusters + 1))
    assert centroids[:, 1:].tolist() == sorted(centroids[:, 1:].tolist())
    assert (
        np.abs(
            points.groupby("cluster")[["log_height", "log_mass"]].mean().to_numpy()
            - centroids[:, 1:]
        ).max()
        <= 0.01
    )
    distances = np.linalg.norm(
        points[["log_height", "log_mass"]].to_numpy()[:, None] - centroids[:, 1:],
        axis=2,
    )
    assert (
        distances[np.arange(len(points)), points.cluster - 1]
        <= distances.min(axis=1) + 1e-9
    ).all()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_body_type_clustering_converges_and_is_deterministic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assignments_df = queries.body_type_clusters(spark, data_dir)
    assert_converged(assignments_df, 5)
    refit_df = body_types.fit_body_types(
        Dataset(spark, data_dir).read(PEOPLE).repartition(7)
    )
    assert collect_sorted_rows(refit_df) == collect_sorted_rows(
        assignments_df.select(*refit_df.columns).distinct()
    )


@pytest.mark.parametrize(
    "heights, clusters",
    [
        (["170"] * 9 + ["90"], 2),
        ([f"170.000000000{i}" for i in range(8)] + ["170"] * 500, 5),
    ],
)
def test_body_type_clustering_with_few_or_nearly_identical_points(
    spark, heights, clusters
):
    people_df = make_df(
        spark,
        PEOPLE,
        [person(i, height=height, mass="70") for i, height in enumerate(heights)],
    )
    assert_converged(
        body_types.assign_body_types(people_df, body_types.fit_body_types(people_df)),
        clusters,
    )


def make_random_traits(rng):
    categorical_cols = ("hair_color", "skin_color", "eye_color", "gender")
    categorical_traits = {
        name: rng.choice(["unknown", *"abcdef"]) for name in categorical_cols
    }
    numeric_traits = {
        name: str(rng.randint(20, 250)) for name in ("height", "mass", "birth_year")
    }
    return {
        **categorical_traits,
        **numeric_traits,
        "homeworld_id": rng.choice([None, *range(30)]),
    }


@pytest.mark.parametrize("namesakes", [256, 257, 5_000])
def test_matching_is_accurate_and_scales_linearly_with_common_names(spark, namesakes):
    rng = random.Random(5)
    people = [person(i, **make_random_traits(rng)) for i in range(namesakes)]
    true_matches = {10_000 + i: i for i in rng.sample(range(namesakes), 100)}
    incoming = [
        people[i] | {"api_id": api_id, "hair_color": rng.choice("ab")}
        for api_id, i in true_matches.items()
    ]
    incoming += [person(20_000 + i, **make_random_traits(rng)) for i in range(100)]
    incoming, people = make_df(spark, PEOPLE, incoming), make_df(spark, PEOPLE, people)

    with mock.patch.object(matching, "fit_model", wraps=matching.fit_model) as fit_spy:
        matches_df, model = matching.match_new_people(incoming, people)
    matches = dict(
        collect_sorted_rows(matches_df.where("is_match"), "api_id", "stored_api_id")
    )
    true_positives = len(matches.items() & true_matches.items())
    assert true_positives >= 0.97 * len(matches) and true_positives >= 95
    agreement_probs = dict(zip(matching.MATCH_FIELDS, model.agreement_if_same))
    assert (
        agreement_probs["birth_year"] > 0.95
        and agreement_probs["hair_color"] < 0.5
        and 0.45 < model.share_stored[1] < 0.55
    )
    assert 200 <= fit_spy.call_args.args[0].count() <= 200 * len(matching.BLOCKING_KEYS)


def find_best_matches_brute_force(incoming_df, people_df, model):
    """Return each incoming person's best match among names within Hamming distance 1. Assumes equal-length names."""
    stored, (prior, weights), best_matches = (
        matching.build_match_profiles(people_df).collect(),
        model.log_odds(),
        {},
    )
    name_counts = Counter(old.spelling for old in stored)

    def score_pair(new, old):
        agreement_mask = [
            new[name] is not None and new[name] == old[name]
            for name in matching.MATCH_FIELDS
        ]
        return (
            prior[int(new.spelling == old.spelling)]
            - np.log(name_counts[old.spelling])
            + weights[agreement_mask].sum()
        )

    for new in matching.build_match_profiles(incoming_df).collect():
        candidates = [
            old
            for old in stored
            if sum(a != b for a, b in zip(new.spelling, old.spelling)) <= 1
        ]
        best_matches[new.api_id] = min(
            (-score_pair(new, old), old.api_id) for old in candidates
        )[1]
    return best_matches


@pytest.mark.parametrize(
    "hot", [False, True], ids=["two namesakes", "hundreds of namesakes"]
)
def test_best_matches_agree_with_brute_force(spark, large_cluster, hot):
    rng = random.Random(6)
    rare_names = [
        "".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(300)
    ]
    names = rng.choices(["Aro", "Arr"], k=600) if hot else rare_names * 2
    people = [
        person(i, name, **make_random_traits(rng)) for i, name in enumerate(names)
    ]
    people += [people[i] | {"api_id": 1_000 + i} for i in range(500, 510)]
    true_matches = {10_000 + i: i for i in range(500, 600)}
    incoming = []
    for api_id, i in true_matches.items():
        changed_cols = rng.sample(["height", "mass", "birth_year"], 2 + i % 2)
        replacements = rng.choice(
            [make_random_traits(rng), dict.fromkeys(changed_cols, "unknown")]
        )
        incoming.append(
            people[i]
            | {"api_id": api_id}
            | {name: replacements[name] for name in changed_cols}
        )
    incoming += [
        person(20_000 + i, names[i], **make_random_traits(rng)) for i in range(50)
    ]
    incoming, people = make_df(
        spark, PEOPLE, [*incoming, person(30_000, names[0])]
    ), make_df(spark, PEOPLE, people)

    matches_df, model = matching.match_new_people(incoming, people)
    actual = dict(collect_sorted_rows(matches_df, "api_id", "stored_api_id"))
    expected = find_best_matches_brute_force(incoming, people, model)
    assert (
        actual == expected
    ), f"{len(expected.items() - actual.items())} of {len(expected)} are not the best"
    assert len(actual.items() & true_matches.items()) >= 90
