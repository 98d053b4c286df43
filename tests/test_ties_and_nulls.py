"""Test the analysis jobs on six valid images against hand-computed expected values.

Only the first pixel can be nonzero. With k = 2 the centres are 1 and 11, so image 3 is equidistant
and is assigned to cluster 0. With k = 3 they are 2, 2 and 22: cluster 1 is empty, and image 5
forms a singleton cluster.

====  =====  =====  ======  =====  =====
id    pixel  label  writer  k = 2  k = 3
====  =====  =====  ======  =====  =====
1     0      1      9       0      0
2     2      0      9       0      0
3     6      7      9       0      0
4     8      7      9       1      0
5     14     7      null    1      2
====  =====  =====  ======  =====  =====
"""

import pytest

from glyphmeans.plans import evaluation, exploration, interpretation, loading
from tests import made_up
from tests.made_up import make_image

# Mean squared distance from each image to its own cluster and to the other cluster, for k = 2.
EXPECTED_SILHOUETTE_TERMS = [
    (20, 130),
    (10, 90),
    (26, 34),
    (36, 104 / 3),
    (36, 404 / 3),
]
EXPECTED_SILHOUETTES = [11 / 13, 8 / 9, 4 / 17, -1 / 27, 74 / 101]


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    """Return a function that runs a job and collects filtered, sorted rows as approximate tuples."""
    image_specs = [
        (1, 1, 0, 9),
        (2, 0, 2, 9),
        (3, 7, 6, 9),
        (4, 7, 8, 9),
        (5, 7, 14, None),
    ]
    train_rows = [
        (image_id, label, make_image(p0=pixel), writer)
        for image_id, label, pixel, writer in image_specs
    ]
    libsvm_rows = [
        (1, "train", "7 1:0 9:2"),
        (2, "train", "7.0"),
        (3, "train", None),
        (4, "test", "x"),
    ]
    centres_by_k = {2: (1, 11), 3: (2, 2, 22)}
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("by_hand"),
        digits_train=[*train_rows, (6, None, None, 9), (7, 1, [1.0], 9)],
        digits_test=[(1, 0, make_image(p0=255), None)],
        digit_lines=libsvm_rows,
        given_centres=[
            (task, k, cluster, make_image(p0=pixel))
            for task in ("four", "ten")
            for k, pixels in centres_by_k.items()
            for cluster, pixel in enumerate(pixels)
        ],
    )

    def run_job(job, condition="true", **options):
        result_df = job(spark, data_dir, **options).filter(condition)
        return [
            pytest.approx(tuple(row))
            for row in result_df.orderBy(result_df.columns).collect()
        ]

    return run_job


def test_data_profiling_jobs(rows):
    assert rows(exploration.profile_libsvm) == [
        ("test", 1, 0, 0, 1, 0, None, None),
        ("train", 3, 2, 1, 0, 1, 9, 1.0),
    ]
    assert rows(exploration.profile_points) == [
        ("all", 8, 3, 1, 1, 784, 2),
        ("test", 1, 1, 0, 784, 784, 0),
        ("train", 7, 3, 1, 1, 784, 2),
    ]
    assert rows(exploration.preview_points, "image_id IN (1, 6, 7)") == [
        ("test", 1, 0, 784, 1, 255),
        ("train", 1, 1, 784, 0, 0),
        ("train", 6, None, None, None, None),
        ("train", 7, 1, 1, None, None),
    ]
    assert rows(exploration.class_distribution, "split = 'train'") == [
        ("train", None, 1, 1 / 7),
        ("train", 0, 1, 1 / 7),
        ("train", 1, 2, 2 / 7),
        ("train", 7, 3, 3 / 7),
    ]


def test_pixel_statistics_by_class(rows):
    assert rows(loading.features_only) == [("test", 1, 0, 255), ("train", 2, 0, 2)]
    assert rows(exploration.intensity_histogram, "label = 1 OR level = 14") == [
        (1, 0, 784, 1, 1),
        (7, 14, 1, 1, 1 / (3 * 784)),
    ]
    first_pixel_filter = "label > 0 AND grid_row + grid_col = 0"
    assert rows(exploration.class_mean_images, first_pixel_filter) == [
        (1, 0, 0, 1, 0, None),
        (7, 0, 0, 3, 28 / 3, (52 / 3) ** 0.5),
    ]
    # Class 1 is a singleton and scores 0; class 7 has a = 34, 20, 50 and b = 36, 64, 196.
    expected_silhouette = (2 / 36 + 44 / 64 + 146 / 196) / 4
    assert rows(exploration.class_pair_separability, "label_a = 1") == [
        (1, 7, 4, 28 / 3, expected_silhouette)
    ]


def test_silhouette_per_image_cluster_and_split(rows):
    assignments = [(1, 1, 0, 1), (2, 0, 0, 1), (3, 7, 0, 1), (4, 7, 1, 0), (5, 7, 1, 0)]
    assert rows(evaluation.silhouette_per_image, k=2) == [
        (*row, *distances, score)
        for row, distances, score in zip(
            assignments, EXPECTED_SILHOUETTE_TERMS, EXPECTED_SILHOUETTES, strict=True
        )
    ]
    assert rows(evaluation.silhouette_per_cluster, "cluster > 0") == [
        (2, 1, 2, sum(EXPECTED_SILHOUETTES[3:]) / 2, -1 / 27, 1),
        (3, 2, 1, 0, 0, 0),
    ]
    assert rows(evaluation.train_test_scores, "k = 2") == [
        (2, "test", 1, 244**2, None, False),
        (2, "train", 5, 9, sum(EXPECTED_SILHOUETTES) / 5, True),
    ]


def test_wssse_and_validity_indices(rows):
    assert rows(evaluation.wssse_by_k) == [(2, 5, 45, None), (3, 5, 120, -75 / 45)]
    # The sum of squares is 120 in total and 56 / 3 + 18 within clusters.
    # The mean cluster radii are 20 / 9 and 3.
    within_ss = 110 / 3
    assert rows(evaluation.validity_indices, "k = 2") == [
        (2, 5, 2, (120 - within_ss) / (within_ss / 3), (20 / 9 + 3) / (25 / 3))
    ]


def test_cluster_membership_jobs(rows):
    assert rows(interpretation.cluster_sizes) == [
        (2, 0, 3, 0.6),
        (2, 1, 2, 0.4),
        (3, 0, 4, 0.8),
        (3, 2, 1, 0.2),
    ]
    assert rows(interpretation.cluster_exemplars, "k = 2", count=1) == [
        (2, 0, "farthest", 1, 3, 7, 25),
        (2, 0, "nearest", 1, 1, 1, 1),
        (2, 1, "farthest", 1, 4, 7, 9),
        (2, 1, "nearest", 1, 4, 7, 9),
    ]
    assert rows(interpretation.cluster_minority_images, k=2) == [
        (1, 1, 0, 0, 1),
        (3, 7, 0, 0, 25),
    ]
    assert rows(interpretation.cluster_transitions) == [
        (2, 0, 0, 3, 1),
        (2, 1, 0, 1, 0.5),
        (2, 1, 2, 1, 0.5),
    ]
    assert rows(interpretation.writer_cluster_mix, "label = 7", k=2) == [
        (9, 7, 2, 2, 0, 0.5, 0.5)
    ]
    assert rows(interpretation.holdout_confusion, k=2) == [(0, 7, 1, 1)]


def test_cluster_visualisation_jobs(rows):
    assert rows(interpretation.centre_grid, "grid_row + grid_col = 0", k=3) == [
        (0, 0, 0, 2, 4),
        (1, 0, 0, 2, None),
        (2, 0, 0, 22, 14),
    ]
    # Intensity is quantised in nine steps; 14 is just under half a step, so it renders as blank.
    # Cluster 1 is empty and is not rendered.
    assert rows(interpretation.cluster_sketches, "grid_row = 0", k=3) == [
        (0, 0, " " * 28),
        (2, 0, " " * 28),
    ]
    assert rows(interpretation.distinguishing_pixels, "cluster = 1", k=2, count=2) == [
        (1, 1, 0, 11, 8 / 3),
        (1, 2, 1, 0, 0),
    ]
