"""Small synthetic test tables, including deliberately corrupted rows."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DIMS = 784
FIRST_DAY = datetime(2024, 3, 4, tzinfo=UTC)

_VECTOR_TYPE = pa.list_(pa.float64())
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_IMAGE_SCHEMA = {
    "image_id": pa.int64(),
    "label": pa.int32(),
    "features": _VECTOR_TYPE,
    "writer_id": pa.int64(),
}
SCHEMAS = {
    "digits_train": _IMAGE_SCHEMA,
    "digits_test": _IMAGE_SCHEMA,
    "digit_lines": {"line_id": pa.int64(), "split": pa.string(), "line": pa.string()},
    "digit_scans": {
        "scan_id": pa.int64(),
        **_IMAGE_SCHEMA,
        "scanned_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
    },
    "given_centres": {
        "task": pa.string(),
        "k": pa.int32(),
        "cluster": pa.int32(),
        "centre": _VECTOR_TYPE,
    },
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}

INVALID_VECTORS = [
    None,
    [],
    [1.0] * (DIMS - 1),
    [1.0] * (DIMS + 1),
    *(
        [1.0] * (DIMS - 1) + [invalid]
        for invalid in (None, np.nan, np.inf, -np.inf, -0.5, 255.5)
    ),
]

VALID_LINES = [
    "0",
    "7.0 1:255.0 784:0.25",
    "  1   3:0  4:83.5 \r",
    "\t8 007:010\t",
    "09.00 783:1 784:2",
]
SKIPPED_LINES = [None, "", " \t\r", "# a note", "  #ünïcode 1:2"]
# Deliberately corrupted synthetic lines, mapped to their expected rejection reasons.
MALFORMED_LINES = {
    "1:2 3:4": "bad_label",
    "10 1:2": "bad_label",
    "7.5 1:2": "bad_label",
    "7. 1:2": "bad_label",
    "+7 1:2": "bad_label",
    "７ 1:2": "bad_label",
    "7\t1:2": "bad_label",
    f"{'9' * 400} 1:2": "bad_label",
    "7 1:": "bad_item",
    "7 1:NaN": "bad_item",
    "7 1:2,5": "bad_item",
    "7 1:1e2": "bad_item",
    "7 1:-2": "bad_item",
    "7 1:2:3": "bad_item",
    "7 1.0:2": "bad_item",
    "7 1:2\r2:3": "bad_item",
    "7 1:2 ": "bad_item",
    "7 1:2 # a note": "bad_item",
    "7 0:2": "index_range",
    "7 785:2": "index_range",
    f"7 {2**70}:2": "index_range",
    "7 2:1 2:1": "index_order",
    "7 3:1 2:1": "index_order",
    "7" + " 1:2" * 20_000: "index_order",
    "7 1:255.01": "value_range",
}


def write_parquet_file(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, files: int = 3, **tables: list[tuple]) -> str:
    """Write each table as a Parquet directory under ``folder``. Omitted tables are empty."""
    for name in SCHEMAS:
        for part in range(files):
            rows = tables.get(name, [])[part::files]
            write_parquet_file(
                folder / f"{name}.parquet" / f"{part}.parquet", name, rows
            )
    return str(folder)


def make_image(**pixels: float) -> list[float]:
    """Return a blank image with the given pixels set, e.g. ``make_image(p0=255, p783=1)``."""
    vector = [0.0] * DIMS
    for name, value in pixels.items():
        vector[int(name[1:])] = float(value)
    return vector


def make_separable_image(image_id: int) -> list[float]:
    """Return an image of class ``image_id % 10``. Classes have disjoint nonzero pixels."""
    dims = np.arange(DIMS)
    values = 128 + (image_id * 31 + dims * 17 + (image_id * dims) % 251) % 128
    return np.where((dims < 780) & (dims % 10 == image_id % 10), values, 0.0).tolist()


def to_libsvm_line(label: int, vector: list[float]) -> str:
    return " ".join([str(label), *(f"{i + 1}:{v}" for i, v in enumerate(vector) if v)])


def make_points(spark, vectors, labels=None, partitions=2):
    """Build a DataFrame of points from short vectors or scalars."""
    labels = [0] * len(vectors) if labels is None else labels
    rows = [
        (point_id, label, np.atleast_1d(vector).astype(float).tolist())
        for point_id, (label, vector) in enumerate(zip(labels, vectors, strict=True))
    ]
    df = spark.createDataFrame(rows, "id bigint, label int, features array<double>")
    return df.coalesce(partitions)


def make_imbalanced_blobs(rng: np.random.Generator) -> np.ndarray:
    """Generate Gaussian blobs of widely varying size and variance, some with only duplicates."""
    blobs = [
        rng.normal(rng.normal(0, 100, 3), rng.choice([0, 1, 30]), (size, 3))
        for size in rng.choice([1, 2, 10, 100, 400], rng.integers(1, 9))
    ]
    return np.vstack(blobs).round(1)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with fractional pixels, a heavily duplicated image and all invalid row types."""
    rng = np.random.default_rng(7)
    prototypes = rng.uniform(0, 255, (10, DIMS)) * (rng.random((10, DIMS)) < 0.2)

    def sample_image(label: int) -> list[float]:
        weight = rng.uniform(0.3, 1.0)
        blended = (
            weight * prototypes[label] + (1 - weight) * prototypes[rng.integers(10)]
        )
        return np.round(blended * rng.uniform(0.7, 1.0, DIMS), 4).tolist()

    duplicate = sample_image(8)

    def make_digit_rows(count: int) -> list[tuple]:
        labels = rng.choice([0, 1, 7, 8, 0, 1, 7, 8, 2, 3], count).tolist()
        rows = [(label, sample_image(label)) for label in labels]
        rows += [(8, duplicate)] * (count * 2 // 3) + [
            (1, duplicate),
            (1, make_image()),
            (5, sample_image(5)),
        ]
        rows += [(label, sample_image(4)) for label in (None, -1, 10)]
        rows += [(i % 2, vector) for i, vector in enumerate(INVALID_VECTORS)]
        ids = (3 * rng.permutation(len(rows)) - 40).tolist()
        writers = rng.choice([None, 1, 1, 1, 2, 3, 4], len(rows))
        return [
            (image_id, *row, writer)
            for image_id, row, writer in zip(ids, rows, writers, strict=True)
        ]

    train = make_digit_rows(72)
    return {
        "digits_train": train,
        "digits_test": make_digit_rows(15),
        "digit_lines": _make_edge_case_lines(train),
        "digit_scans": _make_edge_case_scans(make_digit_rows(30), rng),
        "given_centres": _make_edge_case_centres(sample_image),
        "embeddings": _make_edge_case_embeddings(rng),
    }


def _make_edge_case_lines(images: list[tuple]) -> list[tuple]:
    lines = [to_libsvm_line(label, vector) for _, label, vector, _ in images[40:90]]
    lines += [*VALID_LINES, *SKIPPED_LINES, *MALFORMED_LINES]
    splits = ("train", "train", "test", "Train")
    return [(5 * i - 9, splits[i % 4], line) for i, line in enumerate(lines)]


def _make_edge_case_scans(images: list[tuple], rng: np.random.Generator) -> list[tuple]:
    scans = []
    for scan_id, (_, label, vector, writer) in zip(
        rng.permutation(len(images)).tolist(), images, strict=True
    ):
        # 12-hour steps produce many tied timestamps, and many at midnight.
        scan_time = FIRST_DAY + timedelta(hours=12 * int(rng.integers(5)))
        received_at = scan_time + timedelta(hours=int(rng.integers(-1, 30)))
        image_id = int(rng.integers(-44, -30))
        scanned_at = None if scan_id % 6 == 0 else scan_time
        scans.append(
            (scan_id, image_id, label, vector, writer, scanned_at, received_at)
        )
    return scans + scans[:7] + scans[:1] * 30


def _make_edge_case_centres(sample_image) -> list[tuple]:
    rows = []
    for task, labels in {"two": (0, 1), "four": (0, 8, 7, 1), "ten": range(10)}.items():
        for k in (2, 3, 4, 5, 10):
            centres = [sample_image(labels[i % len(labels)]) for i in range(k)]
            if k in (2, 4, 10):
                centres[0] = [255.0] * DIMS
            if k >= 5:
                centres[4] = centres[1]
                centres[2] = centres[2][:-1]
            rows += [
                (task, k, i, centre) for i, centre in reversed(list(enumerate(centres)))
            ]
    return rows


def _make_edge_case_embeddings(rng: np.random.Generator) -> list[tuple]:
    vectors = [rng.normal(size=64).tolist() for _ in range(60)]
    vectors += [vectors[0]] * 20 + [None, [], [1.0] * 63, [1.0] * 65]
    vectors += [[1.0] * 63 + [invalid] for invalid in (None, np.nan, np.inf)]
    labels = (0, 8, 7, 1, 3, None)
    return [(i - 20, vector, labels[i % 6]) for i, vector in enumerate(vectors)]
