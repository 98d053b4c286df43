"""Tests for table and LIBSVM loading: saved output, quarantined records and reruns."""

import math
import re

import numpy as np
import pytest

from glyphmeans.errors import FolderInUseError
from glyphmeans.plans import analysis, loading
from glyphmeans.sources.folders import Folder
from glyphmeans.sources.libsvm import parse_lines, read_lines
from glyphmeans.sources.store import read_points
from glyphmeans.sources.tables import as_points, read_digits
from tests import brute_force, made_up
from tests.checking import collect_to_pandas


def test_load_points_saves_valid_images_and_is_idempotent(spark, odd_dir, output):
    loading.load_points(spark, odd_dir, output)
    loading.load_points(spark, odd_dir, output)
    loaded = Folder(spark, output) / "loaded"
    expected, _ = brute_force.load_images(odd_dir, ("train", "test"))
    expected = expected.sort_values(["split", "image_id"])

    saved = collect_to_pandas(read_points(loaded), "split", "id")
    assert list(saved.columns) == ["id", "label", "features", "split"]
    assert saved.id.tolist() == expected.image_id.tolist()
    assert np.array_equal(np.stack(saved.features), np.stack(expected.features))
    assert read_points(loaded, "test").count() == sum(expected.split == "test")

    quarantine = collect_to_pandas(spark.read.parquet(f"{output}/loaded/quarantine"))
    expected_counts = {"bad_value": 12, "wrong_length": 6, "null_vector": 2}
    assert quarantine.status.value_counts().to_dict() == expected_counts


def test_loads_single_split_and_rejects_unknown_split(spark, odd_dir):
    assert set(
        collect_to_pandas(loading.load_points(spark, odd_dir, split="test")).split
    ) == {"test"}
    with pytest.raises(ValueError, match="'train', 'test' or 'all'"):
        read_digits(spark, odd_dir, "validation")


def test_parse_lines_assigns_status_and_reason(spark):
    expected = {line: ("ok", None) for line in made_up.VALID_LINES}
    expected |= {line: ("skipped", None) for line in made_up.SKIPPED_LINES}
    expected |= {
        line: ("malformed", reason) for line, reason in made_up.MALFORMED_LINES.items()
    }
    parsed = parse_lines(spark.createDataFrame(zip(expected), "line string")).collect()
    assert {row.line: (row.status, row.reason) for row in parsed} == expected


def test_load_libsvm_matches_spark_builtin_reader(spark, tmp_path, output):
    lines = [
        made_up.to_libsvm_line(i, made_up.make_separable_image(i)) for i in range(10)
    ]
    # The last line of the test split is intentionally malformed.
    for split, text in {
        "train": "\n".join(lines),
        "test": "3\r\n# note\n3 2:1 1:1\n",
    }.items():
        (tmp_path / "text" / split).mkdir(parents=True)
        (tmp_path / "text" / split / "a b+c.txt").write_text(text)
    assert loading.load_libsvm(spark, str(tmp_path / "text"), output).count() == 13

    loaded = Folder(spark, output) / "loaded"
    builtin_df = spark.read.format("libsvm").load(
        str(tmp_path / "text/train"), numFeatures=784
    )
    expected = collect_to_pandas(as_points(builtin_df), "label")
    train = collect_to_pandas(read_points(loaded, "train"), "label")
    assert np.array_equal(np.stack(train.features), np.stack(expected.features))
    assert [row.features for row in read_points(loaded, "test").collect()] == [
        made_up.make_image()
    ]
    assert collect_to_pandas(read_points(loaded)).id.is_unique

    (bad_row,) = spark.read.parquet(f"{output}/loaded/quarantine").collect()
    assert (bad_row.split, bad_row.line, bad_row.reason) == (
        "test",
        "3 2:1 1:1",
        "index_order",
    )


def write_text_files(folder, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def test_detects_source_change_with_same_file_size(spark, tmp_path, output):
    source = write_text_files(tmp_path / "text", {"train/a.txt": "7 1:2"})
    for _ in range(2):
        assert loading.load_libsvm(spark, source, output).first().label == 7
    write_text_files(tmp_path / "text", {"train/a.txt": "1 1:9"})
    with pytest.raises(FolderInUseError):
        loading.load_libsvm(spark, source, output)


def test_infers_split_from_path_at_any_depth(spark, tmp_path):
    splits = {
        "train/day1/a.txt": "train",
        "test/train/train_or_test.txt": "test",
        "test/b.txt": "test",
        "day2/split=test/c.txt": "test",
        "extra/day3/d.txt": "extra",
        "digits-Train.txt": "train",
        "latest.txt": "my files",
    }
    source = write_text_files(tmp_path / "my files", {name: name for name in splits})
    assert dict(read_lines(spark, source).select("line", "split").collect()) == splits
    for subpath in ("train", "digits-Train.txt"):
        assert {
            row.split for row in read_lines(spark, f"{source}/{subpath}").collect()
        } == {"train"}


def test_analyses_train_and_test_files_with_custom_dims_and_range(spark, tmp_path):
    files = {"a": "-1 1:-9\n-1 1:-8\n+1 3:9\n2 1:1\n1 4:1\n1 1:11", "a.t": "1 3:8"}
    source = write_text_files(tmp_path, files)
    options = {
        "test_file": f"{source}/a.t",
        "dims": 3,
        "low": -10,
        "high": 10,
        "labels": (-1, 1),
    }
    result = analysis.analyse_text_files(
        spark, f"{source}/a", tasks={"all": (-1, 1)}, ks=[2], **options
    )
    assert collect_to_pandas(result).groupby("cluster").label.agg(
        tuple
    ).sort_values().tolist() == [
        (-1, -1),
        (1, 1),
    ]


def reference_parse_line(line: str) -> tuple[int, dict[int, float]] | None:
    number_pattern = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    label, *items = re.split(" +", line)
    items_valid = all(re.fullmatch(f"[0-9]+:{number_pattern}", item) for item in items)
    if not (items_valid and re.fullmatch(number_pattern, label)):
        return None
    indices = [int(item.split(":")[0]) for item in items]
    values = [float(item.split(":")[1]) for item in items]
    is_ascending = all(
        a < b for a, b in zip([0, *indices], [*indices, 2**31], strict=True)
    )
    label_is_int32 = float(label).is_integer() and -(2**31) <= float(label) < 2**31
    if is_ascending and label_is_int32 and all(map(math.isfinite, values)):
        return int(float(label)), dict(zip(indices, values, strict=True))
    return None


def test_load_libsvm_dataset_parses_general_grammar(spark, tmp_path):
    # Synthetic input; the lines in the second list are intentionally malformed.
    lines = ["-1 1:-2.5E-3 2:-0", "+1e2 2147483647:1", "-2147483648", "2.50e1 3:+1e+2"]
    lines += [
        "2147483648",
        "1 2147483648:1",
        "1 1:1e999",
        "1e-1",
        "1 1:.5",
        "1 +1:1",
        "1 1:1e",
    ]
    lines += [*made_up.VALID_LINES, *made_up.MALFORMED_LINES]
    rows = [(i, ("train", "test")[i % 2], line) for i, line in enumerate(lines)]
    skipped = [(-2 - i, "test", line) for i, line in enumerate(made_up.SKIPPED_LINES)]
    data_dir = made_up.write_tables(
        tmp_path, digit_lines=[*rows, *skipped, (-1, "Train", "1")]
    )

    result = loading.load_libsvm_dataset(spark, data_dir).orderBy("line_id").collect()
    for row, (line_id, split, line) in zip(result, rows, strict=True):
        expected = ("malformed", 2**31 - 1, None, None, None, None)
        if parsed := reference_parse_line(line.strip(" \t\r")):
            label, items = parsed
            moment = sum((index - 1) * value for index, value in items.items())
            stats = sum(map(bool, items.values())), sum(items.values()), moment
            expected = ("ok", 2**31 - 1, label, *stats)
        assert row == (line_id, split, *expected), line


def test_loaded_dataset_has_uniform_dims_and_can_be_analysed(spark, tmp_path, output):
    files = {"set.train": "-1 1:1\n-1 1:2\n5 2:9\nbroken", "set.test": "5 2:8 4:0"}
    loading.load_libsvm_dataset(
        spark, write_text_files(tmp_path / "text", files), output
    )
    saved = spark.read.parquet(f"{output}/loaded/points").collect()
    assert sorted((row.split, row.features.toArray().tolist()) for row in saved) == [
        ("test", [0, 8, 0, 0]),
        ("train", [0, 9, 0, 0]),
        ("train", [1, 0, 0, 0]),
        ("train", [2, 0, 0, 0]),
    ]
    assert (
        spark.read.parquet(f"{output}/loaded/quarantine").first().reason == "bad_label"
    )
    options = {
        "table": "points",
        "id_column": "id",
        "vector_column": "features",
        "dims": 4,
    }
    result = analysis.analyse_embeddings(
        spark, f"{output}/loaded", labels=(-1, 5), ks=[2], **options
    )
    assert collect_to_pandas(result).groupby("cluster").label.nunique().tolist() == [
        1,
        1,
    ]


def test_load_embeddings_supports_custom_column_names(spark, tmp_path, output):
    rows = [
        (-1, 1.0, [3, 4]),
        (6, None, [0, 0]),
        (2, 2.0, [1, 2, 2]),
        (3, 3.0, [1, 1, 1]),
    ]
    df = spark.createDataFrame(rows, "key int, class double, values array<int>")
    df.write.parquet(str(tmp_path / "mine.parquet"))
    columns = {"id_column": "key", "label_column": "class", "vector_column": "values"}
    result = collect_to_pandas(
        loading.load_embeddings(spark, str(tmp_path), output, "mine", **columns), "id"
    )
    assert set(result.n_dims) == {2}
    assert result.is_valid.tolist() == [True, False, False, True]
    saved = read_points(Folder(spark, output) / "loaded").orderBy("id").collect()
    assert saved == [(-1, 1, [3.0, 4.0], "test"), (6, None, [0.0, 0.0], "test")]


def test_rejects_fractional_label(spark):
    df = spark.createDataFrame([(0.5, [1.0])], ["label", "features"])
    with pytest.raises(Exception, match="must be whole numbers"):
        as_points(df).collect()


def test_filter_labels_supports_custom_label_sets(spark, odd_dir):
    result = collect_to_pandas(
        loading.filter_labels(spark, odd_dir, {"odd": (-1, 10), "five": (5,)})
    )
    assert set(zip(result.task, result.label, strict=True)) == {
        ("odd", -1),
        ("odd", 10),
        ("five", 5),
    }
