"""Loaders for the points and centres that most jobs take as input.

A job's optional ``centres`` parameter is the path of a table saved by a fit or an analysis.
When set, that table is read instead of ``given_centres``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from glyphmeans.layout import ALL_TASKS, DIGIT_IMAGES, TASKS
from glyphmeans.operators.model import Model
from glyphmeans.operators.saved import load_models_by_task
from glyphmeans.operators.select import (
    filter_labels,
    get_task_label_union,
    explode_by_task,
    filter_valid_points,
)
from glyphmeans.sources.folders import Folder
from glyphmeans.sources.tables import read_digits, read_table, get_table_path


def load_digit_points(
    spark: SparkSession,
    data_dir: str,
    split: str = "all",
    labels: Iterable[int] | None = None,
) -> DataFrame:
    """Load a split's valid images, including unlabelled ones unless filtered by ``labels``."""
    points = read_digits(spark, data_dir, split)
    return filter_valid_points(
        points if labels is None else filter_labels(points, labels), DIGIT_IMAGES
    )


def get_task_labels(task: str) -> Sequence[int]:
    """Return the digit labels of a task, raising ``ValueError`` if the task is unknown."""
    if task not in ALL_TASKS:
        raise ValueError(f"task must be one of {sorted(ALL_TASKS)}, not {task!r}")
    return ALL_TASKS[task]


def get_centres_path(data_dir: str, centres: str | None = None) -> str:
    """Return the path of the table that ``load_given_model`` reads."""
    return centres or get_table_path(data_dir, "given_centres")


def load_given_model(
    spark: SparkSession,
    data_dir: str,
    task: str,
    k: int | None = None,
    centres: str | None = None,
) -> Model:
    """Load a task's centres for one k or all. A saved single-task model is used for any task."""
    if centres is None:
        get_task_labels(task)
        given_centres = read_table(spark, data_dir, "given_centres").filter(
            col("task") == task
        )
        return Model.from_frame(
            given_centres if k is None else given_centres.filter(col("k") == k),
            DIGIT_IMAGES,
        )
    models = load_models_by_task(Folder(spark, centres), DIGIT_IMAGES)
    model = next(iter(models.values())) if len(models) == 1 else models.get(task)
    if model is None:
        raise ValueError(
            f"{centres} has centres for the tasks {sorted(models)}, not for {task!r}"
        )
    if k is not None and (k,) not in model.sets:
        raise ValueError(
            f"{centres} has centres for k in {sorted(n for (n,) in model.sets)}, not {k}"
        )
    return model if k is None else model.only([(k,)])


def load_task_inputs(
    spark: SparkSession,
    data_dir: str,
    task: str,
    k: int | None = None,
    centres: str | None = None,
) -> tuple[DataFrame, Model]:
    """Load the valid training images and the centres for a task."""
    points = load_digit_points(spark, data_dir, "train", get_task_labels(task))
    return points, load_given_model(spark, data_dir, task, k, centres)


def load_all_task_inputs(
    spark: SparkSession, data_dir: str, centres: str | None = None
) -> tuple[DataFrame, Model]:
    """Load the same inputs as ``load_task_inputs`` for all ``TASKS``, keyed by column ``task``."""
    points = explode_by_task(
        load_digit_points(spark, data_dir, "train", get_task_label_union(TASKS)), TASKS
    )
    if centres is None:
        given_centres = read_table(spark, data_dir, "given_centres").filter(
            col("task").isin(*TASKS)
        )
        return points, Model.from_frame(given_centres, DIGIT_IMAGES, by="task")
    models = load_models_by_task(Folder(spark, centres), DIGIT_IMAGES)
    centre_sets = {
        (task, *key): centre_set
        for model_task, model in models.items()
        for task in TASKS
        if model_task in (task, None)
        for key, centre_set in model.sets.items()
    }
    if not centre_sets:
        raise ValueError(f"{centres} has centres for none of the tasks {list(TASKS)}")
    return points, Model.blank(points, "task").with_sets(centre_sets)
