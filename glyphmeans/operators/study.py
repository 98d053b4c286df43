"""End-to-end analysis: profile the data, filter classes, sweep k, and report on the best k.

The following tables are written to the output folder:

``profile``, ``class_counts``, ``feature_stats``
    Profiling statistics, computed before filtering by class.
``set_aside``
    Rows quarantined for an invalid vector, with the failure reason.
``centres``, ``scores``, ``clusters``, ``assignments``
    Fitted centres, scores, cluster summaries and cluster assignments for each task and k.
``best_clusters``, ``best_contingency``, ``best_centre_grid``
    Sizes and purity, cluster-by-label counts and centre pixel grids for each task's best k.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, when

from glyphmeans.functions.vectors import STATUS_OK
from glyphmeans.layout import DEFAULT_KS, ClassSets, VectorSpec
from glyphmeans.operators import explore, interpret, select
from glyphmeans.operators.assign import assign
from glyphmeans.operators.kmeans import validate_ks
from glyphmeans.operators.saved import fit_or_resume
from glyphmeans.operators.sweep import DEFAULT_METHOD, Sweep, get_fit_method, score
from glyphmeans.session import run_concurrently
from glyphmeans.sources.folders import Folder


@dataclass(frozen=True)
class AnalysisConfig:
    """Configuration for an analysis. All tasks and values of k share the same passes over the data.

    ``feature_stats`` needs a second scan and ``assignments`` grows with the input, so both tables
    are optional. ``strict`` raises an error if no points remain or no k has a score.
    ``all_valid`` skips validation for points already validated and saved by a loading job.
    """

    spec: VectorSpec
    tasks: ClassSets
    ks: Sequence[int] = DEFAULT_KS
    method: str = DEFAULT_METHOD
    feature_stats: bool = False
    assignments: bool = False
    strict: bool = False
    all_valid: bool = False

    def __post_init__(self) -> None:
        validate_ks(self.ks)
        get_fit_method(self.method)

    def settings(self) -> dict[str, Any]:
        """Return the settings that must match to resume an earlier run."""
        return {
            "dims": self.spec.dims,
            "tasks": {task: sorted(labels) for task, labels in self.tasks.items()},
            "ks": validate_ks(self.ks),
            "method": self.method,
        }

    def run(self, points: DataFrame, folder: Folder) -> None:
        """Run the analysis on unvalidated points, reusing tables and fits already in ``folder``."""
        if (folder / "best_clusters").exists():
            return
        with select.cached(self._checked(points)) as validated_df:
            # This write materialises the cache, so the concurrent steps do not race to populate it.
            (folder / "set_aside").write_once(
                validated_df.filter(col("status") != STATUS_OK).drop("features")
            )
            task_points = select.explode_by_task(
                validated_df.filter(isnotnull("features")), self.tasks
            )
            sweep, _ = run_concurrently(
                folder.spark,
                partial(self._cluster, task_points, folder),
                partial(self._explore, points, validated_df, folder),
            )
            self._report(
                sweep.require_score() if self.strict else sweep, task_points, folder
            )

    def _checked(self, points: DataFrame) -> DataFrame:
        """Add a validation status to every row and null out vectors that will not be clustered."""
        points = points.select("id", "label", "features", "split")
        if self.all_valid:
            validated_df = points.withColumns(
                {"n_dims": lit(self.spec.dims), "status": lit(STATUS_OK)}
            )
        else:
            validated_df = select.with_validation_status(points, self.spec)
        should_cluster = (col("status") == STATUS_OK) & col("label").isin(
            select.get_task_label_union(self.tasks)
        )
        return validated_df.withColumn(
            "features", when(should_cluster, col("features"))
        )

    def _cluster(self, task_points: DataFrame, folder: Folder) -> Sweep:
        unlabelled_df = select.drop_label(task_points)
        method = get_fit_method(self.method)
        fit = fit_or_resume(
            unlabelled_df, self.spec, self.tasks, self.ks, method, folder / "centres"
        )
        return score(task_points, fit)

    def _explore(
        self, points: DataFrame, validated_df: DataFrame, folder: Folder
    ) -> None:
        tables = {
            "profile": explore.profile_splits(validated_df),
            "class_counts": explore.class_counts(validated_df),
        }
        if self.feature_stats:
            valid_points = select.filter_valid_points(points, self.spec)
            tables["feature_stats"] = explore.dimension_stats(valid_points)
        _save_tables(folder, tables)

    def _report(self, sweep: Sweep, task_points: DataFrame, folder: Folder) -> None:
        model = sweep.fit.model
        tables = {
            "scores": sweep.scores(),
            "clusters": sweep.clusters(),
            "best_contingency": interpret.with_label_shares(
                _filter_best_k(sweep.counts), model.key_columns
            ),
        }
        if width := self.spec.width:
            centres_df = _filter_best_k(sweep.with_scores(model.to_frame(folder.spark)))
            tables["best_centre_grid"] = interpret.pixel_grid(
                centres_df, width, value="centre"
            )
        if self.assignments:
            assignments_df = assign(task_points, model, distances=False)
            tables["assignments"] = assignments_df.select(
                "task", "k", "split", "id", "label", "cluster"
            )
        _save_tables(folder, tables)
        # Write best_clusters last, because it is the completion marker for the analysis.
        clusters_df = (folder / "clusters").read(tables["clusters"].schema)
        (folder / "best_clusters").write_once(
            clusters_df.filter("is_best").drop("centre", "is_best")
        )


def read_scored_assignments(folder: Folder) -> DataFrame:
    """Read the ``assignments`` of a completed analysis, joined to their scores on task and k."""
    scores_df = (folder / "scores").read().select("task", "k", "silhouette", "is_best")
    return (folder / "assignments").read().join(broadcast(scores_df), ["task", "k"])


def _filter_best_k(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter("is_best").drop("silhouette", "is_best")


def _save_tables(folder: Folder, tables: Mapping[str, DataFrame]) -> None:
    write_jobs = [
        partial((folder / name).write_once, df) for name, df in tables.items()
    ]
    run_concurrently(folder.spark, *write_jobs)
