"""Save models as tables of ``k``, ``cluster`` and ``centre``, and resume fitting from them."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from glyphmeans.layout import VectorSpec
from glyphmeans.operators.model import Model
from glyphmeans.operators.moments import Fit, measure
from glyphmeans.operators.sweep import FitMethod
from glyphmeans.sources.folders import Folder


def save_model(model: Model, table: Folder) -> None:
    """Save the centres, unless a previous attempt already saved them."""
    table.write_small(model.to_table())


def load_model(table: Folder, spec: VectorSpec, template: Model | None = None) -> Model:
    """Load saved centres. A model with groups or a space needs a matching blank ``template``."""
    template = template or Model({})
    centres_df = table.read(f"{template.key_schema}, cluster int, centre array<double>")
    return Model.from_frame(
        centres_df, spec, template.by and template.by.name, template.space
    )


def load_models_by_task(table: Folder, spec: VectorSpec) -> dict[str | None, Model]:
    """Load the models saved by a fit or analysis, keyed by task, or by None if it had no tasks."""
    if not table.exists():
        raise FileNotFoundError(f"There is no saved model at {table.path}")
    centres_df = table.read()
    if not {"k", "cluster", "centre"} <= set(centres_df.columns):
        raise ValueError(f"{table.path} is not a table of k, cluster and centre")
    group_column = "task" if "task" in centres_df.columns else None
    full_model = Model.from_frame(centres_df, VectorSpec(spec.dims), group_column)
    if not full_model.sets:
        raise ValueError(
            f"The model at {table.path} has no centres of length {spec.dims}"
        )
    if not full_model.by:
        return {None: full_model}
    return {
        task: Model(
            {key[1:]: full_model.sets[key] for key in full_model.keys_of((task,))}
        )
        for task, _ in full_model.sets
    }


def fit_or_resume(
    points: DataFrame,
    spec: VectorSpec,
    tasks: Iterable[str],
    ks: Sequence[int],
    method: FitMethod,
    table: Folder,
) -> Fit:
    """Fit the (task, k) pairs missing from ``table``, saving each fit as soon as it completes."""
    template = Model.blank(points, "task", method.space)
    saved_model = load_model(table, spec, template) if table.exists() else template
    missing_ks = {k for task in tasks for k in ks if (task, k) not in saved_model.sets}

    def save_new_sets(fitted_model: Model) -> None:
        if new_keys := fitted_model.sets.keys() - saved_model.sets.keys():
            table.append_small(fitted_model.only(new_keys).to_table())

    if missing_ks:
        fit = method.fit(points, missing_ks, "task", on_fitted=save_new_sets)
        if not saved_model.sets:
            return fit
        saved_model = saved_model.with_sets({**fit.model.sets, **saved_model.sets})
    return measure(points, saved_model)
