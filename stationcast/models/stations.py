"""Per-station models: train them all in one job and score each station with its own model."""

from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import partial, reduce
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.sql import to_columns
from stationcast.models.base import Learner
from stationcast.models.dataset import Dataset, read_segments
from stationcast.models.kinds import (
    MODEL_FIELDS,
    Loader,
    get_loader,
    spec_from_record,
    to_record,
)
from stationcast.models.passes import ROWS_PER_TASK, add
from stationcast.models.scoring import (
    forecast_batches,
    explode_forecasts,
    window_fields,
)
from stationcast.models.training import (
    Fitted,
    fit_in_task,
    is_finished,
    checkpoint_name,
    next_task,
    state_changes,
)
from stationcast.operators import WindowSpec
from stationcast.operators.lookup import Lookup
from stationcast.packing import pack, unpack
from stationcast.session import arrow_schema
from stationcast.storage import (
    LARGE_ROW_OPTIONS,
    Folder,
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)

PART_WINDOWS = 1 << 15

_FIT_FIELDS = (
    "station string, train_windows long, val_windows long, naive_loss double, "
    f"history array<struct<loss double, val_loss double>>, {MODEL_FIELDS}"
)


def _fit_record(station: str, fitted: Fitted) -> dict:
    record = {
        "station": station,
        "train_windows": fitted.train_windows,
        "val_windows": fitted.val_windows,
    }
    if fitted.train_windows:
        record |= {
            "naive_loss": fitted.naive[0],
            "history": fitted.history,
            **to_record(fitted.model),
        }
    return record


def _fit_short_series(dataset: Dataset, learner: Learner) -> DataFrame:
    schema = arrow_schema(_FIT_FIELDS)

    def fit_station(segments: pa.Table) -> pa.Table:
        sorted_segments = segments.sort_by(
            [("split", "ascending"), ("first_window", "ascending")]
        )
        fitted = fit_in_task(learner, list(read_segments(sorted_segments.to_batches())))
        return pa.Table.from_pylist(
            [_fit_record(segments["station"][0].as_py(), fitted)], schema
        )

    return (
        dataset.only("train", "val")
        .segments([learner.spec])
        .groupBy("station")
        .applyInArrow(fit_station, _FIT_FIELDS)
    )


def _sum_by_station(
    learner: Learner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one training pass and yield a partial sum for each station's consecutive segments."""
    for station, segments in groupby(
        read_segments(batches), lambda segment: segment["station"].as_py()
    ):
        first = next(segments)
        task = next_task(learner, unpack(first["state"].as_py()))
        results = (
            task(list(segment.windows(learner.spec)))
            for segment in chain([first], segments)
        )
        yield pa.record_batch(
            {"station": [station], "totals": [pack(reduce(add, results))]}
        )


def _train_one_pass(
    segments: DataFrame, states: DataFrame, learner: Learner
) -> DataFrame:
    def update_state(state_table: pa.Table, partial_sums: pa.Table) -> pa.Table:
        if not len(partial_sums):
            return state_table
        state = unpack(state_table["state"][0].as_py())
        totals = reduce(
            add, (unpack(packed.as_py()) for packed in partial_sums["totals"])
        )
        state |= state_changes(learner, state, totals)
        return pa.table(
            {
                "station": state_table["station"],
                "state": [pack(state)],
                "finished": [is_finished(learner, state)],
            }
        )

    pending_segments = (
        Lookup(states)
        .attach(segments, F.expr(f"first_window DIV {ROWS_PER_TASK}"))
        .filter("NOT finished")
    )
    partial_sums = pending_segments.mapInArrow(
        partial(_sum_by_station, learner), "station string, totals binary"
    )
    return (
        states.groupBy("station")
        .cogroup(partial_sums.groupBy("station"))
        .applyInArrow(update_state, states.schema)
    )


def _fit_long_series(
    dataset: Dataset, learner: Learner, checkpoint_dir: Folder
) -> DataFrame:
    """Train all stations in parallel. Each pass joins a per-station state table to the segments and updates it."""
    schema = arrow_schema(_FIT_FIELDS)
    segments = materialize(
        dataset.only("train", "val")
        .segments([learner.spec])
        .sortWithinPartitions("station")
    )
    initial_state_cols = {"state": F.lit(pack({})), "finished": F.lit(False)}
    states = materialize(
        segments.select("station").distinct().withColumns(initial_state_cols)
    )
    for pass_index in range(learner.epochs + 1):
        if states.filter("NOT finished").isEmpty():
            break
        with short_lived_scratch():
            states = (checkpoint_dir / f"pass-{pass_index}").write_once(
                partial(_train_one_pass, segments, states, learner)
            )

    def build_fit_result(state_table: pa.Table) -> pa.Table:
        fitted = Fitted.from_state(learner, unpack(state_table["state"][0].as_py()))
        return pa.Table.from_pylist(
            [_fit_record(state_table["station"][0].as_py(), fitted)], schema
        )

    return states.groupBy("station").applyInArrow(build_fit_result, _FIT_FIELDS)


def fit_per_series(
    dataset: Dataset,
    learner: Learner,
    folder: Folder,
    single_task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return one row per station that has windows, with its window counts, per-epoch losses and model, if trained.

    A station with at most ``single_task_rows`` rows is trained entirely in one task. Larger stations
    are trained together in distributed passes, which are checkpointed in ``folder``. Both paths feed
    the learner the same segments one at a time, so they produce the same model.
    """
    short_filter = f"n_rows <= {single_task_rows:d}"
    short_fits = _fit_short_series(
        replace(dataset, series=dataset.series.filter(short_filter)), learner
    )
    long_dataset = replace(dataset, series=dataset.series.filter(f"NOT {short_filter}"))
    if long_dataset.series.isEmpty():
        return short_fits
    checkpoint_dir = folder / checkpoint_name(
        f"NOT {short_filter}",
        learner,
        dataset.size_and_identity(learner.spec.columns)[1],
    )
    return short_fits.unionByName(
        _fit_long_series(long_dataset, learner, checkpoint_dir)
    )


def _bounding_specs(models: DataFrame) -> list[WindowSpec]:
    """Return specs for the shortest and longest window spans in ``models``, each with every column the models use."""
    label_expr = "coalesce(label, 'steps')" if "label" in models.columns else "'steps'"
    reach_expr = (
        f"history_rows + IF({label_expr} IN ('steps', 'point'), horizon, 0) AS reach"
    )
    specs_df = models.selectExpr(
        reach_expr, "explode(array_union(features, targets)) AS name"
    )
    min_reach, max_reach, columns = specs_df.agg(
        *to_columns("min(reach)", "max(reach)", "sort_array(collect_set(name))")
    ).first()
    return [
        WindowSpec(tuple(columns), tuple(columns), history=reach, label="next")
        for reach in (min_reach, max_reach)
        if columns
    ]


def backtest_per_series(
    models: DataFrame,
    dataset: Dataset,
    custom_loaders: Mapping[str, Loader] | None = None,
    labelled: bool = False,
    part_windows: int = PART_WINDOWS,
) -> DataFrame:
    """Backtest each station with its own model from ``models``.

    Models can have any window spec and be of any kind that is registered or listed in ``custom_loaders``.
    A station's segments are bucketed into parts of about ``part_windows`` windows, and each part is cogrouped with
    a copy of the station's model. No node has to hold all models, and a large station is spread over many tasks.
    Stations without a model produce no rows. A ``model_id`` column is passed through if present.
    """
    models = (create_scratch_folder(models.sparkSession) / "models").write(
        models.filter("features IS NOT NULL"), **LARGE_ROW_OPTIONS
    )
    model_kinds = (
        [row.kind for row in models.select("kind").distinct().collect()]
        if "kind" in models.columns
        else [None]
    )
    loaders = {kind: get_loader(kind, custom_loaders) for kind in model_kinds}
    if specs := _bounding_specs(models):
        segments = dataset.segments(specs)
    else:
        segments = (
            replace(dataset, scaler=None)
            .segments([WindowSpec(("n_rows",), ("n_rows",), 1)])
            .limit(0)
        )

    id_cols = [col for col in ("model_id",) if col in models.columns]
    fields = f"{window_fields(segments)}, {models.select(*id_cols, 'targets').schema.toDDL()}"
    schema = arrow_schema(fields)

    def forecast_part(model_table: pa.Table, segment_table: pa.Table) -> pa.Table:
        tables = [schema.empty_table()]
        for record in model_table.to_pylist() if len(segment_table) else []:
            model = loaders[record.get("kind")](spec_from_record(record), record)
            for batch in forecast_batches(
                model, (), labelled, segment_table.to_batches()
            ):
                constants = (
                    pa.scalar(record[col], schema.field(col).type)
                    for col in (*id_cols, "targets")
                )
                columns = [
                    *batch.columns,
                    *(pa.repeat(constant, len(batch)) for constant in constants),
                ]
                tables.append(pa.table(columns, schema=schema))
        return pa.concat_tables(tables)

    group_keys = ["station", "split", "part"]
    explode_parts_expr = (
        f"explode(sequence(0, split_rows DIV {part_windows:d})) AS part"
    )
    parts = materialize(
        dataset.series.filter("split_pos = 0").selectExpr(
            "station", "split", explode_parts_expr
        )
    )
    grouped_models = parts.join(models.hint("merge"), "station").groupBy(*group_keys)
    grouped_segments = segments.selectExpr(
        "*", f"first_window DIV {part_windows:d} AS part"
    ).groupBy(*group_keys)
    return explode_forecasts(
        grouped_models.cogroup(grouped_segments).applyInArrow(forecast_part, fields),
        "targets",
        ["station", *id_cols],
    )
