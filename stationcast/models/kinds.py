"""Model serialization to and from table rows, with a registry of loaders keyed by ``kind``."""

from collections.abc import Callable, Mapping

from stationcast.models.base import Forecaster
from stationcast.operators import WindowSpec
from stationcast.sources.tables import LINEAR_MODEL_FIELDS

MODEL_FIELDS = (
    f"{LINEAR_MODEL_FIELDS}, kind string, stride int, label string, content binary"
)
DEFAULT_KIND = "linear"

Loader = Callable[[WindowSpec, dict], Forecaster]

_LOADERS: dict[str, Loader] = {}


def register_kind(kind: str, loader: Loader) -> None:
    """Register ``loader(spec, record)`` to deserialize models whose ``to_record`` reports this kind.

    A saved model directory names its kind but contains no code, so loading it only runs code you have imported.
    """
    _LOADERS[kind] = loader


def get_loader(kind: str | None, extra: Mapping[str, Loader] | None = None) -> Loader:
    """Return the loader for ``kind`` from ``extra`` or the registry. An unspecified kind defaults to linear."""
    loaders = _LOADERS | dict(extra or {})
    if (kind := kind or DEFAULT_KIND) not in loaders:
        raise ValueError(
            f"unknown kind of model {kind!r}: known are {sorted(loaders)}; add yours with register_kind"
        )
    return loaders[kind]


def spec_from_record(record: dict) -> WindowSpec:
    shape = (
        record["history_rows"],
        record["horizon"],
        record.get("stride") or 1,
        record.get("label") or "steps",
    )
    return WindowSpec(tuple(record["features"]), tuple(record["targets"]), *shape)


def from_record(record: dict) -> Forecaster:
    return get_loader(record.get("kind"))(spec_from_record(record), record)


def to_record(model: Forecaster) -> dict:
    spec = model.spec
    shape = {
        "history_rows": spec.history,
        "horizon": spec.horizon,
        "stride": spec.stride,
        "label": spec.label,
    }
    return {
        "features": spec.features,
        "targets": spec.targets,
        **shape,
        **model.to_record(),
    }


def require_loadable(model: Forecaster, kind: str) -> None:
    """Raise if the model has no loader. A new kind is registered first if its class defines ``from_record``."""
    if kind not in _LOADERS and hasattr(model, "from_record"):
        register_kind(kind, type(model).from_record)
    get_loader(kind)
