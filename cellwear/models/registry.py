"""A file-based model registry that tracks trained models and which one to serve."""

from urllib.parse import quote

from pyspark.sql import SparkSession

from cellwear.models.network import NetworkModel
from cellwear.models.trees import TreeModel
from cellwear.sources import storage

Model = TreeModel | NetworkModel

_MODEL_CLASSES = {"trees": TreeModel, "network": NetworkModel}


def register(spark: SparkSession, registry_path: str, candidate: dict) -> None:
    """Register a candidate model under its ``version``. Its ``folder`` is relative to the registry."""
    storage.write_json(
        spark, _version_file(registry_path, candidate["version"]), candidate
    )


def publish(spark: SparkSession, registry_path: str, candidate: dict) -> None:
    """Promote a candidate model to serving.

    Each release is a new, numbered file written atomically, so the previous one stays active until the write completes.
    """
    storage.write_json(
        spark,
        f"{registry_path}/serving/{next_release_number(spark, registry_path)}.json",
        candidate,
    )


def next_release_number(spark: SparkSession, registry_path: str) -> int:
    """Return the next release number, starting from 1."""
    stems = (
        name.removesuffix(".json")
        for name in storage.child_names(spark, f"{registry_path}/serving")
    )
    return 1 + max((int(stem) for stem in stems if stem.isdigit()), default=0)


def get_serving_entry(spark: SparkSession, registry_path: str) -> dict | None:
    """Return the registry entry of the serving model, if any."""
    return storage.read_json(
        spark,
        f"{registry_path}/serving/{next_release_number(spark, registry_path) - 1}.json",
    )


def resolve_model_path(
    spark: SparkSession, path: str, version: str | None = None
) -> str:
    """Resolve a registry path to its serving model, or to ``version`` if given. Other paths are returned unchanged."""
    entry = (
        storage.read_json(spark, _version_file(path, version))
        if version
        else get_serving_entry(spark, path)
    )
    if entry:
        return f"{path}/{entry['folder']}"
    if version:
        raise FileNotFoundError(
            f"no model of version {version} is registered at {path}"
        )
    if storage.exists(spark, f"{path}/runs"):
        raise FileNotFoundError(f"no model is published at {path}")
    return path


def load_model(
    spark: SparkSession, path: str, default_class: type[Model] = TreeModel
) -> Model:
    """Load a registry's serving model, a saved model, or a standalone table read as ``default_class``."""
    path = resolve_model_path(spark, path)
    metadata = storage.read_json(spark, f"{path}/model.json")
    return (_MODEL_CLASSES[metadata["kind"]] if metadata else default_class).load(
        spark, path
    )


def _version_file(registry_path: str, version: str) -> str:
    return f"{registry_path}/versions/{quote(version, safe='')}.json"
