"""Job settings, their defaults and a TOML config loader."""

import tomllib
from dataclasses import dataclass, field, fields, is_dataclass


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class IngestSettings:
    """Settings for transforming samples into labelled cycles."""

    eol_threshold: float = 0.8
    min_cycles: int = 50
    first_sheet: bool = False

    def __post_init__(self) -> None:
        _require(
            0 < self.eol_threshold <= 1, "eol_threshold must be above 0 and at most 1"
        )


@dataclass(frozen=True)
class FeatureSettings:
    """Window sizes and lag offsets, in rows, and grid settings for the ICA and DVA curves."""

    windows: tuple[int, ...] = (5, 10, 20)
    lags: tuple[int, ...] = (1, 2, 5)
    ica_bins: int = 1000
    dva_bins: int = 1000
    ica_voltage_range: tuple[float, float] | None = None

    def __post_init__(self) -> None:
        _require(
            all(size >= 1 for size in (*self.windows, *self.lags)),
            "windows and lags must be positive",
        )
        _require(
            min(self.ica_bins, self.dva_bins) >= 2,
            "a curve needs at least two grid points",
        )

    @property
    def warmup(self) -> int:
        """The number of leading rows per cell with incomplete lag features."""
        return max(self.lags, default=0)

    @property
    def history(self) -> int:
        """The number of rows needed to compute all window and lag features, including the current row."""
        return max([*self.windows, self.warmup + 1])


@dataclass(frozen=True)
class SplitSettings:
    """Settings for randomly sampling test cells when no holdout list is provided."""

    test_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        _require(0 < self.test_share < 1, "test_share must lie between 0 and 1")


@dataclass(frozen=True)
class TreeSettings:
    """Settings for the gradient-boosted tree model.

    Training saves a checkpoint, and each fold checks for early stopping, every ``stretch_trees`` trees. Random
    sampling is done per batch of trees and per partition, so reproducibility depends on ``stretch_trees`` and
    ``partition_rows`` as well as the seed. Small training sets use ``partition_rows`` rows per partition; for
    larger ones, the partition size grows with the square root of the row count.
    """

    version: str = "trees-v1"
    max_trees: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_rows: int = 3
    patience: int = 50
    folds: int = 5
    seed: int = 42
    bins: int = 32
    partition_rows: int = 25_000
    stretch_trees: int = 50

    def __post_init__(self) -> None:
        counts = (
            self.max_trees,
            self.patience,
            self.folds,
            self.partition_rows,
            self.stretch_trees,
        )
        _require(
            min(counts) >= 1,
            "max_trees, patience, folds, partition_rows and stretch_trees must be positive",
        )
        _require(
            1 <= self.max_depth < self.bins, "max_depth must be positive and below bins"
        )
        for name in ("learning_rate", "row_share", "feature_share"):
            _require(
                0 < getattr(self, name) <= 1, f"{name} must be above 0 and at most 1"
            )


@dataclass(frozen=True)
class NetworkSettings:
    """Settings for the sequence network. The default inputs are independent of a cell's nominal capacity.

    ``shards`` tasks train in parallel, and their weights are averaged after each has processed up to roughly
    ``shard_sequences`` sequences. Both settings affect the result; cluster size does not. Within an epoch, a
    checkpoint is saved every ``waves_per_save`` averaging rounds.

    Each standardised input is scaled by its correlation with the target, relative to the strongest correlation,
    raised to ``relevance_power``; 0 weights all inputs equally. The serving network has a fixed set of inputs, so
    it uses a separate ``serving_relevance_power``.
    """

    version: str = "net-v1"
    inputs: tuple[str, ...] = (
        "cycle_index",
        "soh",
        "soh_roll_mean_5",
        "soh_roll_std_20",
        "soh_fade_rate_10",
        "soh_fade_rate_20",
    )
    sequence_length: int = 30
    channels: int = 64
    blocks: int = 6
    kernel_size: int = 3
    dropout: float = 0.2
    batch_size: int = 32
    learning_rate: float = 0.001
    weight_decay: float = 0.0001
    max_epochs: int = 200
    patience: int = 20
    validation_share: float = 0.2
    shards: int = 8
    shard_sequences: int = 16_384
    waves_per_save: int = 5
    relevance_power: float = 0.0
    serving_relevance_power: float = 4.0
    seed: int = 42

    def __post_init__(self) -> None:
        _require(0 <= self.dropout < 1, "dropout must be at least 0 and below 1")
        _require(
            0 < self.validation_share < 1, "validation_share must lie between 0 and 1"
        )
        _require(
            min(self.max_epochs, self.patience) >= 1,
            "max_epochs and patience must be positive",
        )
        counts = (self.shards, self.shard_sequences, self.waves_per_save)
        _require(
            min(counts) >= 1,
            "shards, shard_sequences and waves_per_save must be positive",
        )
        _require(
            min(self.relevance_power, self.serving_relevance_power) >= 0,
            "a relevance power cannot be negative",
        )
        _require(
            not {"rul", "cycle_norm"} & set(self.inputs),
            "rul and cycle_norm give the target away",
        )


@dataclass(frozen=True)
class IntervalSettings:
    """Prediction interval settings. ``confidence`` is the default unless a request specifies its own level.

    If ``calibrated`` is set, the network's dropout uncertainty is rescaled using the calibration saved with the model.
    """

    passes: int = 100
    confidence: float = 0.9
    seed: int = 42
    calibrated: bool = False

    def __post_init__(self) -> None:
        _require(self.passes >= 1, "passes must be positive")
        _require(0 < self.confidence < 1, "confidence must lie between 0 and 1")


@dataclass(frozen=True)
class EvaluationSettings:
    """Alarm threshold, model acceptance criteria and forecast horizons in cycles."""

    alarm_rul: float = 20.0
    required_lead: float = 20.0
    generalization_tolerance: float = 0.2
    promotion_margin: float = 0.05
    horizons: tuple[int, ...] = (20, 50, 100)

    def __post_init__(self) -> None:
        _require(
            0 < len(self.horizons) == len(set(self.horizons)),
            "give at least one horizon, and each only once",
        )


@dataclass(frozen=True)
class StreamSettings:
    """Streaming settings. A backlog is processed in micro-batches of whole files, up to about ``max_batch_bytes`` per batch.

    The response and rejected-request tables compact their directories ``merge_batches`` at a time. Request and
    prediction IDs are retained for deduplication indefinitely, or for at least ``remember_ids_for``, an interval
    such as '90 days'.
    """

    max_batch_bytes: int = 4 << 30
    merge_batches: int = 10
    remember_ids_for: str | None = None

    def __post_init__(self) -> None:
        _require(self.max_batch_bytes >= 1, "max_batch_bytes must be positive")
        _require(self.merge_batches >= 2, "merge_batches must be at least 2")


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for all jobs. ``series=None`` selects every series in the catalog."""

    series: tuple[str, ...] | None = None
    paths: dict[str, str] = field(default_factory=dict)
    ingest: IngestSettings = IngestSettings()
    features: FeatureSettings = FeatureSettings()
    split: SplitSettings = SplitSettings()
    trees: TreeSettings = TreeSettings()
    network: NetworkSettings = NetworkSettings()
    intervals: IntervalSettings = IntervalSettings()
    evaluation: EvaluationSettings = EvaluationSettings()
    streams: StreamSettings = StreamSettings()


def load_settings(path: str) -> Settings:
    """Load a TOML file whose sections map to the fields of ``Settings``. Unknown keys raise ValueError."""
    with open(path, "rb") as file:
        return _build_section(Settings, tomllib.load(file))


def _build_section(section_cls: type, config: dict):
    field_types = {field_def.name: field_def.type for field_def in fields(section_cls)}
    unknown_keys = sorted(config.keys() - field_types.keys())
    _require(
        not unknown_keys,
        f"unknown names for {section_cls.__name__}: {', '.join(unknown_keys)}",
    )
    kwargs = {}
    for name, value in config.items():
        if is_dataclass(field_types[name]):
            value = _build_section(field_types[name], value)
        kwargs[name] = tuple(value) if isinstance(value, list) else value
    return section_cls(**kwargs)
