"""Per-cell sequences of consecutive cycles, used as input for the sequence network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellwear.functions.expressions import aliased_columns, vector
from cellwear.operators.ordered import (
    OrderedGroups,
    build_cell_histories,
    lag_expr,
    rolling_expr,
)
from cellwear.schemas import CELL_KEY, DISCHARGE_STATISTICS
from cellwear.settings import NetworkSettings

CYCLE_VECTOR = (*DISCHARGE_STATISTICS, "soh")
SEQUENCES_PER_SPAN = 32


def sliding_sequences(
    df: DataFrame,
    input_cols: Sequence[str] = CYCLE_VECTOR,
    length: int = NetworkSettings.sequence_length,
    histories: OrderedGroups | None = None,
    min_length: int | None = None,
) -> DataFrame:
    """Add ``sequence`` and ``first_cycle_index`` over a sliding window of ``length`` rows, dropping partial windows.

    If ``min_length`` is set, partial windows of at least that size at the start of a cell's history are kept, with
    a null ``first_cycle_index``. Sequences are built after the shuffle, so their overlap adds no network traffic.
    """
    lookback_exprs = {
        "first_cycle_index": lag_expr("cycle_index", length - 1),
        "sequence": rolling_expr(f"collect_list({vector(input_cols)})", length),
    }
    sequences = (histories or build_cell_histories(df)).annotate(
        df, lookback=lookback_exprs, reach=length - 1
    )
    return sequences.filter(f"size(sequence) >= {min_length or length}")


def get_latest_cycles(
    cycles: DataFrame, n_cycles: int, columns: Sequence[str]
) -> DataFrame:
    """Collect each cell's last ``n_cycles`` into ``recent``, oldest first, as structs of cycle_index and ``columns``.

    Spark applies the rank limit before the shuffle, so no task receives a long history in full.
    """
    recency_rank = f"row_number() OVER (PARTITION BY {', '.join(CELL_KEY)} ORDER BY cycle_index DESC)"
    fields = ", ".join(dict.fromkeys(["cycle_index", *columns]))
    return (
        cycles.select("*", *aliased_columns(age=recency_rank))
        .filter(f"age <= {n_cycles}")
        .groupBy(*CELL_KEY)
        .agg(*aliased_columns(recent=f"sort_array(collect_list(struct({fields})))"))
    )


def latest_sequence(
    cycles: DataFrame,
    input_cols: Sequence[str] = CYCLE_VECTOR,
    length: int = NetworkSettings.sequence_length,
) -> DataFrame:
    """Return up to ``length`` of the latest input vectors for each cell, oldest first."""
    recent_df = get_latest_cycles(
        cycles.select("*", *aliased_columns(step=vector(input_cols))), length, ["step"]
    )
    return recent_df.select(
        *CELL_KEY,
        *aliased_columns(
            n_cycles="bigint(size(recent))",
            cycle_indexes="recent.cycle_index",
            sequence="recent.step",
        ),
    )


def build_training_spans(
    df: DataFrame, input_cols: Sequence[str], length: int, min_length: int
) -> DataFrame:
    """Pack overlapping labelled sequences into spans that share one ``steps`` array to avoid duplication.

    Each of the last ``size(targets)`` steps of a span ends one sequence, and the preceding steps are its
    history. A sequence needs at least ``min_length`` rows. Span size is bounded regardless of history length.
    """
    span_size = SEQUENCES_PER_SPAN
    numbered_df = build_cell_histories(df).with_position(df)
    span_members = numbered_df.select(
        *CELL_KEY,
        *aliased_columns(
            span=f"explode(sequence(position DIV {span_size}, (position + {length - 1}) DIV {span_size}))",
            member=f"struct(position, double(rul) AS target, {vector(input_cols)} AS step)",
        ),
    )
    sequence_ends_expr = f"filter(members, item -> item.position DIV {span_size} = span AND item.position >= {min_length})"
    return (
        span_members.groupBy(*CELL_KEY, "span")
        .agg(*aliased_columns(members="sort_array(collect_list(member))"))
        .select(
            *CELL_KEY,
            "span",
            *aliased_columns(
                steps="members.step", targets=f"{sequence_ends_expr}.target"
            ),
        )
        .filter("size(targets) > 0")
    )
