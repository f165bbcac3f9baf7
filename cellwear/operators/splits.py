"""Split cycles into training and evaluation sets without data leakage."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellwear.functions.expressions import aliased_columns
from cellwear.operators.catalog import join_catalog
from cellwear.operators.features import feature_matrix
from cellwear.operators.ordered import (
    POSITION_EXPRS,
    OrderedGroups,
    build_cell_histories,
    with_rank,
)
from cellwear.runtime import broadcast_if_small, checkpoint
from cellwear.schemas import CELL_KEY
from cellwear.settings import FeatureSettings, SplitSettings, TreeSettings

IS_HELD_OUT = "split IN ('test', 'validation')"


def split_named_cells(
    df: DataFrame, catalog: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Add ``dataset`` and ``split`` based on the list of held-out cell IDs.

    Primary cells are 'test' if listed for testing, otherwise 'train'. External cells are 'validation' if
    listed for validation, otherwise 'unused'. The list grows with the data, so Spark decides from its size
    whether to broadcast it.
    """
    held_for_expr = "IF(dataset = 'primary', 'test', 'validation')"
    holdout_keys = _deduplicate_holdout(holdout, "cell_id", "held_for")
    split_expr = "CASE WHEN listed THEN held_for WHEN dataset = 'primary' THEN 'train' ELSE 'unused' END"
    return (
        join_catalog(df, catalog, "dataset")
        .select("*", *aliased_columns(held_for=held_for_expr))
        .join(holdout_keys, ["cell_id", "held_for"], "left")
        .selectExpr(*df.columns, "dataset", f"{split_expr} AS split")
    )


def build_split_features(
    cycles: DataFrame,
    catalog: DataFrame,
    holdout: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    only: Sequence[str] = ("train", "test", "validation"),
) -> DataFrame:
    """Build training features with a ``split`` column, filtering to the splits in ``only`` before any window runs."""
    filtered_df = (
        split_named_cells(cycles, catalog, holdout)
        .filter(col("split").isin(list(only)))
        .drop("dataset")
    )
    return feature_matrix(filtered_df, settings, build_cell_histories(cycles))


def mark_held_out(df: DataFrame, holdout: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag that is true if the cell ID is in the holdout list for any split."""
    holdout_keys = _deduplicate_holdout(holdout, "cell_id")
    return df.join(holdout_keys, "cell_id", "left").selectExpr(
        *df.columns, "listed IS NOT NULL AS held_out"
    )


def split_random_cells(
    df: DataFrame,
    test_share: float = SplitSettings.test_share,
    seed: int = SplitSettings.seed,
) -> DataFrame:
    """Return one row per cell with ``n_rows`` and ``split``; exactly ``test_share`` of cells, rounded up, are 'test'.

    Cells are sampled by a seeded hash of their key, so the result is independent of row order and partitioning.
    """
    test_fraction = Fraction(test_share).limit_denominator(10_000)
    cells = df.groupBy(*CELL_KEY).agg(
        *aliased_columns(
            n_rows="count(*)", lot=f"xxhash64({seed}L, {', '.join(CELL_KEY)})"
        )
    )
    is_test = f"(draw - 1) * {test_fraction.denominator} < group_rows * {test_fraction.numerator}"
    return with_rank(checkpoint(cells), [], ["lot", *CELL_KEY], "draw").select(
        *CELL_KEY, "n_rows", *aliased_columns(split=f"IF({is_test}, 'test', 'train')")
    )


def with_random_split(
    df: DataFrame, catalog: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add ``split``: 'validation' for external cells, 'test' for a random sample of primary cells, else 'train'."""
    primary_df = join_catalog(
        df.select(*CELL_KEY), catalog.filter("dataset = 'primary'")
    )
    cell_splits = broadcast_if_small(
        split_random_cells(primary_df, settings.test_share, settings.seed).drop(
            "n_rows"
        )
    )
    joined_df = join_catalog(df, catalog).join(cell_splits, list(CELL_KEY), "left")
    return joined_df.selectExpr(*df.columns, "coalesce(split, 'validation') AS split")


def sample_holdout_cells(
    df: DataFrame, catalog: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Build a holdout list: a random sample of primary cells for testing and all external cells for validation."""
    cells = join_catalog(df.select(*CELL_KEY), catalog, "dataset")
    cell_splits = split_random_cells(
        cells.filter("dataset = 'primary'"), settings.test_share, settings.seed
    )
    external_df = (
        cells.filter("dataset = 'external'")
        .selectExpr("cell_id", "'validation' AS held_for")
        .distinct()
    )
    return (
        cell_splits.filter("split = 'test'")
        .selectExpr("cell_id", "split AS held_for")
        .unionByName(external_df)
    )


def with_validation_fold(
    df: DataFrame,
    n_folds: int = TreeSettings.folds,
    histories: OrderedGroups | None = None,
) -> DataFrame:
    """Add ``valid_fold``, the fold that uses the row for validation. All later folds use it for training.

    Each cell's history ends with one equal-sized validation block per fold. Earlier rows get -1, and a cell
    with too few rows to populate every fold gets null.
    """
    numbered_df = (histories or build_cell_histories(df)).annotate(
        df, totals={"n_rows": "count(*)"}, running_sums=POSITION_EXPRS
    )
    fold_size = f"(n_rows DIV {n_folds + 1})"
    fold_expr = f"IF({fold_size} > 0, greatest({n_folds - 1} - (n_rows - position) DIV {fold_size}, -1), NULL)"
    return numbered_df.selectExpr(*df.columns, f"{fold_expr} AS valid_fold")


def temporal_folds(
    df: DataFrame,
    n_folds: int = TreeSettings.folds,
    histories: OrderedGroups | None = None,
) -> DataFrame:
    """Explode each cycle into one row per expanding-window ``fold`` it belongs to, with its ``fold_role``."""
    return (
        with_validation_fold(df, n_folds, histories)
        .filter("valid_fold IS NOT NULL")
        .selectExpr(
            "*", f"explode(sequence(greatest(valid_fold, 0), {n_folds - 1})) AS fold"
        )
        .selectExpr(
            *df.columns, "fold", "IF(fold = valid_fold, 'valid', 'train') AS fold_role"
        )
    )


def _deduplicate_holdout(holdout: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the holdout list on ``columns`` and add a ``listed`` flag.

    The result is rebalanced because Spark splits a skewed join key only if neither side comes directly
    from an aggregate.
    """
    return holdout.selectExpr(*columns, "true AS listed").distinct().hint("rebalance")
