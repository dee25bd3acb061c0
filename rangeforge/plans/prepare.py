"""Composed job: stored panel -> model table (null policy, split, task columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rangeforge import spec
from rangeforge.operators import prepare as P
from rangeforge.session import cut_lineage
from rangeforge.spec import TaskPreset


def kept_rows(panel: DataFrame, mode: str = "strict", preset: TaskPreset | None = None) -> DataFrame:
    """Distinct panel rows after the -1 fill that pass the null policy.

    Copies are exact, so rows are filtered at the scan, and only the columns that are
    read later are shuffled to remove copies.
    """
    complete = P.drop_incomplete(P.fill_sentinel(panel), P.null_policy_columns(mode, preset))
    return P.distinct_panel(complete)


def split_rows(
    panel: DataFrame,
    seed: int = spec.DEFAULT_SEED,
    valid: float = spec.VALID_SHARE,
    test: float = spec.TEST_SHARE,
    materialize: bool = False,
    columns: list[str] | None = None,
) -> DataFrame:
    """Kept rows (strict policy) with their entity's split. The split depends only on
    the kept rows, so every task of a panel shares it.

    The kept rows are read twice (to rank entities, then to label rows); with
    ``materialize`` they are checkpointed first, for panels that are expensive to
    recompute (a panel built from the log rather than read from storage). ``columns``
    (the keys among them) are the only ones carried along.
    """
    kept = kept_rows(panel)
    if columns is not None:
        kept = kept.select(*columns)
    if materialize:
        kept = cut_lineage(kept)
    return P.assign_split(kept, P.split_by_entity(kept, seed, valid, test))


def prepare_model_table(panel: DataFrame, preset: TaskPreset, seed: int = spec.DEFAULT_SEED) -> DataFrame:
    """``sub_ID, d0_date, split``, the task's features and dummies, and ``label``."""
    return P.select_task(split_rows(panel, seed), preset, extra=("split",))
