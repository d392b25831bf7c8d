"""Plain sequential versions of ordered computations, to check the parallel Spark plans."""

from __future__ import annotations

import pandas as pd


def grant_status(runs: pd.DataFrame, max_flips: int = 4) -> dict[int, str]:
    """Walk each statement's runs in (ts, exec_id) order and apply the labelling rules."""
    out: dict[int, str] = {}
    runs = runs.drop_duplicates("exec_id").sort_values(["query_id", "ts", "exec_id"])
    for _, group in runs.groupby("query_id", sort=False, dropna=False):
        prev_grant = None
        prev_dir = None
        flips = 0
        changes = 0
        for row in group.itertuples(index=False):
            direction = None
            if prev_grant is not None and row.granted_kb != prev_grant:
                direction = 1 if row.granted_kb > prev_grant else -1
            if direction is not None and prev_dir is not None and direction != prev_dir:
                flips += 1
            if prev_grant is None:
                status = "No: FirstExecution"
            elif flips >= max_flips:
                status = "No: Feedback disabled"
            elif direction is not None:
                status = "Yes: Adjusting"
            elif changes > 0:
                status = "Yes: Stable"
            elif (not row.spilled) and pd.notna(row.used_kb) and row.used_kb * 2 >= row.granted_kb:
                status = "No: Accurate Grant"
            else:
                status = "Unadjusted"
            out[row.exec_id] = status
            if direction is not None:
                prev_dir = direction
                changes += 1
            prev_grant = row.granted_kb
    return out
