"""Helpers for testing operators against brute-force reference implementations."""

import hashlib
import re

from pyspark.sql.functions import lit


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def collect_by_key(df, *columns, key="doc_id"):
    """Collect the given columns into a dictionary indexed by ``key``, asserting that keys are unique."""
    rows = df.collect()
    by_key = {
        row[key]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those the operator uses."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
