"""Comparison of Spark results with DuckDB statements of the same query.

The Spark result is written to Parquet and compared inside DuckDB, so large
outputs never pass through Python row by row.
"""

from __future__ import annotations

import os
import tempfile
import uuid

FLOAT_TYPES = {"DOUBLE", "FLOAT", "REAL"}


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def assert_same_rows(df, con, sql, key=None, rel=1e-9, abs_=1e-15):
    """The Spark frame and the SQL result hold the same rows (floats within tolerance)."""
    path = os.path.join(tempfile.mkdtemp(prefix="cmp-"), uuid.uuid4().hex)
    df.write.parquet(path)
    cols = df.columns
    got, want = f"got_{uuid.uuid4().hex[:8]}", f"want_{uuid.uuid4().hex[:8]}"
    con.execute(f"CREATE TEMP TABLE {got} AS SELECT {', '.join(map(_q, cols))} "
                f"FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE TEMP TABLE {want} AS SELECT {', '.join(map(_q, cols))} FROM ({sql}) s")
    n_got = con.execute(f"SELECT count(*) FROM {got}").fetchall()[0][0]
    n_want = con.execute(f"SELECT count(*) FROM {want}").fetchall()[0][0]
    assert n_got == n_want, f"{n_got} rows, expected {n_want}"
    types = dict(con.execute(f"SELECT column_name, column_type FROM (DESCRIBE {want})").fetchall())
    floats = [c for c in cols if types[c] in FLOAT_TYPES]
    if not floats:
        extra = con.execute(f"SELECT count(*) FROM (SELECT * FROM {got} EXCEPT ALL "
                            f"SELECT * FROM {want})").fetchall()[0][0]
        sample = con.execute(f"SELECT * FROM (SELECT * FROM {want} EXCEPT ALL "
                             f"SELECT * FROM {got}) LIMIT 5").fetchall()
        assert extra == 0 and not sample, f"{extra} unexpected rows; missing e.g. {sample}"
        return
    if key is None:
        key = [c for c in cols if c not in floats]
        dup = con.execute(f"SELECT count(*) FROM (SELECT {', '.join(map(_q, key)) or '1'} FROM {got} "
                          f"GROUP BY ALL HAVING count(*) > 1)").fetchall()[0][0] if key else 0
        if dup or not key:
            rows_g = sorted(map(repr, con.execute(f"SELECT * FROM {got}").fetchall()))
            rows_w = sorted(map(repr, con.execute(f"SELECT * FROM {want}").fetchall()))
            if not floats:
                assert rows_g == rows_w
                return
            assert n_got <= 1, "unkeyed float comparison needs a key"
    else:
        dup = con.execute(f"SELECT count(*) FROM (SELECT 1 FROM {got} GROUP BY "
                          f"{', '.join(map(_q, key))} HAVING count(*) > 1)").fetchall()[0][0]
        assert dup == 0, f"{dup} duplicate keys in result"
    on = " AND ".join(f"g.{_q(k)} IS NOT DISTINCT FROM w.{_q(k)}" for k in key) or "true"
    checks = []
    for c in cols:
        if c in key:
            continue
        g, w = f"g.{_q(c)}", f"w.{_q(c)}"
        if c in floats:
            checks.append(f"NOT (({g} IS NULL AND {w} IS NULL) OR (isnan({g}) AND isnan({w})) OR "
                          f"abs({g} - {w}) <= {abs_!r} + {rel!r} * greatest(abs({g}), abs({w})))")
        else:
            checks.append(f"{g} IS DISTINCT FROM {w}")
    bad = " OR ".join(checks) or "false"
    miss = con.execute(f"SELECT count(*) FROM {want} w LEFT JOIN {got} g ON {on} "
                       f"WHERE g.{_q(cols[0])} IS NULL AND w.{_q(cols[0])} IS NOT NULL").fetchall()[0][0] \
        if key else 0
    sample = con.execute(f"SELECT w.*, g.* FROM {want} w JOIN {got} g ON {on} WHERE {bad} LIMIT 5").fetchall()
    matched = con.execute(f"SELECT count(*) FROM {want} w JOIN {got} g ON {on}").fetchall()[0][0]
    assert not sample, f"rows differ (expected, got): {sample}"
    assert matched == n_want and miss == 0, f"{n_want - matched} expected rows have no match"
