"""Plain-SQL statement of the ranking rounds, for checking results in another engine.

The statements are unrolled: one common table expression per round. They are
small-data test oracles (DuckDB dialect), not how the library computes.
"""

from __future__ import annotations


def unrolled_rank_sql(setup: str, iterations: int, final: str, damping: float = 0.85) -> str:
    """Build ``WITH <setup>, r1 .. rT <final>``.

    ``setup`` must define ``vd(id, sink_frac, start)`` (start null = uniform),
    ``w(src, dst, w)`` (share of ``src``'s rank along each link row) and
    ``n(n DOUBLE)``. ``final`` may refer to ``r0 .. rT`` (``id, rank, inflow``)
    and ``dm0 .. dmT`` (dangling mass taken from each round's ranks).
    """
    d = f"{damping!r}::DOUBLE"
    parts = [setup,
             "r0 AS MATERIALIZED (SELECT vd.id, coalesce(vd.start, 1.0::DOUBLE / n.n) AS rank, "
             "NULL::DOUBLE AS inflow FROM vd CROSS JOIN n)"]
    for t in range(0, iterations + 1):
        parts.append(
            f"dm{t} AS MATERIALIZED (SELECT coalesce(sum(r{t}.rank * vd.sink_frac), 0)::DOUBLE AS d "
            f"FROM r{t} JOIN vd USING (id))")
        if t == iterations:
            break
        parts.append(
            f"c{t + 1} AS MATERIALIZED (SELECT w.dst, sum(r{t}.rank * w.w) AS inflow "
            f"FROM w JOIN r{t} ON r{t}.id = w.src GROUP BY w.dst)")
        parts.append(
            f"r{t + 1} AS MATERIALIZED (SELECT vd.id, (1 - {d}) / n.n + {d} * "
            f"(coalesce(c{t + 1}.inflow, 0) + dm{t}.d / n.n) AS rank, "
            f"coalesce(c{t + 1}.inflow, 0)::DOUBLE AS inflow "
            f"FROM vd CROSS JOIN n CROSS JOIN dm{t} LEFT JOIN c{t + 1} ON c{t + 1}.dst = vd.id)")
    return "WITH " + ",\n".join(parts) + "\n" + final


EDGE_SETUP = """e AS MATERIALIZED (SELECT src, dst FROM link_edges WHERE dst IS NOT NULL),
deg AS MATERIALIZED (SELECT src, count(*)::DOUBLE AS deg FROM e GROUP BY src),
vd AS MATERIALIZED (
  SELECT v.id, CASE WHEN deg.src IS NULL THEN 1.0 ELSE 0.0 END::DOUBLE AS sink_frac,
         NULL::DOUBLE AS start
  FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) v LEFT JOIN deg ON deg.src = v.id),
w AS MATERIALIZED (SELECT e.src, e.dst, 1.0::DOUBLE / deg.deg AS w FROM e JOIN deg USING (src)),
n AS MATERIALIZED (SELECT count(*)::DOUBLE AS n FROM vd)"""

RECORD_SETUP = """rec AS MATERIALIZED (
  SELECT id, rank, links, len(links)::DOUBLE AS deg, coalesce(links[1] = 0, false) AS wholly
  FROM vertex_records),
el AS MATERIALIZED (SELECT rec.id AS src, rec.deg, rec.wholly, unnest(rec.links) AS dst FROM rec),
vd AS MATERIALIZED (
  SELECT v.id,
         CASE WHEN rec.id IS NULL OR rec.wholly THEN 1.0
              ELSE len(list_filter(rec.links, lambda x: x = 0)) / rec.deg END::DOUBLE AS sink_frac,
         coalesce(rec.rank, 0.0)::DOUBLE AS start
  FROM (SELECT id FROM rec UNION SELECT dst FROM el WHERE dst <> 0) v LEFT JOIN rec USING (id)),
w AS MATERIALIZED (SELECT src, dst, 1.0::DOUBLE / deg AS w FROM el WHERE NOT wholly AND dst <> 0),
n AS MATERIALIZED (SELECT count(*)::DOUBLE AS n FROM vd)"""
