"""The rank iteration written as portable SQL, one chained CTE per iteration.

Used to state, in plain SQL over the input tables, what the DataFrame jobs must
return; 0.85 and 1 are cast to DOUBLE so the formula rounds like the jobs do.
"""

from __future__ import annotations


def chained_rank_sql(edges_sql: str, sources_sql: str, counts_sql: str, iterations: int = 8,
                     damping: float = 0.85, key: str | None = None, final: str | None = None) -> str:
    """SQL whose CTE ``r<k>`` holds (key, title, rank) for k = 1..iterations.

    ``edges_sql`` yields distinct (key, src, dst); ``sources_sql`` (key, title) of S;
    ``counts_sql`` (key, n). Without ``final`` the statement selects every
    iteration as (key, iteration, title, rank).
    """
    k = f"{key}, " if key else ""
    on = (lambda a, b: f"{a}.{key} = {b}.{key} AND ") if key else (lambda a, b: "")
    d = f"CAST({damping!r} AS DOUBLE)"
    ctes = [f"e AS ({edges_sql})", f"s AS ({sources_sql})",
            f"n AS (SELECT {k}CAST(n AS DOUBLE) AS n FROM ({counts_sql}) c WHERE n > 0)",
            f"deg AS (SELECT {k}src, count(*) AS deg FROM e GROUP BY {k}src)",
            f"v AS (SELECT {k}title FROM s UNION SELECT {k}dst FROM e)",
            f"r0 AS (SELECT {('s.' + key + ', ') if key else ''}s.title, CAST(1.0 AS DOUBLE) / n.n AS rank "
            f"FROM s JOIN n ON {on('s', 'n') or 'TRUE AND '}TRUE)"]
    for i in range(1, iterations + 1):
        prev = f"r{i - 1}"
        totals = (f"SELECT {('e.' + key + ', ') if key else ''}e.dst AS title, sum(p.rank / deg.deg) AS total "
                  f"FROM e JOIN {prev} p ON {on('p', 'e')}p.title = e.src "
                  f"JOIN deg ON {on('deg', 'e')}deg.src = e.src "
                  f"GROUP BY {('e.' + key + ', ') if key else ''}e.dst")
        ctes.append(
            f"r{i} AS (SELECT {('v.' + key + ', ') if key else ''}v.title, "
            f"(CAST(1.0 AS DOUBLE) - {d}) / n.n + {d} * coalesce(t.total, 0) AS rank "
            f"FROM v JOIN n ON {on('v', 'n') or 'TRUE AND '}TRUE "
            f"LEFT JOIN ({totals}) t ON {on('t', 'v')}t.title = v.title)")
    if final is None:
        final = " UNION ALL ".join(
            f"SELECT {k}{i} AS iteration, title, rank FROM r{i}" for i in range(1, iterations + 1))
    return "WITH " + ",\n".join(ctes) + "\n" + final
