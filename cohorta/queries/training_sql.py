"""DuckDB reference SQL for the ``training`` queries on recorded curves. Model fits are tested against NumPy instead."""

CURVE_POINTS_SQL = """
SELECT run_id, point_no::INT AS point_no, valores_k[point_no] AS k,
       CASE WHEN isfinite(inercias[point_no]) THEN inercias[point_no] END AS inercia
FROM (SELECT *, unnest(generate_series(1, greatest(len(valores_k), len(inercias)))) AS point_no FROM run_curves)"""

ELBOWS_SQL = f"""
WITH points AS ({CURVE_POINTS_SQL}),
usable AS (
    SELECT run_id, count(*) AS m, min(k) AS k0, max(k) AS k1, min(inercia) AS y0, max(inercia) AS y1
    FROM points GROUP BY run_id HAVING count(DISTINCT k) = m AND count(inercia) = m AND y0 < y1),
gaps AS (SELECT *, (1 - (inercia - y0) / (y1 - y0)) - (k - k0) / (k1 - k0) AS d FROM points JOIN usable USING (run_id)),
shapes AS (
    SELECT *, lead(d) OVER curve AS next_d,
           d >= greatest(lag(d) OVER curve, lead(d) OVER curve) AS peak,
           d <= least(lag(d) OVER curve, lead(d) OVER curve) AS dip
    FROM gaps WINDOW curve AS (PARTITION BY run_id ORDER BY k)),
walk AS (
    SELECT *, max(k) FILTER (peak) OVER curve AS candidate,
           last_value(CASE WHEN dip THEN 0 WHEN peak THEN d - 1 / (m - 1) END IGNORE NULLS) OVER curve AS threshold
    FROM shapes WINDOW curve AS (PARTITION BY run_id ORDER BY k))
SELECT run_id, coalesce(elbow, 4) AS chosen_k, elbow IS NULL AS fallback
FROM run_curves
LEFT JOIN (SELECT run_id, min(candidate) AS elbow FROM walk WHERE next_d < threshold GROUP BY ALL) USING (run_id)"""
