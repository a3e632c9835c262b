"""DuckDB SQL equivalents of the telemetry reports."""

USABLE_PINGS = "SELECT * FROM telemetry WHERE is_valid AND lat > 0 AND lon > 0 AND isfinite(lat) AND isfinite(lon)"
MOVING_PINGS = f"{USABLE_PINGS} AND spd > 0 AND isfinite(spd)"
STOP_POSITIONS = """
SELECT DISTINCT round(lat * 100000)::INTEGER AS lat_e5, round(lon * 100000)::INTEGER AS lon_e5
FROM telemetry WHERE is_valid AND spd = 0 AND lat > 0 AND lat <= 90 AND lon > 0 AND lon <= 180
"""

VEHICLE_ACCELERATION = f"""
WITH pings AS (
    SELECT *, spd * 10 / 36 AS v, v * sin(radians(dir)) AS vx, v * cos(radians(dir)) AS vy
    FROM ({USABLE_PINGS}) WHERE ntm IS NOT NULL AND isfinite(spd) AND isfinite(dir)
),
changes AS (
    SELECT opid, oid, row_number() OVER track - 1 AS step_no, ntm, (ntm - lag(ntm) OVER track) / 1000 AS seconds,
           v - lag(v) OVER track AS dv, vx - lag(vx) OVER track AS dvx, vy - lag(vy) OVER track AS dvy
    FROM pings WINDOW track AS (PARTITION BY opid, oid ORDER BY ntm, spd, dir)
)
SELECT opid, oid, step_no, ntm, seconds, dv / nullif(seconds, 0) AS accel,
       dvx / nullif(seconds, 0) AS accel_x, dvy / nullif(seconds, 0) AS accel_y,
       sqrt(accel_x * accel_x + accel_y * accel_y) AS accel_abs
FROM changes WHERE step_no > 0
"""

FLEET_ACCELERATION_STATS = f"WITH steps AS ({VEHICLE_ACCELERATION})" + " UNION ALL ".join(
    f"""
    SELECT '{axis}' AS axis, count(accel_{axis}) AS step_count, avg(accel_{axis}) AS mean_accel,
           min(accel_{axis}) AS min_accel, max(accel_{axis}) AS max_accel,
           stddev_pop(accel_{axis}) AS std_accel, var_pop(accel_{axis}) AS var_accel,
           covar_samp(accel_{axis}, accel_x) AS cov_x, covar_samp(accel_{axis}, accel_y) AS cov_y
    FROM steps
    """ for axis in "xy"
)

VEHICLE_TRACKS = f"""
SELECT opid, oid, row_number() OVER (PARTITION BY opid, oid ORDER BY ntm, lat, lon) AS point_no, ntm, lat, lon,
       lat BETWEEN 54 AND 58 AND lon BETWEEN 36 AND 40 AS in_region,
       count(*) OVER (PARTITION BY opid, oid) AS track_points
FROM ({USABLE_PINGS}) WHERE ntm IS NOT NULL
"""

SPEED_HISTOGRAM = f"""
WITH speeds AS ({MOVING_PINGS}),
extent AS (
    SELECT count(*) AS n, CASE WHEN min(spd) = max(spd) THEN 0.5 ELSE 0 END AS margin,
           min(spd) - margin AS lo, max(spd) + margin AS hi, (hi - lo) / 35 AS width
    FROM speeds HAVING n > 0
),
counted AS (
    SELECT least(floor(35 * (spd - lo) / (hi - lo)), 34) AS bin, count(*) AS pings FROM speeds, extent GROUP BY ALL
)
SELECT bin_no::INTEGER AS bin_no, lo + bin_no * width AS bin_low, bin_low + width AS bin_high,
       coalesce(pings, 0) AS ping_count, ping_count / (n * width) AS density
FROM (SELECT *, unnest(range(35)) AS bin_no FROM extent) LEFT JOIN counted ON bin = bin_no
"""

OPERATOR_SPEED_BOX_STATS = f"""
WITH speeds AS ({MOVING_PINGS}),
boxes AS (
    SELECT opid, count(DISTINCT oid) AS vehicle_count, count(*) AS ping_count, quantile_cont(spd, 0.25) AS q1,
           quantile_cont(spd, 0.5) AS q2, quantile_cont(spd, 0.75) AS q3
    FROM speeds GROUP BY opid
),
fenced AS (
    SELECT *, spd BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM speeds JOIN boxes USING (opid)
)
SELECT opid, vehicle_count, ping_count, q1, q2, q3, min(spd) FILTER (inside) AS whisker_low,
       max(spd) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM fenced GROUP BY ALL
"""

VEHICLE_SAMPLE_SPEEDS = f"""
WITH drawn AS (
    SELECT * FROM (SELECT DISTINCT opid, oid FROM ({USABLE_PINGS}))
    QUALIFY row_number() OVER (PARTITION BY opid ORDER BY md5('42:' || oid)) <= 5
)
SELECT opid, oid, ntm, spd FROM ({MOVING_PINGS}) JOIN drawn USING (opid, oid)
"""
