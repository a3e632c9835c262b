"""DuckDB SQL equivalents of the passenger reports."""

_NUMBER_COLUMNS = (
    "passenger_id",
    "survived",
    "pclass",
    "age",
    "sibsp",
    "parch",
    "fare",
)
_TEXT_COLUMNS = ("full_name", "sex", "ticket", "cabin", "embarked")
_SCALED = ("age", "sibsp", "parch", "fare", "relatives", "parch_per_age")


def _column_profile_sql(column: str, kind: str) -> str:
    value_expr = (
        f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"
        if kind == "number"
        else column
    )
    min_max_mode = "min(value), max(value), first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL)"
    stats_columns = (
        f"{min_max_mode}, NULL, NULL, NULL"
        if kind == "number"
        else f"NULL, NULL, NULL, {min_max_mode}"
    )
    return f"""
    SELECT '{column}', '{kind}', coalesce(sum(copies), 0)::BIGINT,
           coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT, count(value), {stats_columns},
           max(copies) FILTER (value IS NOT NULL) / sum(copies) FILTER (value IS NOT NULL)
    FROM (SELECT {value_expr} AS value, count(*) AS copies FROM passengers GROUP BY ALL)
    """


def _scaled_features_sql(scaler: str, offset_template: str, scale_template: str) -> str:
    scaled_columns = (
        f"coalesce(({name} - {offset_template.format(name)}) / nullif({scale_template.format(name)}, 0), 0) AS {name}"
        for name in _SCALED
    )
    return f"""
    SELECT passenger_id, '{scaler}' AS scaler, (pclass = 1)::INTEGER AS class_1, (pclass = 2)::INTEGER AS class_2,
           (pclass = 3)::INTEGER AS class_3, (sex = 'male')::INTEGER AS male, {", ".join(scaled_columns)},
           list_transform(ports, lambda known: (known = port)::INTEGER) AS port_flags
    FROM derived
    """


_PROFILES = [_column_profile_sql(name, "number") for name in _NUMBER_COLUMNS]
_PROFILES += [_column_profile_sql(name, "text") for name in _TEXT_COLUMNS]

PASSENGER_COLUMN_PROFILE = f"""
SELECT * FROM ({" UNION ALL ".join(_PROFILES)}) AS profile(
    column_label, column_kind, row_count, null_count, distinct_count,
    min_number, max_number, mode_number, min_text, max_text, mode_text, mode_share
)
"""

_FILLED = ", ".join(
    f"""CASE WHEN isfinite({name}::DOUBLE) THEN {name}
             ELSE avg({name}) FILTER (known AND isfinite({name}::DOUBLE)) OVER () END AS {name}"""
    for name in _SCALED[:4]
)
_MEAN, _DEVIATION, _LEAST, _GREATEST = (
    f"{agg_func}({{0}}) FILTER (known) OVER ()"
    for agg_func in ("avg", "stddev_pop", "min", "max")
)

PASSENGER_FEATURES = f"""
WITH marked AS (SELECT *, survived IN (0, 1) AS known FROM passengers),
port_counts AS (SELECT embarked, count(*) AS n FROM marked WHERE known AND embarked IS NOT NULL GROUP BY ALL),
filled AS (
    SELECT passenger_id, pclass, sex, known, {_FILLED},
           coalesce(embarked, (SELECT first(embarked ORDER BY n DESC, embarked) FROM port_counts)) AS port,
           (SELECT coalesce(list(embarked ORDER BY embarked), []) FROM port_counts) AS ports
    FROM marked
),
derived AS (SELECT *, sibsp + parch AS relatives, coalesce(parch / nullif(age, 0), 0) AS parch_per_age FROM filled)
{_scaled_features_sql("standard", _MEAN, _DEVIATION)}
UNION ALL
{_scaled_features_sql("minmax", _LEAST, f"{_GREATEST} - {_LEAST}")}
"""

PASSENGER_BEST_SPLITS = """
WITH cells AS (
    SELECT survived, unnest(['pclass', 'female', 'age', 'sibsp', 'parch', 'fare']) AS feature,
           unnest([pclass, (sex = 'female')::INTEGER, age, sibsp, parch, fare]) AS value
    FROM passengers
    WHERE survived IN (0, 1) AND isfinite(age) AND isfinite(fare) AND sibsp IS NOT NULL AND parch IS NOT NULL
),
counts AS (SELECT feature, value, count(*) AS n, sum(survived) AS ones FROM cells GROUP BY ALL),
splits AS (
    SELECT feature, (value + lead(value) OVER upward) / 2 AS threshold,
           sum(n) OVER upward::BIGINT AS rows_below, (sum(n) OVER whole - rows_below)::BIGINT AS rows_above,
           [sum(ones) OVER upward / rows_below, (sum(ones) OVER whole - sum(ones) OVER upward) / rows_above] AS shares
    FROM counts WINDOW whole AS (PARTITION BY feature), upward AS (PARTITION BY feature ORDER BY value)
    QUALIFY threshold IS NOT NULL
),
scored AS (
    SELECT *, list_transform(shares, lambda p: CASE
               WHEN criterion = 'gini' THEN 2 * p * (1 - p)
               WHEN criterion = 'misclass' THEN least(p, 1 - p)
               WHEN p IN (0, 1) THEN 0
               ELSE -p * log2(p) - (1 - p) * log2(1 - p) END) AS sides,
           (rows_below * sides[1] + rows_above * sides[2]) / (rows_below + rows_above) AS impurity
    FROM (SELECT *, unnest(['gini', 'entropy', 'misclass']) AS criterion FROM splits)
),
tied AS (SELECT * FROM scored QUALIFY impurity <= min(impurity) OVER (PARTITION BY feature, criterion) + 1e-12)
SELECT feature, criterion, threshold, impurity, rows_below, rows_above
FROM tied QUALIFY row_number() OVER (PARTITION BY feature, criterion ORDER BY threshold) = 1
"""
