"""Reference SQL (DuckDB dialect) stating what each passenger query returns.

Each constant is a complete query over the raw table ``passenger_manifest``; the tests
run them on DuckDB and compare with the Spark jobs.
"""

PASSENGER_SILVER_SQL = """
WITH stats AS (
  SELECT quantile_cont(age, 0.5) AS median_age,
         (SELECT embarked FROM passenger_manifest WHERE embarked IS NOT NULL
          GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1) AS mode_port
  FROM passenger_manifest)
SELECT survived, pclass, sex, coalesce(age, median_age) AS age, sibsp, parch, fare,
       coalesce(embarked, mode_port) AS embarked
FROM passenger_manifest, stats
WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND coalesce(age, median_age) IS NOT NULL
  AND sibsp IS NOT NULL AND parch IS NOT NULL AND fare IS NOT NULL AND coalesce(embarked, mode_port) IS NOT NULL
"""

PASSENGER_GOLD_SQL = f"""
SELECT *,
  CASE WHEN age > 0 AND age <= 18 THEN 'child' WHEN age > 18 AND age <= 35 THEN 'young'
       WHEN age > 35 AND age <= 60 THEN 'adult' WHEN age > 60 AND age <= 100 THEN 'senior' END AS age_band,
  CASE WHEN fare > 0 AND fare <= 10 THEN 'low' WHEN fare > 10 AND fare <= 30 THEN 'medium'
       WHEN fare > 30 AND fare <= 100 THEN 'high' WHEN fare > 100 AND fare <= 1000 THEN 'premium' END AS fare_band,
  CAST(sibsp + parch + 1 AS INTEGER) AS family_size,
  CASE WHEN sibsp + parch + 1 = 1 THEN 1 ELSE 0 END AS is_alone
FROM ({PASSENGER_SILVER_SQL})
"""


def _on_gold(body: str) -> str:
    text = body.strip()
    if text.upper().startswith("WITH "):
        return f"WITH gold AS ({PASSENGER_GOLD_SQL}),\n{text[5:]}"
    return f"WITH gold AS ({PASSENGER_GOLD_SQL})\n{text}"


PASSENGER_OUTCOME_SUMMARY_SQL = _on_gold("""
SELECT 'survival_rate_pct' AS metric, 100.0 * avg(survived) AS value FROM gold
UNION ALL SELECT 'survivors', CAST(coalesce(sum(survived), 0) AS DOUBLE) FROM gold
UNION ALL SELECT 'non_survivors', CAST(count(*) - coalesce(sum(survived), 0) AS DOUBLE) FROM gold
""")

CLASS_SEX_PROFILE_SQL = _on_gold("""
SELECT pclass, sex, avg(survived) AS rate, count(*) AS total, avg(age) AS avg_age, avg(fare) AS avg_fare
FROM gold GROUP BY 1, 2
""")

PORT_PROFILE_SQL = _on_gold("""
SELECT embarked, avg(survived) AS rate, count(*) AS total, avg(fare) AS avg_fare FROM gold GROUP BY 1
""")

CLASS_SEX_SUMMARY_SQL = _on_gold("""
SELECT pclass, sex, count(*) AS total, avg(age) AS avg_age, CAST(sum(survived) AS BIGINT) AS survivors
FROM gold GROUP BY 1, 2 ORDER BY 1, 2
""")

OUTCOME_RATE_BY_CLASS_SQL = _on_gold(
    "SELECT pclass, 100.0 * avg(survived) AS rate_pct, count(*) AS total FROM gold GROUP BY 1")
OUTCOME_RATE_BY_SEX_SQL = _on_gold(
    "SELECT sex, 100.0 * avg(survived) AS rate_pct, count(*) AS total FROM gold GROUP BY 1")
OUTCOME_RATE_BY_AGE_BAND_SQL = _on_gold(
    "SELECT age_band, 100.0 * avg(survived) AS rate_pct, count(*) AS total FROM gold "
    "WHERE age_band IS NOT NULL GROUP BY 1")

_NUMERIC = ("passenger_id", "survived", "pclass", "age", "sibsp", "parch", "fare")

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM passenger_manifest"
    for c in _NUMERIC
)

PASSENGER_QUALITY_CHECK_SQL = """
WITH c AS (
  UNPIVOT (SELECT count(*) - count(passenger_id) AS passenger_id, count(*) - count(survived) AS survived,
                  count(*) - count(pclass) AS pclass, count(*) - count(name) AS name, count(*) - count(sex) AS sex,
                  count(*) - count(age) AS age, count(*) - count(sibsp) AS sibsp, count(*) - count(parch) AS parch,
                  count(*) - count(ticket) AS ticket, count(*) - count(fare) AS fare,
                  count(*) - count(cabin) AS cabin, count(*) - count(embarked) AS embarked
           FROM passenger_manifest)
  ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT column_name, missing, 100.0 * missing / (SELECT count(*) FROM passenger_manifest) AS missing_pct
FROM c WHERE missing > 0
"""

FARE_QUARTILE_BINS_SQL = """
WITH p AS (SELECT passenger_id, any_value(fare) AS fare FROM passenger_manifest GROUP BY 1),
e AS (SELECT quantile_cont(fare, [0.25, 0.5, 0.75]) AS q, min(fare) AS lo, max(fare) AS hi FROM p),
i AS (SELECT list_distinct(list_filter(q, lambda x: x > lo AND x < hi)) AS interior FROM e)
SELECT passenger_id, fare,
       CASE WHEN fare IS NULL THEN NULL ELSE CAST(1 + len(list_filter(interior, lambda x: x < fare)) AS INTEGER) END AS bin
FROM p, i
"""

AGE_EQUAL_WIDTH_BINS_SQL = """
WITH p AS (SELECT passenger_id, any_value(age) AS age FROM passenger_manifest GROUP BY 1),
e AS (SELECT min(age) AS lo, max(age) AS hi FROM p)
SELECT passenger_id, age,
       CASE WHEN age IS NULL THEN NULL ELSE CAST(1
         + (age > lo + 1 * (hi - lo) / 5)::INT + (age > lo + 2 * (hi - lo) / 5)::INT
         + (age > lo + 3 * (hi - lo) / 5)::INT + (age > lo + 4 * (hi - lo) / 5)::INT AS INTEGER) END AS bin
FROM p, e
"""


def _fare_adaptive_score_sql() -> str:
    from layerline.plans.sales_sql import ADAPTIVE_FRACTIONS_SQL, adaptive_plan_sql, adaptive_score_sql

    edges, nlab = adaptive_plan_sql("fq")
    return (
        "WITH p AS (SELECT passenger_id, any_value(fare) AS fare FROM passenger_manifest GROUP BY 1),\n"
        f"q AS (SELECT list_transform(quantile_cont(fare, {ADAPTIVE_FRACTIONS_SQL}), lambda v: round(v, 6)) AS fq "
        "FROM p),\n"
        f"e AS (SELECT {edges} AS edges, {nlab} AS n FROM q)\n"
        f"SELECT passenger_id, fare, {adaptive_score_sql('fare', 'edges', 'n', '[1, 2, 3, 4, 5]')} AS score FROM p, e"
    )


ADAPTIVE_SCORE_SQL = _fare_adaptive_score_sql()

TABLE_PROFILE_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM passenger_manifest) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'passenger_manifest') AS INTEGER)
         AS columns
FROM information_schema.columns WHERE table_name = 'passenger_manifest'
"""
