"""Queries over the national register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edupanel.operators import crosswalk, register, register_tables
from edupanel.plans import inputs
from edupanel.plans.reuse import written_once
from edupanel.plans.indicators import INDICATOR_CTES_SQL, population_series
from edupanel.session import run_folder
from edupanel.sinks.publish import Table, new_version, publish_bundle
from edupanel.sources.register import REGISTER_LAYOUT, ingest_register as typed_register, register_source
from edupanel.sources.tables import read_table, table_path
from edupanel.sources.workbooks import read_workbooks


def ingest_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the register table: every row under the source layout's names, typed, values unchanged."""
    return written_once(spark, "register", tables_dir, ["register_rows"],
                        lambda: typed_register(read_table(spark, tables_dir, "register_rows")))


def register_graduates(spark: SparkSession, tables_dir: str, kind: str = register.GRADUATES) -> DataFrame:
    """Register rows of graduates (or students), always without 'Pregrado'."""
    return inputs.graduates(spark, tables_dir, kind)


def register_by_level(spark: SparkSession, tables_dir: str, include_especialidad: bool = True) -> DataFrame:
    """Graduates by discipline, year and ISCED level through the level map."""
    return register.by_level(inputs.register_rows(spark, tables_dir), include_especialidad)


def register_to_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graduates by narrow field through the validated crosswalk; totals are conserved."""
    return inputs.register_fields(spark, tables_dir)


def register_to_fields_min_confidence(spark: SparkSession, tables_dir: str, min_confidence: str = "media") -> DataFrame:
    """Graduates by narrow field through mappings at or above a confidence threshold."""
    return inputs.register_fields(spark, tables_dir, min_confidence=min_confidence)


def register_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graduates the level map drops, by (level, offer) pair."""
    return register.exclusions(inputs.register_rows(spark, tables_dir))


def register_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graduates per mapped level, all mapped, and the register's native total."""
    return register.control_totals(inputs.register_rows(spark, tables_dir))


def unmapped_disciplines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register disciplines with graduates that the crosswalk does not map."""
    rows = inputs.register_rows(spark, tables_dir)
    return crosswalk.unmapped(register.mapped_disciplines(rows), inputs.discipline_map(spark, tables_dir))


def period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last year of the register."""
    return register.period_bounds(inputs.register_rows(spark, tables_dir))


def category_detail(spark: SparkSession, tables_dir: str, category: str = "tipo_univ") -> DataFrame:
    """Graduates per year and category, with an index to its first year and a share of the year."""
    return register_tables.category_detail(inputs.graduates(spark, tables_dir), category)


def latest_composition(spark: SparkSession, tables_dir: str, category: str = "tipo_univ") -> DataFrame:
    """Category shares in the register's last year, largest first."""
    return register_tables.latest_composition(inputs.graduates(spark, tables_dir), category)


def category_year_pivot(spark: SparkSession, tables_dir: str, category: str = "tipo_univ") -> DataFrame:
    """Thousands of graduates per year and category, zero-filled, with a column order."""
    return register_tables.category_year_pivot(inputs.graduates(spark, tables_dir), category)


def discipline_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: each discipline's graduates, share and rank."""
    return register_tables.rank_within_period(inputs.graduates(spark, tables_dir))


def top_disciplines_per_year(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-ranked disciplines of each year."""
    return register_tables.top_n_per_period(discipline_rank_by_year(spark, tables_dir), n)


def discipline_year_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discipline x year graduates, zero-filled, with totals, in long form."""
    return register_tables.matrix_with_total(inputs.graduates(spark, tables_dir))


def discipline_pair_ratio(spark: SparkSession, tables_dir: str, num: str = "Psicología",
                          den: str = "Ingeniería Civil") -> DataFrame:
    """Ratio of two disciplines' graduates per year, plus a total row."""
    return register_tables.pair_ratio(inputs.graduates(spark, tables_dir), num, den)


def graduates_per_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graduates per hundred enrolled students per year."""
    rows = inputs.register_rows(spark, tables_dir)
    return register_tables.flow_stock_ratio(
        rows, register.select_kind(rows, register.GRADUATES), register.select_kind(rows, register.STUDENTS)
    )



def bachelor_per_thousand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-degree ('Grado') graduates per thousand inhabitants of the register's country."""
    return register_tables.level_per_capita(inputs.graduates(spark, tables_dir), population_series(spark, tables_dir))


def compare_period_top(spark: SparkSession, tables_dir: str, n: int = 10, span: int = 3) -> DataFrame:
    """Union of the top-``n`` disciplines of the first and last ``span`` years, with both sums."""
    return register_tables.compare_period_top(inputs.graduates(spark, tables_dir), n, span)


def register_source_fallback(spark: SparkSession, tables_dir: str, tidy_path: str | None = None) -> DataFrame:
    """Graduates by discipline, year and level from the raw register if present, else from a
    tidy register file (by default the landed ``register_tidy``), else no rows. Adds ``input_kind`` naming the branch taken."""
    from pyspark.sql import functions as F

    kind, df = register_source(spark, table_path(tables_dir, "register_rows"),
                               tidy_path or table_path(tables_dir, "register_tidy"))
    if kind == "raw":
        from edupanel.sources.register import lower_register

        df = register.by_level(lower_register(df))
    return df.select("spu_disciplina", "year", "isced_level", "graduates", F.lit(kind).alias("input_kind"))


def register_workbook_intake(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Take in a folder of register workbooks (.xlsx): write the rows of all of them as one register table, and
    report for each workbook what was loaded.

    A workbook that lacks a column fails the job, with the names of both.
    """
    out = new_version(out_dir) if out_dir else run_folder(spark, "register_intake")
    rows = read_workbooks(spark, folder, {c.lower(): kind for c, kind in REGISTER_LAYOUT.items()})
    table = Table("register", rows, "Rows of all register workbooks")
    path = publish_bundle(spark, [table], out).first().path
    return register.intake_summary(spark.read.schema(rows.schema).parquet(path))


# Reference SQL (DuckDB) for the register queries, over views named after the landed tables.

LEVEL_CASE_SQL = """CASE
    WHEN nivel_academ = 'Grado' AND of_academ = 'Otros' THEN 'ED6'
    WHEN nivel_academ = 'Posgrado' AND of_academ = 'Maestría' THEN 'ED7'
    WHEN nivel_academ = 'Posgrado' AND of_academ = 'Especialidad' THEN 'ED7'
    WHEN nivel_academ = 'Posgrado' AND of_academ = 'Doctorado' THEN 'ED8' END"""

# Graduates per discipline, year and level, then per narrow field through the crosswalk.
REGISTER_LEVEL_CTES_SQL = f"""
reg_level AS (
  SELECT discip_especif AS spu_disciplina, anio AS year, isced_level, CAST(sum(coalesce(valor, 0)) AS BIGINT) AS graduates
  FROM (SELECT *, {LEVEL_CASE_SQL} AS isced_level FROM register_rows WHERE tipo_alumno = 'EGRESADOS')
  WHERE isced_level IS NOT NULL GROUP BY ALL),
reg_fields AS (
  SELECT r.year, r.isced_level, m.iscedf_narrow, CAST(sum(r.graduates) AS BIGINT) AS graduates
  FROM reg_level r JOIN discipline_map m ON r.spu_disciplina = m.spu_disciplina GROUP BY ALL)
"""

GRADUATE_ROWS_SQL = """
grads AS (
  SELECT anio, tipo_univ, nivel_academ, of_academ, discip_ocde, discip_especif, tipo_alumno, valor
  FROM register_rows WHERE tipo_alumno = 'EGRESADOS' AND nivel_academ IS DISTINCT FROM 'Pregrado')
"""

REGISTER_GRADUATES_SQL = "WITH " + GRADUATE_ROWS_SQL + "SELECT * FROM grads"

REGISTER_BY_LEVEL_SQL = "WITH " + REGISTER_LEVEL_CTES_SQL + "SELECT * FROM reg_level"

REGISTER_TO_FIELDS_SQL = "WITH " + REGISTER_LEVEL_CTES_SQL + "SELECT * FROM reg_fields"

REGISTER_TO_FIELDS_MIN_CONFIDENCE_SQL = "WITH " + REGISTER_LEVEL_CTES_SQL + """
SELECT r.year, r.isced_level, m.iscedf_narrow, CAST(sum(r.graduates) AS BIGINT) AS graduates
FROM reg_level r JOIN discipline_map m ON r.spu_disciplina = m.spu_disciplina
WHERE m.confianza IN ('media', 'alta') GROUP BY ALL"""

REGISTER_EXCLUSIONS_SQL = f"""
SELECT nivel_academ, of_academ, CAST(sum(coalesce(valor, 0)) AS BIGINT) AS graduates
FROM register_rows
WHERE tipo_alumno = 'EGRESADOS' AND ({LEVEL_CASE_SQL}) IS NULL
  AND nivel_academ IS NOT NULL AND of_academ IS NOT NULL
GROUP BY ALL"""

REGISTER_CONTROL_TOTALS_SQL = "WITH " + REGISTER_LEVEL_CTES_SQL + "," + GRADUATE_ROWS_SQL + """
SELECT isced_level AS label, CAST(sum(graduates) AS BIGINT) AS graduates FROM reg_level GROUP BY isced_level
UNION ALL SELECT 'mapped_total', CAST(coalesce(sum(graduates), 0) AS BIGINT) FROM reg_level
UNION ALL SELECT 'native_total', CAST(coalesce(sum(coalesce(valor, 0)), 0) AS BIGINT) FROM grads"""

UNMAPPED_DISCIPLINES_SQL = "WITH " + REGISTER_LEVEL_CTES_SQL + """
SELECT DISTINCT spu_disciplina FROM reg_level
WHERE spu_disciplina NOT IN (SELECT spu_disciplina FROM discipline_map WHERE spu_disciplina IS NOT NULL)"""

PERIOD_BOUNDS_SQL = "SELECT min(anio) AS first_year, max(anio) AS last_year FROM register_rows"

CATEGORY_DETAIL_SQL = "WITH " + GRADUATE_ROWS_SQL + """,
s AS (SELECT anio, tipo_univ AS categoria, CAST(sum(coalesce(valor, 0)) AS BIGINT) AS egresados
      FROM grads WHERE tipo_univ IS NOT NULL GROUP BY ALL)
SELECT anio, categoria, egresados,
  round_even(CAST(egresados AS DOUBLE) / nullif(arg_min(egresados, anio) OVER (PARTITION BY categoria), 0) * 100 * 10, 0) / 10
    AS indice,
  round_even(CAST(egresados AS DOUBLE) / nullif(sum(egresados) OVER (PARTITION BY anio), 0) * 100 * 100, 0) / 100
    AS participacion
FROM s"""

LATEST_COMPOSITION_SQL = "WITH " + GRADUATE_ROWS_SQL + """,
s AS (SELECT anio, tipo_univ AS categoria, CAST(sum(coalesce(valor, 0)) AS BIGINT) AS egresados
      FROM grads WHERE tipo_univ IS NOT NULL GROUP BY ALL),
l AS (SELECT * FROM s WHERE anio = (SELECT max(anio) FROM s))
SELECT categoria, egresados,
  round_even(CAST(egresados AS DOUBLE) / nullif(sum(egresados) OVER (), 0) * 100 * 100, 0) / 100 AS participacion,
  CAST(row_number() OVER (ORDER BY egresados DESC, categoria) AS INTEGER) AS position
FROM l"""

CATEGORY_YEAR_PIVOT_SQL = "WITH " + GRADUATE_ROWS_SQL + """,
s AS (SELECT anio, tipo_univ AS categoria, sum(coalesce(valor, 0)) AS egresados
      FROM grads WHERE tipo_univ IS NOT NULL GROUP BY ALL),
grid AS (SELECT a.anio, c.categoria FROM (SELECT DISTINCT anio FROM s) a, (SELECT DISTINCT categoria FROM s) c),
f AS (SELECT g.anio, g.categoria, coalesce(s.egresados, 0) AS egresados
      FROM grid g LEFT JOIN s ON g.anio = s.anio AND g.categoria = s.categoria),
t AS (SELECT categoria, sum(egresados) AS total FROM f GROUP BY categoria)
SELECT f.anio, f.categoria, CAST(f.egresados AS DOUBLE) / 1000 AS miles,
  CAST(dense_rank() OVER (ORDER BY t.total DESC, f.categoria) AS INTEGER) AS column_order
FROM f JOIN t USING (categoria)"""

DISCIPLINE_RANK_BY_YEAR_SQL = "WITH " + GRADUATE_ROWS_SQL + """,
s AS (SELECT anio, discip_especif, CAST(sum(coalesce(valor, 0)) AS BIGINT) AS egresados FROM grads GROUP BY ALL)
SELECT anio, discip_especif, egresados,
  round_even(CAST(egresados AS DOUBLE) / nullif(sum(egresados) OVER (PARTITION BY anio), 0) * 100 * 100, 0) / 100
    AS participacion,
  CAST(rank() OVER (PARTITION BY anio ORDER BY egresados DESC) AS INTEGER) AS rank
FROM s"""

TOP_DISCIPLINES_PER_YEAR_SQL = "WITH r AS (" + DISCIPLINE_RANK_BY_YEAR_SQL + """),
p AS (SELECT *, row_number() OVER (PARTITION BY anio ORDER BY rank, discip_especif) AS position FROM r)
SELECT anio, CAST(position AS INTEGER) AS position, discip_especif, egresados, rank FROM p WHERE position <= 10"""

DISCIPLINE_YEAR_MATRIX_SQL = "WITH " + GRADUATE_ROWS_SQL + """,
s AS (SELECT anio, discip_especif, sum(coalesce(valor, 0)) AS egresados FROM grads GROUP BY ALL),
grid AS (SELECT d.discip_especif, a.anio FROM (SELECT DISTINCT discip_especif FROM s) d, (SELECT DISTINCT anio FROM s) a),
f AS (SELECT g.discip_especif, g.anio, coalesce(s.egresados, 0) AS egresados
      FROM grid g LEFT JOIN s ON g.anio = s.anio AND g.discip_especif = s.discip_especif),
t AS (SELECT discip_especif, sum(egresados) AS total FROM f GROUP BY discip_especif)
SELECT f.discip_especif, f.anio, CAST(f.egresados AS BIGINT) AS egresados, CAST(t.total AS BIGINT) AS total,
  CAST(dense_rank() OVER (ORDER BY t.total DESC, f.discip_especif) AS INTEGER) AS row_order
FROM f JOIN t USING (discip_especif)"""

DISCIPLINE_PAIR_RATIO_SQL = "WITH " + GRADUATE_ROWS_SQL + """,
y AS (SELECT anio,
        sum(coalesce(valor, 0)) FILTER (WHERE discip_especif = 'Psicología') AS n,
        sum(coalesce(valor, 0)) FILTER (WHERE discip_especif = 'Ingeniería Civil') AS d,
        count(*) FILTER (WHERE discip_especif = 'Psicología') AS num_rows
      FROM grads GROUP BY anio),
rows_ AS (
  SELECT anio AS year, false AS is_total, coalesce(n, 0) AS n, coalesce(d, 0) AS d FROM y WHERE num_rows > 0
  UNION ALL
  SELECT NULL, true, coalesce(sum(n), 0), coalesce(sum(d), 0) FROM y HAVING count(*) > 0)
SELECT CAST(year AS INTEGER) AS year, is_total, CAST(n AS BIGINT) AS numerator, CAST(d AS BIGINT) AS denominator,
  round_even(CAST(n AS DOUBLE) / nullif(d, 0) * 1000, 0) / 1000 AS ratio
FROM rows_"""

GRADUATES_PER_STUDENT_SQL = """
WITH b AS (SELECT anio, tipo_alumno, valor FROM register_rows
           WHERE tipo_alumno IN ('EGRESADOS', 'ESTUDIANTES') AND nivel_academ IS DISTINCT FROM 'Pregrado'),
s AS (SELECT anio,
        CAST(sum(coalesce(valor, 0)) FILTER (WHERE tipo_alumno = 'EGRESADOS') AS BIGINT) AS egresados,
        CAST(sum(coalesce(valor, 0)) FILTER (WHERE tipo_alumno = 'ESTUDIANTES') AS BIGINT) AS estudiantes
      FROM b GROUP BY anio)
SELECT anio, egresados, estudiantes,
  round_even(CAST(egresados AS DOUBLE) / nullif(estudiantes, 0) * 100 * 100, 0) / 100 AS ratio
FROM s"""

COMPARE_PERIOD_TOP_SQL = "WITH " + GRADUATE_ROWS_SQL + """,
yrs AS (SELECT anio, dense_rank() OVER (ORDER BY anio) <= 3 AS early, dense_rank() OVER (ORDER BY anio DESC) <= 3 AS late
        FROM (SELECT DISTINCT anio FROM grads WHERE anio IS NOT NULL)),
s AS (SELECT discip_especif,
        sum(coalesce(valor, 0)) FILTER (WHERE early) AS early_sum,
        sum(coalesce(valor, 0)) FILTER (WHERE late) AS late_sum
      FROM grads JOIN yrs USING (anio) GROUP BY discip_especif),
r AS (SELECT *,
        CASE WHEN early_sum IS NOT NULL THEN row_number() OVER (ORDER BY early_sum DESC NULLS LAST, discip_especif) END AS re,
        CASE WHEN late_sum IS NOT NULL THEN row_number() OVER (ORDER BY late_sum DESC NULLS LAST, discip_especif) END AS rl
      FROM s),
k AS (SELECT discip_especif, CAST(coalesce(early_sum, 0) AS BIGINT) AS early_sum, CAST(coalesce(late_sum, 0) AS BIGINT) AS late_sum
      FROM r WHERE re <= 10 OR rl <= 10)
SELECT *, CAST(row_number() OVER (ORDER BY late_sum DESC, early_sum DESC, discip_especif) AS INTEGER) AS position FROM k"""

INGEST_REGISTER_SQL = """
SELECT anio AS "ANIO", tipo_univ AS "TIPO_UNIV", nivel_academ AS "NIVEL_ACADEM", of_academ AS "OF_ACADEM",
  discip_ocde AS "DISCIP_OCDE", discip_especif AS "DISCIP_ESPECIF", tipo_alumno AS "TIPO_ALUMNO", u_med AS "U_MED",
  valor AS "VALOR"
FROM register_rows"""

POPULATION_SERIES_SQL = "WITH " + INDICATOR_CTES_SQL + """
SELECT year, value AS population FROM ind_values WHERE indicator = 'POP.TOTL.X' AND iso3 = 'MIW'"""

BACHELOR_PER_THOUSAND_SQL = "WITH " + INDICATOR_CTES_SQL + "," + GRADUATE_ROWS_SQL + """,
s AS (SELECT anio, CAST(sum(coalesce(valor, 0)) AS BIGINT) AS egresados FROM grads WHERE nivel_academ = 'Grado' GROUP BY anio),
pop AS (SELECT year, value AS population FROM ind_values WHERE indicator = 'POP.TOTL.X' AND iso3 = 'MIW')
SELECT s.anio, s.egresados, pop.population,
  round_even(CAST(s.egresados AS DOUBLE) / nullif(pop.population, 0) * 1000 * 1000, 0) / 1000 AS per_1000
FROM s LEFT JOIN pop ON s.anio = pop.year"""
