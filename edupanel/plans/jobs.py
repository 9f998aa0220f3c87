"""End-to-end jobs that build and publish the panel and the two reports.

Each job writes a new version below an output folder (by default a new folder under the shared
checkpoint root) and returns the manifest of what it published. Written tables are
read back before later steps use them, which cuts the lineage: a lost executor then
recomputes from the written table, not from the raw feed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.operators import enrich, panel as panel_ops, register, register_tables
from edupanel.plans import comparative, feed as feed_plans, inputs, lookups, register as register_plans
from edupanel.plans.reuse import Written
from edupanel.session import delete_at_exit, run_folder
from edupanel.sinks.publish import Table, new_version, publish_bundle, run_concurrently, write_csv, write_parquet
from edupanel.sources import feed, indicators as indicator_source

log = logging.getLogger("edupanel.jobs")

PANEL_DESCRIPTIONS = {
    "panel": "Graduates by country, year, ISCED level and narrow field, from the feed and the register",
    "indicators": "Population, GDP per capita (current and PPP) and HDI for every panel country and year",
    "enriched_panel": "The panel with the indicators and graduates per 1,000 inhabitants",
    "coverage": "Feed cells and years by code level per country, and coverage status",
    "field_orientation": "Narrow fields with their broad parent and ratio-side flags",
    "discipline_orientation": "Register disciplines with their target field and ratio-side flags",
    "mapping_review": "Crosswalk mappings of low confidence, with their notes",
    "column_dictionary": "Definitions of the enriched panel's columns",
    "orientation_ratio_ranking": "Countries ranked by arts and social graduates per science and engineering graduate",
}


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return new_version(out_dir) if out_dir else run_folder(spark, purpose)


def build_panel_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw feed and register to the published panel, indicators, enriched panel and coverage.

    Validates the crosswalk (failing on any finding or unmapped discipline), writes the unmapped
    geographies and the missing indicator values per country, logs the number of clamped negatives,
    writes indicators, enriched panel and coverage as CSV with a header, and publishes the comparative bundle
    with its manifest.

    Panel and enriched panel (partitioned by year) and the indicators are the tables that all queries of the
    application share. Without an output folder they are published where they lie; else it gets a copy.
    """
    out = _out(spark, out_dir, "build_panel")
    unmapped = write_parquet(feed_plans.unmapped_geos(spark, tables_dir), f"{out}/unmapped_geos")
    log.warning("feed geographies without ISO3 code (dropped): %d, listed in %s/unmapped_geos",
                unmapped, out)
    negatives = feed_plans.clamped_negatives(spark, tables_dir).count()
    log.warning("feed cells with a negative count set to 0: %d", negatives)

    panel = inputs.panel_table(spark, tables_dir)
    indicators = inputs.indicators_table(spark, tables_dir)
    enriched = inputs.enriched_table(spark, tables_dir)
    gaps = write_parquet(enrich.missing_by_entity(indicators.frame), f"{out}/indicator_gaps")
    log.info("countries with indicator gaps: %d, listed in %s/indicator_gaps", gaps, out)
    coverage = feed_plans.build_coverage(spark, tables_dir)
    run_concurrently([
        lambda: write_csv(indicators.frame, f"{out}/csv/indicators"),
        lambda: write_csv(enriched.frame, f"{out}/csv/enriched_panel"),
        lambda: write_csv(coverage, f"{out}/csv/coverage"),
    ])

    def shared(name: str, table: Written, partition_by: tuple[str, ...] = ()) -> Table:
        place = {} if out_dir else {"written_at": table.path, "rows": table.rows}
        return Table(name, table.frame, PANEL_DESCRIPTIONS[name], partition_by, **place)

    bundle = [
        shared("panel", panel, ("year",)),
        shared("indicators", indicators),
        shared("enriched_panel", enriched, ("year",)),
        Table("coverage", coverage, PANEL_DESCRIPTIONS["coverage"]),
        Table("field_orientation", lookups.field_orientation(spark, tables_dir), PANEL_DESCRIPTIONS["field_orientation"]),
        Table("discipline_orientation", lookups.discipline_orientation(spark, tables_dir),
              PANEL_DESCRIPTIONS["discipline_orientation"]),
        Table("mapping_review", lookups.mapping_review(spark, tables_dir), PANEL_DESCRIPTIONS["mapping_review"]),
        Table("column_dictionary", comparative.column_dictionary(spark, tables_dir),
              PANEL_DESCRIPTIONS["column_dictionary"]),
        Table("orientation_ratio_ranking",
              comparative.orientation_ratio_ranking_over(panel.frame), PANEL_DESCRIPTIONS["orientation_ratio_ranking"]),
    ]
    return publish_bundle(spark, bundle, out)


def build_and_publish_panel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole panel job; returns the published panel."""
    manifest = build_panel_job(spark, tables_dir, out_dir)
    path = manifest.where(F.col("table_name") == "panel").first().path
    return spark.read.parquet(path).select(*panel_ops.PANEL_COLUMNS)


def panel_from_landed_files(spark: SparkSession, tables_dir: str, landing: str, levels=panel_ops.PANEL_LEVELS,
                            fields=None, geos=None, start_year: int = panel_ops.FEED_START_YEAR,
                            out_dir: str | None = None) -> DataFrame:
    """The panel from a folder of landed feed extracts (CSV) instead of the table of their lines.

    ``levels``, ``fields`` and ``geos`` (values of the feed; None or an empty list means all) and the
    first year limit the feed's part. The register's part comes from the raw register in
    ``tables_dir``, else from the tidy one, else it is empty. Writes the geographies without ISO3
    code, publishes the panel, partitioned by year, and logs how many negative counts became 0.
    """
    out = _out(spark, out_dir, "landed_panel")
    codes = inputs.geo_codes(spark, tables_dir)
    lines_path, cells_path = run_folder(spark, "landed_lines"), run_folder(spark, "landed_cells")
    feed.distinct_lines(feed.read_sdmx_csv(spark, landing, current_only=True)).write.parquet(lines_path)
    lines = spark.read.parquet(lines_path)
    panel_ops.feed_cells(lines, codes, start_year, isced11=levels, iscedf13=fields, geo=geos).write.parquet(cells_path)
    cells = spark.read.parquet(cells_path)
    for scratch in (lines_path, cells_path):
        delete_at_exit(spark, scratch)

    unmapped = write_parquet(panel_ops.unmapped_geos(feed.parsed(lines), codes), f"{out}/unmapped_geos")
    log.warning("feed geographies without ISO3 code (dropped): %d, listed in %s/unmapped_geos", unmapped, out)
    log.warning("feed cells with a negative count set to 0: %d", panel_ops.negative_cells(cells).count())
    register_part = panel_ops.register_panel(inputs.register_fields(spark, tables_dir), inputs.REGISTER_ISO3)
    panel = Table("panel", panel_ops.union_sources(panel_ops.clamp_cells(cells), register_part), PANEL_DESCRIPTIONS["panel"], ("year",))
    path = publish_bundle(spark, [panel], out).first().path
    return spark.read.parquet(path).select(*panel_ops.PANEL_COLUMNS)


def publish_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the comparative bundle; one manifest row per published table."""
    return build_panel_job(spark, tables_dir).select("table_name", "rows", "description")


def register_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The national register report: seven analysis tables and the chart tables, published
    together with a manifest."""
    out = _out(spark, out_dir, "register_report")
    # The landed register is already a written table; the report tables plan straight over
    # its scan (pruned to the columns each one needs), so no staging copy is made.
    rows = inputs.register_rows(spark, tables_dir)
    grads = register.select_kind(rows, register.GRADUATES)
    population = register_plans.population_series(spark, tables_dir)
    tables = [
        Table("tipo_univ", register_tables.category_detail(grads, "tipo_univ"),
              "Graduates per year and sector, index to the first year and share of the year"),
        Table("nivel_academ", register_tables.category_detail(grads, "nivel_academ"),
              "Graduates per year and level, index to the first year and share of the year"),
        Table("grado_por_mil", register_tables.level_per_capita(grads, population),
              "First-degree graduates per 1,000 inhabitants"),
        Table("disciplinas", register_tables.rank_within_period(grads), "Graduates, share and rank per discipline and year"),
        Table("matriz_disciplinas", register_tables.matrix_with_total(grads), "Discipline by year graduates with totals"),
        Table("ratio_disciplinas", register_tables.pair_ratio(grads), "Ratio of two disciplines per year and in total"),
        Table("egresados_vs_estudiantes",
              register_tables.flow_stock_ratio(rows, grads, register.select_kind(rows, register.STUDENTS)),
              "Graduates per 100 students per year"),
        Table("tipo_univ_pivot", register_tables.category_year_pivot(grads, "tipo_univ"),
              "Thousands of graduates per year and sector"),
        Table("tipo_univ_ultimo", register_tables.latest_composition(grads, "tipo_univ"), "Sector shares in the last year"),
        Table("top_disciplinas", register_tables.top_n_per_period(register_tables.rank_within_period(grads), 10),
              "Ten leading disciplines per year"),
        Table("comparativo_periodos", register_tables.compare_period_top(grads), "First against last three years"),
        Table("periodo", register.period_bounds(rows), "First and last year of the register"),
    ]
    return publish_bundle(spark, tables, out).select("table_name", "rows", "description")


def comparative_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The comparative report over the enriched panel, published together with a manifest.

    Every report table is planned over the shared panel, indicators and enriched panel,
    which are written once per application and read back.
    """
    out = _out(spark, out_dir, "comparative_report")
    panel = inputs.panel(spark, tables_dir)
    ind = inputs.panel_indicators(spark, tables_dir)
    enriched = inputs.enriched(spark, tables_dir)
    return publish_bundle(spark, comparative.report_tables(spark, tables_dir, panel, ind, enriched),
                          out).select("table_name", "rows", "description")


def ingest_indicator_pages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the landed indicator pages, write the long table and the quarantine table."""
    out = _out(spark, out_dir, "indicator_pages")
    pages = inputs.indicator_pages(spark, tables_dir)
    tables = [
        Table("indicator_values", indicator_source.indicator_values(pages), "Long indicator values from current pages"),
        Table("quarantine", indicator_source.quarantined_pages(pages), "Pages not parsed: multi-page or broken envelope"),
    ]
    return publish_bundle(spark, tables, out).select("table_name", "rows", "description")


def ingest_register_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the register's required columns, type it and write the register table."""
    out = _out(spark, out_dir, "register")
    typed = register_plans.ingest_register(spark, tables_dir)
    return publish_bundle(spark, [Table("register", typed, "Typed register rows")], out).select(
        "table_name", "rows", "description")
