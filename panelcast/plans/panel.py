"""Jobs that build the month-by-sector panel, join side tables and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import dataset, merge, panel, quality
from panelcast.operators.keys import canonicalize_keys
from panelcast.operators.ordering import sort_with_position
from panelcast.plans.inputs import read_canonical_tables, read_reports
from panelcast.sources.sinks import write_csv
from panelcast.sources.tables import MAIN_TABLE, SIDE_TABLES, read_table
from panelcast.workspace import new_scratch_path


def key_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports for each distinct month and each distinct sector in the panel."""
    return quality.count_key_values(read_reports(spark, data_dir))


def panel_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of observed month and sector, flagging those with a report."""
    reports_df = read_reports(spark, data_dir)
    reported_keys_df = reports_df.select("month", "sector").distinct()
    return panel.fill_gaps(reported_keys_df, panel.collect_distinct_months(reports_df))


def panel_densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports, zero-filling missing combinations of observed month and sector."""
    return panel.densify(read_reports(spark, data_dir))


def series_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per observed month and sector, with the latest reported amount or zero."""
    return panel.build_series_panel(read_reports(spark, data_dir))


def sort_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the panel as CSV, sorted by sector and month, with a global row number."""
    sorted_df = sort_with_position(
        series_panel(spark, data_dir).drop("year"), "sector", "month"
    )
    write_csv(sorted_df, output or new_scratch_path(spark, "sorted-panel"))
    return sorted_df


def sector_city_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sector-city bridge table from ``sector_plans`` and ``sector_poi``."""
    return merge.sector_city_map(
        read_canonical_tables(spark, data_dir, "sector_plans", "sector_poi").values()
    )


def _build_merged_panel(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    side_tables = read_canonical_tables(spark, data_dir, *names)
    return merge.merge_side_tables(panel_densify(spark, data_dir), side_tables).table


def join_month_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the panel to resale deals on month and sector (one-to-many)."""
    deals_df = canonicalize_keys(
        read_table(spark, data_dir, "resale_deals"), keep_empty_text=True
    )
    return merge.join_side_table(
        series_panel(spark, data_dir), deals_df, "resale_deals"
    )


def join_month(
    spark: SparkSession, data_dir: str, month_format: str = "%Y-%m-%d"
) -> DataFrame:
    """Join the search index to the panel on month, parsing its dates with ``month_format``."""
    search_index_df = canonicalize_keys(
        read_table(spark, data_dir, "search_index"), month_format
    )
    return merge.join_side_table(
        panel_densify(spark, data_dir), search_index_df, "search_index"
    )


def join_year_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the yearly sector plans to the panel on year and sector."""
    return _build_merged_panel(spark, data_dir, "sector_plans")


def join_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the yearly economic indicators to the panel on year."""
    return _build_merged_panel(spark, data_dir, "city_indexes")


def join_sector_then_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sector attributes to the panel, then join city profiles on the resulting city column."""
    return _build_merged_panel(spark, data_dir, "sector_poi", "city_profiles")


def join_city_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join city profiles to the panel through the many-to-many sector-city bridge table."""
    profiles_df = canonicalize_keys(read_table(spark, data_dir, "city_profiles"))
    bridge_df = sector_city_map(spark, data_dir)
    return merge.join_side_table(
        panel_densify(spark, data_dir), profiles_df, "city_profiles", bridge=bridge_df
    )


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all side tables to the panel without deduplication, so duplicate keys cause fan-out."""
    side_tables = {name: read_table(spark, data_dir, name) for name in SIDE_TABLES}
    return dataset.build_dataset(
        read_table(spark, data_dir, MAIN_TABLE), side_tables
    ).table


def training_table_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per month and sector, with its city and all numeric side table columns."""
    side_tables = read_canonical_tables(spark, data_dir, *SIDE_TABLES)
    return dataset.with_side_measures(series_panel(spark, data_dir), side_tables)


def dataset_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the merged training table, including its shape and fan-out from duplicate keys."""
    main_df = read_table(spark, data_dir, MAIN_TABLE)
    *_, target_col = panel.resolve_main_columns(main_df)
    side_tables = read_canonical_tables(spark, data_dir, *SIDE_TABLES)
    return quality.profile_merged_dataset(
        panel.clean_reports(main_df), side_tables, target_col
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the main and side tables."""
    return quality.find_duplicate_keys(
        read_canonical_tables(spark, data_dir, MAIN_TABLE, *SIDE_TABLES)
    )


def side_table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join coverage between each side table and the panel, in both directions."""
    side_tables = read_canonical_tables(spark, data_dir, *SIDE_TABLES)
    return quality.compute_join_coverage(read_reports(spark, data_dir), side_tables)


def approx_panel_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dense panel size for each fact table in one pass with minimal shuffling."""
    fact_tables = read_canonical_tables(
        spark, data_dir, MAIN_TABLE, "land_transactions", "resale_deals"
    )
    return quality.estimate_panel_size(fact_tables)
