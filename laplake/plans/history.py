"""Jobs that load race-history CSV exports into the bronze, silver and gold layers."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from laplake.functions.columns import quoted
from laplake.history import gold, silver
from laplake.history.catalog import LEGACY_TABLES, QUALITY_RULES, TABLE_CLASSES
from laplake.operators import profiling
from laplake.operators.quality import Rule, check_quality
from laplake.session import run_concurrently
from laplake.sources.lake import Lake, preview
from laplake.sources.tables import literal_table, read_csv, union_all

logger = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]


def bronze_name(name: str) -> str:
    """Return the bronze table name for an export."""
    return f"bronze_{name}"


def reset_and_load(
    lake: Lake, csv_path: str, name: str, legacy_tables: Iterable[str] = LEGACY_TABLES
) -> DataFrame:
    """Drop the legacy history tables and load one export, logging sample rows and the schema."""
    lake.drop(legacy_tables)
    export = read_csv(lake.spark, csv_path)
    logger.info("first rows of %s: %s", csv_path, preview(export).collect())
    bronze = _store_bronze(lake, export, name, TABLE_CLASSES.get(name, "unclassified"))
    logger.info(
        "columns of %s: %s",
        bronze_name(name),
        lake.describe(bronze_name(name)).collect(),
    )
    return bronze


def load_exports(
    lake: Lake,
    source_dir: str,
    table_classes: Mapping[str, str] = TABLE_CLASSES,
    multi_line: bool = True,
) -> DataFrame:
    """Load each `<name>.csv` as is into its data class's bronze folder and return an inventory.

    The inventory has one row per table with its column, row, null cell and character counts. If no
    value contains a line break, disable `multi_line` so that Spark can split a file across tasks.
    """

    def load_export(name: str) -> DataFrame:
        export = read_csv(lake.spark, f"{source_dir}/{name}.csv", multi_line=multi_line)
        return _store_bronze(lake, export, name, table_classes[name])

    return _build_inventory(
        run_concurrently(lake.spark, load_export, table_classes), table_classes
    )


def bronze_tables(
    lake: Lake, names: Iterable[str] = TABLE_CLASSES
) -> dict[str, DataFrame]:
    """Read the bronze tables, casting their ID columns to long for the downstream layers."""

    def cast_id_columns(table: DataFrame) -> DataFrame:
        id_columns = [
            column.name
            for column in table.schema
            if not profiling.is_text_column(column)
        ]
        return table.withColumns(
            {name: col(quoted(name)).try_cast("long") for name in id_columns}
        )

    return {name: cast_id_columns(lake.table(bronze_name(name))) for name in names}


def store_column_profile(lake: Lake, tables: Tables) -> DataFrame:
    """Profile every column of the tables and write the results to `history_column_profile`."""
    return _store_report(lake, profiling.text_profile(tables), "history_column_profile")


def store_data_dictionary(lake: Lake, tables: Tables) -> DataFrame:
    """Infer the types of the tables' text columns and write them to `history_data_dictionary`."""
    return _store_report(
        lake, profiling.data_dictionary(tables), "history_data_dictionary"
    )


def store_quality_report(
    lake: Lake, tables: Tables, rules: Sequence[Rule]
) -> DataFrame:
    """Evaluate the data quality rules and write the results to `history_quality_report`."""
    return _store_report(lake, check_quality(tables, rules), "history_quality_report")


def promote_lap_times(lake: Lake, lap_times: DataFrame) -> DataFrame:
    """Write typed laps to `silver_lap_times` and invalid rows to `quarantine_lap_times`."""
    rejected = lap_times.where(~silver.is_valid_raw_lap())
    lake.replace(rejected, "quarantine_lap_times", "quarantine/lap_times")
    return lake.replace(
        silver.build_typed_laps(lap_times), "silver_lap_times", "silver/lap_times"
    )


def promote_race_results(lake: Lake, tables: Tables) -> DataFrame:
    """Write results to `silver_race_results` and rows missing a key to `quarantine_race_results`."""
    rejected = tables["race_results"].where(~silver.is_valid_raw_result())
    lake.replace(rejected, "quarantine_race_results", "quarantine/race_results")
    results = silver.enrich_results(tables["race_results"], tables)
    return lake.replace(results, "silver_race_results", "silver/race_results")


def store_race_performance(
    lake: Lake, results: DataFrame, laps: DataFrame, pit_stops: DataFrame
) -> DataFrame:
    """Write typed results with pace and pit stop metrics to `gold_race_performance`."""
    return lake.replace(
        gold.build_race_performance(results, laps, pit_stops), "gold_race_performance"
    )


def store_constructor_standings(lake: Lake, tables: Tables) -> DataFrame:
    """Write the constructors' championship standings per round to `gold_constructor_standings`."""
    results = silver.current_results(tables["race_results"])
    standings = gold.build_constructor_standings(
        results, tables["races"], tables["constructors"]
    )
    return lake.replace(standings, "gold_constructor_standings")


def refresh_history(lake: Lake, source_dir: str, multi_line: bool = True) -> DataFrame:
    """Rebuild all history tables and reports from a folder of exports and return the inventory."""
    inventory = load_exports(lake, source_dir, multi_line=multi_line)
    tables = bronze_tables(lake)
    store_column_profile(lake, tables)
    store_data_dictionary(lake, tables)
    store_quality_report(lake, tables, QUALITY_RULES)
    laps = promote_lap_times(lake, tables["lap_times"])
    results = promote_race_results(lake, tables)
    store_race_performance(lake, results, laps, tables["pit_stops"])
    store_constructor_standings(lake, tables)
    return inventory


def _store_bronze(
    lake: Lake, export: DataFrame, name: str, data_class: str
) -> DataFrame:
    return lake.replace(export, bronze_name(name), f"bronze/{data_class}/{name}")


def _store_report(lake: Lake, report: DataFrame, name: str) -> DataFrame:
    # Reports are small (one row per column or rule), so write a single file.
    return lake.replace(report.repartition(1), name, f"reports/{name}")


def _build_inventory(tables: Tables, table_classes: Mapping[str, str]) -> DataFrame:
    def compute_row_metrics(name: str, table: DataFrame) -> DataFrame:
        quoted_columns = [quoted(column) for column in table.columns]
        return table.select(
            lit(name).alias("table_name"),
            lit(1).alias("row_count"),
            expr(
                " + ".join(f"int({column} IS NULL)" for column in quoted_columns)
            ).alias("null_cells"),
            expr(
                " + ".join(f"nvl(length({column}), 0L)" for column in quoted_columns)
            ).alias("total_chars"),
        )

    metric_columns = ["row_count", "null_cells", "total_chars"]
    row_metrics = union_all(
        compute_row_metrics(name, table) for name, table in tables.items()
    )
    totals = row_metrics.groupBy("table_name").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
    table_metadata = literal_table(
        row_metrics.sparkSession,
        [
            (name, table_classes[name], len(table.columns))
            for name, table in tables.items()
        ],
        "table_name string, data_class string, column_count int",
    )
    return table_metadata.join(totals, "table_name", "left").fillna(0, metric_columns)
