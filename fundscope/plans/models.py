"""Build the warehouse models in dependency order.

raw_tags     -> stage_funder_tags -> keyword_tag_mart, project_signal_mart
raw_all_tags -> stage_all_tags    -> all_funder_tag_mart -> category_growth_mart
raw_projects -> stage_projects    -> funding_landscape_mart
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from fundscope import tables
from fundscope.plans import growth, marts, staging
from fundscope.session import run_concurrently
from fundscope.settings import PINNED_SETTINGS, Settings
from fundscope.storage import materialize, short_lived_scratch
from fundscope.warehouse import Warehouse


@dataclass(frozen=True)
class Staged:
    """The staging views of a warehouse. They are lazily evaluated, so column pruning applies."""

    warehouse: Warehouse
    settings: Settings

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, settings: Settings = PINNED_SETTINGS
    ) -> "Staged":
        """Create the staging views over the raw tables under `root`."""
        return cls(Warehouse(spark, root), settings)

    def funder_tags(self) -> DataFrame:
        """Return the latest tags for the configured funder."""
        raw_df = self.warehouse.read(tables.RAW_TAGS, helpers=True)
        return staging.latest_funder_tags(raw_df, self.settings.funder)

    def all_tags(self) -> DataFrame:
        """Return the latest tags for all funders."""
        return staging.latest_tags(
            self.warehouse.read(tables.RAW_ALL_TAGS, helpers=True)
        )

    def projects(self) -> DataFrame:
        """Return the latest project records for all funders."""
        return staging.latest_projects(
            self.warehouse.read(tables.RAW_PROJECTS, helpers=True)
        )


@dataclass(frozen=True)
class Models:
    """Build outputs keyed by name: the staging views, and the marts read back from their tables."""

    views: Mapping[str, DataFrame]
    marts: Mapping[str, DataFrame]


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a session-scoped temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def define_staging_views(
    warehouse: Warehouse, settings: Settings
) -> dict[str, DataFrame]:
    """Register a staging view for each raw table that exists."""
    staged = Staged(warehouse, settings)
    definitions = {
        "stage_funder_tags": (tables.RAW_TAGS, staged.funder_tags),
        "stage_all_tags": (tables.RAW_ALL_TAGS, staged.all_tags),
        "stage_projects": (tables.RAW_PROJECTS, staged.projects),
    }
    views = {
        name: register_temp_view(build_view(), name)
        for name, (raw_spec, build_view) in definitions.items()
        if warehouse.table(raw_spec).exists()
    }
    if not views:
        raise FileNotFoundError(f"no raw table in {warehouse.root}")
    return views


def write_marts(
    warehouse: Warehouse, views: Mapping[str, DataFrame], settings: Settings
) -> dict[str, DataFrame]:
    """Overwrite the marts downstream of `views`.

    The lineages run concurrently, and each raw table is deduplicated once. Numbering the keyword
    mart requires a sort, which does not block the signal mart.
    """
    written = {}

    def write_mart(spec: tables.TableSpec, df: DataFrame) -> DataFrame:
        written[spec.name] = register_temp_view(
            warehouse.table(spec).replace(df).read(), spec.name
        )
        return written[spec.name]

    def write_funder_tag_marts(staged_df: DataFrame) -> None:
        tags_df = materialize(staged_df)
        run_concurrently(
            warehouse.spark,
            lambda: write_mart(tables.KEYWORD_TAG_MART, marts.number_tags(tags_df)),
            lambda: write_mart(
                tables.PROJECT_SIGNAL_MART,
                marts.project_signals(tags_df, settings.today),
            ),
        )

    def write_all_funder_marts(staged_df: DataFrame) -> None:
        tags_df = write_mart(tables.ALL_FUNDER_TAG_MART, marts.flag_tags(staged_df))
        write_mart(tables.CATEGORY_GROWTH_MART, growth.category_growth(tags_df))

    def write_landscape_mart(staged_df: DataFrame) -> None:
        write_mart(
            tables.FUNDING_LANDSCAPE_MART,
            marts.funding_landscape(staged_df, settings.today),
        )

    writers = {
        "stage_funder_tags": write_funder_tag_marts,
        "stage_all_tags": write_all_funder_marts,
        "stage_projects": write_landscape_mart,
    }
    with short_lived_scratch(warehouse.spark):
        run_concurrently(
            warehouse.spark, *(partial(writers[name], views[name]) for name in views)
        )
    return {
        spec.name: written[spec.name] for spec in tables.MARTS if spec.name in written
    }


def build_models(warehouse: Warehouse, settings: Settings) -> Models:
    """Define the staging views, then rebuild the marts."""
    views = define_staging_views(warehouse, settings)
    return Models(views, write_marts(warehouse, views, settings))


def load_models(warehouse: Warehouse, settings: Settings) -> Models:
    """Define the staging views and read the marts from the last build."""
    mart_tables = [warehouse.table(spec) for spec in tables.MARTS]
    return Models(
        define_staging_views(warehouse, settings),
        {mart.spec.name: mart.read() for mart in mart_tables if mart.exists()},
    )


def model_sizes(models: Models) -> DataFrame:
    """Return each model's materialization, row count and project count (null without project_id)."""

    def compute_stats(name: str, stored_as: str, df: DataFrame) -> DataFrame:
        project_count = (
            count_distinct("project_id") if "project_id" in df.columns else lit(None)
        )
        return df.agg(
            lit(name).alias("model"),
            lit(stored_as).alias("stored_as"),
            count("*").alias("row_count"),
            project_count.cast("bigint").alias("projects"),
        )

    stats_dfs = [compute_stats(name, "view", df) for name, df in models.views.items()]
    stats_dfs += [compute_stats(name, "table", df) for name, df in models.marts.items()]
    return reduce(DataFrame.union, stats_dfs)
