"""Queries on the publisher's directory listings."""

from pyspark.sql import Column, DataFrame, SparkSession

from regtrail.functions.links import month_links, shard_links
from regtrail.operators import catalog
from regtrail.queries.common import stringify_array_columns
from regtrail.sources.files import with_file_size
from regtrail.sources.tables import read_table
from regtrail.storage.scratch import materialize, write_report


def discover_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published months on each crawl's first usable mirror; report crawls with none."""
    mirrors = materialize(catalog.choose_mirrors(_read_index_pages(spark, data_dir)))
    write_report(catalog.get_failed_crawls(mirrors), "failed-crawls")
    return catalog.get_releases(mirrors)


def release_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months from the latest successful crawl, which builds use as input."""
    return catalog.get_latest_releases(_read_index_pages(spark, data_dir))


def months_with_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with shards for each mirror and crawl, to help identify lagging mirrors."""
    listed_months = catalog.extract_listed_months(_read_index_pages(spark, data_dir))
    return listed_months.filter(catalog.has_shards()).drop("fetched")


def extract_index_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every month and shard link with its first-seen and last-seen dates."""
    return catalog.summarize_index_links(_read_index_pages(spark, data_dir))


def extract_month_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month links on each fetched page, or null for a failed fetch."""
    return _select_links_per_fetch(
        _read_index_pages(spark, data_dir), month_links("html")
    )


def extract_shard_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shard links on each fetched page, or null for a failed fetch."""
    return _select_links_per_fetch(
        _read_index_pages(spark, data_dir), shard_links("html")
    )


def find_missing_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed shard's download status, with a fetch URL if it is missing or empty."""
    files = with_file_size(read_table(spark, data_dir, "shard_archives"))
    return catalog.get_download_status(_read_index_pages(spark, data_dir), files)


def _select_links_per_fetch(pages: DataFrame, links: Column) -> DataFrame:
    return stringify_array_columns(
        pages.select("crawl_id", "url", "fetched_at", links.alias("links"))
    )


def _read_index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_pages")
