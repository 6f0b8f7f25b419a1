"""Build the release catalog from directory listings crawled from the publisher's mirrors.

``pages`` has one row per fetch attempt: ``crawl_id, mirror_rank, base_url, url, fetched_at`` and
``html``, which is null if the attempt failed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtrail.functions.links import month_links, extract_listing_month, shard_links

MIRROR_KEY = ["crawl_id", "mirror_rank", "base_url"]


def extract_listed_months(pages: DataFrame) -> DataFrame:
    """Return one row per crawl, mirror and month listed on the mirror's root page.

    ``fetched`` is true if any attempt to fetch the month's page succeeded. ``shard_count`` is the
    number of distinct shards listed across those attempts.
    """
    is_root_page = F.col("url") == F.col("base_url")
    link = F.col("link")
    links = F.when(is_root_page, month_links("html")).otherwise(shard_links("html"))
    release_month = F.when(is_root_page, link).otherwise(F.col("page_month"))
    return (
        pages.filter(F.col("html").isNotNull())
        .withColumn(
            "page_month", extract_listing_month(F.col("url"), F.col("base_url"))
        )
        .withColumn("link", F.explode_outer(links))
        .groupBy(*MIRROR_KEY, release_month.alias("release_month"))
        .agg(
            F.bool_or(is_root_page).alias("listed"),
            F.bool_or(~is_root_page).alias("fetched"),
            F.count_distinct(F.when(~is_root_page, link)).alias("shard_count"),
        )
        .filter(F.col("listed") & F.col("release_month").isNotNull())
        .drop("listed")
    )


def has_shards() -> Column:
    return F.col("shard_count") > 0


def choose_mirrors(pages: DataFrame) -> DataFrame:
    """Return ``base_url`` and ``releases`` of each crawl's first usable mirror, or nulls if none.

    A mirror is usable if every month it lists was fetched and at least one has shards. An
    incomplete listing could omit a month, which the history would then skip permanently.
    """
    release = F.when(has_shards(), F.struct("release_month", "shard_count"))
    usable_mirrors = (
        extract_listed_months(pages)
        .groupBy(MIRROR_KEY)
        .agg(
            F.bool_and("fetched").alias("complete"),
            F.sort_array(F.collect_list(release)).alias("releases"),
        )
        .filter(F.col("complete") & (F.size("releases") > 0))
    )
    preferred_mirrors = usable_mirrors.groupBy("crawl_id").agg(
        F.min(F.struct("mirror_rank", "base_url", "releases")).alias("mirror")
    )
    crawls = pages.select("crawl_id").distinct()
    return crawls.join(preferred_mirrors, "crawl_id", "left").select(
        "crawl_id", "mirror.base_url", "mirror.releases"
    )


def get_failed_crawls(mirrors: DataFrame) -> DataFrame:
    """Return the crawls for which :func:`choose_mirrors` found no usable mirror."""
    return mirrors.filter(F.col("base_url").isNull()).select("crawl_id")


def get_releases(mirrors: DataFrame) -> DataFrame:
    """Explode :func:`choose_mirrors` output to one row per crawl and month, with ``prev_month``."""
    releases = mirrors.select("*", F.posexplode("releases").alias("place", "release"))
    return releases.select(
        "crawl_id",
        "release.release_month",
        "base_url",
        "release.shard_count",
        F.get("releases", F.col("place") - 1)["release_month"].alias("prev_month"),
    )


def get_latest_releases(pages: DataFrame) -> DataFrame:
    """Return :func:`get_releases` for the latest crawl that found a usable mirror."""
    usable_mirrors = choose_mirrors(pages).filter(F.col("base_url").isNotNull())
    return get_releases(usable_mirrors.orderBy(F.desc("crawl_id")).limit(1))


def summarize_index_links(pages: DataFrame) -> DataFrame:
    """Return each page's month and shard links, with crawl counts and first and last seen dates."""
    links = F.concat(month_links("html"), shard_links("html"))
    kind = F.when(F.col("link").startswith("20"), "month").otherwise("shard")
    return (
        pages.select("url", "crawl_id", "fetched_at", F.explode(links).alias("link"))
        .groupBy("url", kind.alias("kind"), "link")
        .agg(
            F.count_distinct("crawl_id").alias("crawls"),
            F.to_date(F.min("fetched_at")).alias("first_seen"),
            F.to_date(F.max("fetched_at")).alias("last_seen"),
        )
    )


def get_download_status(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return the download state of every shard ever listed, with a URL if it is missing or empty.

    ``files`` lists the download folder as ``folder_name, file_name, file_size``.
    """
    listed_shards = (
        pages.withColumn(
            "release_month", extract_listing_month(F.col("url"), F.col("base_url"))
        )
        .filter(F.col("release_month").isNotNull())
        .select("*", F.explode(shard_links("html")).alias("file_name"))
        .groupBy("release_month", "file_name", "url")
        .agg(F.min("mirror_rank").alias("mirror_rank"))
        .groupBy("release_month", "file_name")
        .agg(F.min(F.struct("mirror_rank", "url"))["url"].alias("url"))
    )
    downloads = files.select(
        F.col("folder_name").alias("release_month"), "file_name", "file_size"
    )
    size = F.col("file_size")
    state = (
        F.when(size.isNull(), "missing")
        .when(size == 0, "zero_bytes")
        .otherwise("present")
    )
    return listed_shards.join(downloads, ["release_month", "file_name"], "left").select(
        "release_month",
        "file_name",
        state.alias("state"),
        F.when(state != "present", F.concat("url", "file_name")).alias("fetch_url"),
    )
