"""Result-file links from fetched monthly event-calendar pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Extensions of downloadable result files; the test is case-sensitive.
RESULT_EXTENSIONS = [".xlsx", ".xls", ".csv"]

_HREF = r"""(?i)<a\s(?:[^>]*?\s)?href\s*=\s*(?:"([^"]*)"|'([^']*)')"""


def page_period(url) -> tuple[F.Column, F.Column]:
    u = F.col(url) if isinstance(url, str) else url
    year = (F.regexp_extract(u, r"[?&]year=([0-9]+)", 1)).try_cast("int")
    month = (F.regexp_extract(u, r"[?&]month=([0-9]+)", 1)).try_cast("int")
    return year, month


def page_links(pages: DataFrame) -> DataFrame:
    """Every anchor href of every page, with the page's year and month."""
    year, month = page_period("url")
    dq = F.regexp_extract_all("html", F.lit(_HREF), 1)
    sq = F.regexp_extract_all("html", F.lit(_HREF), 2)
    hrefs = F.filter(F.concat(dq, sq), lambda h: h != "")
    return pages.select(year.alias("year"), month.alias("month"),
                        F.explode(hrefs).alias("link"))


def harvest_result_links(pages: DataFrame, current_year: int, current_month: int) -> DataFrame:
    """Distinct (year, month, link) of result files up to the current month."""
    links = page_links(pages)
    is_result = None
    for ext in RESULT_EXTENSIONS:
        c = F.endswith(F.col("link"), F.lit(ext))
        is_result = c if is_result is None else (is_result | c)
    not_future = (F.col("year") < current_year) | (
        (F.col("year") == current_year) & (F.col("month") <= current_month))
    return (links.where(is_result & not_future)
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "link")
            .distinct()
            .withColumn("file_name", F.substring_index("link", "/", -1)))
