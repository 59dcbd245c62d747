"""Jobs over landed portal pages and temperature exports.

Each takes (spark, folder) and returns one result DataFrame.
"""

from __future__ import annotations

from airlens.operators import portal as pt
from airlens.sources.exports import parse_reading_exports
from airlens.sources.tables import read_table


def page_outcome(spark, folder):
    return pt.page_outcome(read_table(spark, folder, "portal_pages"))


def page_table_extract(spark, folder):
    return pt.page_table_extract(read_table(spark, folder, "portal_pages"))


def portal_page_ingest(spark, folder):
    return pt.page_readings(read_table(spark, folder, "portal_pages"))


def page_coverage_status(spark, folder):
    return pt.page_coverage_status(read_table(spark, folder, "stations"),
                                   read_table(spark, folder, "portal_pages"))


def page_fetch_list(spark, folder):
    """Portal pages of the year still to be fetched."""
    return pt.page_fetch_list(read_table(spark, folder, "stations"), read_table(spark, folder, "portal_pages"))


def reading_csv_scan(spark, folder):
    """Rows of the landed CSV exports in the reading schema."""
    rows, _rejects, _failures = parse_reading_exports(read_table(spark, folder, "reading_exports"))
    return rows


def temperature_file_parse(spark, folder):
    return pt.temperature_rows(read_table(spark, folder, "temperature_exports"))


def temperature_file_ingest(spark, folder):
    return pt.temperature_readings(read_table(spark, folder, "temperature_exports"))


def combined_readings(spark, folder):
    return pt.combined_readings(read_table(spark, folder, "readings"),
                                portal_page_ingest(spark, folder), temperature_file_ingest(spark, folder))
