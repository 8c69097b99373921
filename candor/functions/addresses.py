"""URL paths for the review site's list, detail and profile pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path templates for a hotel's first list page, the pagination suffix, a detail page and a profile page.
LIST_PATH = "/Hotel_Review-g%s-d%s"
OFFSET_SUFFIX = "-or%s"
DETAIL_PATH = "/ShowUserReviews-g%s-d%s-r%s"
PROFILE_PATH = "/MemberOverlay?uid=%s"


def list_path() -> Column:
    """Build the list page path from ``location_id``, ``business_id`` and ``page_offset``."""
    suffix = F.when(F.col("page_offset") == 0, "").otherwise(
        F.format_string(OFFSET_SUFFIX, "page_offset")
    )
    return F.concat(F.format_string(LIST_PATH, "location_id", "business_id"), suffix)


def detail_path() -> Column:
    """Build the detail page path from ``location_id``, ``business_id`` and ``review_id``."""
    return F.format_string(DETAIL_PATH, "location_id", "business_id", "review_id")


def profile_path() -> Column:
    """Build the profile page path from ``uid``, which the site expects in uppercase."""
    return F.format_string(PROFILE_PATH, "uid")
