"""HTML parsing for the review site. All patterns except ``PAGER`` expect cleaned pages.

Matches whose numeric value overflows the target type are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candor.functions.binding import bind_value
from candor.functions.numbers import finite_or_null, is_finite

# List pages: review card fields, the two date formats, pagination links and the truncation marker.
CARD_START = r"<div id=review_(\d+)"
CARD_AUTHOR = r"profile_(\w+)"
CARD_RATING = r"ui_bubble_rating bubble_(\d)"
CARD_TEXT = r"<div class=entry><p class=partial_entry>(.*?)</p>"
RELATIVE_DATE = r"ratingdate relativedate title=(\w+)\s(\d+),\s(\d+)>"
PLAIN_DATE = r"ratingdate.+?reviewed (\w+)\s(\d+),\s(\d+)"
PAGER = r'data-offset="(\d+)"'
ELLIPSIS = "..."
PAGE_STEP = 10

# A review block is a card's start tag, author, rating and non-empty text, separated by lazy wildcards.
# Plain lazy wildcards would backtrack through every combination of later cards on a page with no review text.
# A later delimiter cannot match where the first one failed, so each wildcard is in an atomic group, and the
# lookaheads let the id and author backtrack only when the next delimiter needs those characters.
REVIEW_BLOCK = (
    r"<div id=review_(\d+)(?=\D|\dprofile_)"
    r"(?>.+?profile_(?=\w))(\w+)(?=\W|\wui_bubble_rating )"
    r"(?>.+?ui_bubble_rating bubble_(\d))"
    r"(?>.+?<div class=entry><p class=partial_entry>)(.+?)</p>"
)

# Detail pages: the full text of the review with a given id.
DETAIL_TEXT = "id=review_%s>(.*?)</p>"

# Profile pages: member name, join year, level, and the rating histogram's labels and counts.
MEMBER_NAME = r"href=/members/([\w-]+?)>"
MEMBER_SINCE = r"member since (\d{4})"
MEMBER_LEVEL = r"level(?>.+?(\d)).+?contributor"
HISTOGRAM_LABELS = {
    "excellent": "excellent",
    "very_good": r"very\sgood",
    "average": "average",
    "poor": "poor",
    "terrible": "terrible",
}
HISTOGRAM_COUNT = r".+?\((\d+)\)"

# Strict parsing patterns for the same values, applied after stripping HTML tags.
TAG = "<[^>]*>"
DISPLAYED_LEVEL = r"(?:^|\W)level\s*(\d+)\s*contributor"
DISPLAYED_COUNT = r"(?:^|\W)%s\s*\((\d[\d,]*)\)"

# Reference year for computing years of membership.
MEMBERSHIP_YEAR = 2016


def cleaned(html: Column) -> Column:
    """Lowercase the HTML and remove line feeds and double quotes."""
    return F.lower(F.replace(F.replace(html, F.lit("\n")), F.lit('"')))


def _extract_all(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _groups(match: Column, pattern: str, *group_indices: int) -> Column:
    """Extract several capture groups in one pass. Line feeds are a safe delimiter because cleaned text has none."""
    return F.split(
        F.regexp_replace(
            match, pattern, "\n".join(f"${index}" for index in group_indices)
        ),
        "\n",
    )


def _extract_first_group(text: Column, pattern: str) -> Column:
    """Return group 1 of the first match, or null if nothing matches. An empty group yields an empty string."""
    return F.get(_extract_all(text, pattern, 1), 0)


def last_element(values: Column) -> Column:
    """Return the last element, or null if the array is empty."""
    return F.try_element_at(values, F.lit(-1))


def last_offset(raw_html: Column) -> Column:
    """Return the page offset of the first page's last pagination link (not the largest), or 0 if it has none."""
    offsets = F.array_compact(
        F.transform(
            _extract_all(raw_html, PAGER, 1), lambda number: number.try_cast("int")
        )
    )
    return bind_value(
        F.coalesce(last_element(offsets), F.lit(0)),
        lambda offset: offset - offset % PAGE_STEP,
    )


def page_count(last_page_offset: Column) -> Column:
    """Return the number of list pages from offset 0 through ``last_page_offset``."""
    return F.floor(last_page_offset / PAGE_STEP) + 1


def is_listed_offset(page_offset: Column, last_page_offset: Column) -> Column:
    return page_offset.between(0, last_page_offset) & (page_offset % PAGE_STEP == 0)


def extract_card_id(card: Column) -> Column:
    """Extract the numeric id from the card's start tag."""
    return F.regexp_extract(card, CARD_START, 1).try_cast("bigint")


def count_cards(page: Column) -> Column:
    return F.regexp_count(page, F.lit(CARD_START))


def block_id(block: Column) -> Column:
    """Extract the review id: the card id, or a prefix of it if the wildcard before the author consumes a digit."""
    return F.regexp_extract(block, REVIEW_BLOCK, 1).try_cast("bigint")


def extract_review_blocks(page: Column) -> Column:
    """Extract the page's review blocks. A card missing a field takes it from the next card, which is then skipped."""
    return F.filter(
        _extract_all(page, REVIEW_BLOCK),
        lambda block: F.coalesce(extract_card_id(block), block_id(block)).isNotNull(),
    )


def is_cut(block: Column) -> Column:
    """Return whether the block's review text is truncated on the list page."""
    return block.endswith(f"{ELLIPSIS}</p>")


def extract_block_date(block: Column) -> Column:
    """Extract ``(month, day, year)`` from the last relative date, falling back to the last plain date, then null."""

    def parse_date(parts: Column) -> Column:
        day = parts[1].try_cast("int")
        year = parts[2].try_cast("int")
        date = F.struct(parts[0].alias("month"), day.alias("day"), year.alias("year"))
        return F.when(day.isNotNull() & year.isNotNull(), date)

    def extract_last_date(pattern: str) -> Column:
        parts = F.transform(
            _extract_all(block, pattern), lambda match: _groups(match, pattern, 1, 2, 3)
        )
        return last_element(F.array_compact(F.transform(parts, parse_date)))

    return F.coalesce(extract_last_date(RELATIVE_DATE), extract_last_date(PLAIN_DATE))


def extract_block_parts(block: Column) -> Column:
    """Extract the block's id, author, rating and text as an array."""
    return _groups(block, REVIEW_BLOCK, 1, 2, 3, 4)


def parse_block_fields(block: Column, parts: Column, date: Column) -> dict[str, Column]:
    """Build the review columns and ``is_cut`` using the results of ``extract_block_parts`` and ``extract_block_date``.

    Truncated text is replaced with an empty string, to be filled in from the detail page.
    """
    return {
        "id": parts[0].cast("bigint"),
        "uid": parts[1],
        "rating": parts[2].cast("double"),
        "review_month": F.coalesce(date["month"], F.lit("")),
        "review_day": F.coalesce(date["day"], F.lit(0)),
        "review_year": F.coalesce(date["year"], F.lit(0)),
        "review": F.when(is_cut(block), "").otherwise(parts[3]),
        "is_cut": is_cut(block),
    }


def cards(page: Column) -> Column:
    """Split the page before each card's start tag, so that a match cannot span multiple cards."""
    segments = F.split(page, f"(?={CARD_START})")
    delimited_segments = F.transform(
        segments,
        lambda segment: F.when(
            extract_card_id(segment).isNotNull(), F.concat(F.lit("\n"), segment)
        ).otherwise(segment),
    )
    return _extract_all(F.array_join(delimited_segments, ""), r"\n([^\n]+)", 1)


def parse_card_fields(card: Column) -> dict[str, Column]:
    """Parse a card's id, author, rating and text. A missing author, rating or text is null."""
    return {
        "id": extract_card_id(card),
        "uid": _extract_first_group(card, CARD_AUTHOR),
        "rating": _extract_first_group(card, CARD_RATING).cast("double"),
        "review": _extract_first_group(card, CARD_TEXT),
    }


def extract_detail_texts(page: Column, review_id: Column) -> Column:
    """Extract all texts for ``review_id`` from its detail page. The last one takes precedence."""
    return F.regexp_extract_all(page, F.format_string(DETAIL_TEXT, review_id), 1)


def parse_profile_fields(
    page: Column, as_of_year: int = MEMBERSHIP_YEAR
) -> dict[str, Column]:
    """Parse the eight profile fields, using the first match for each and defaulting to '' or 0."""

    def extract_first_number(pattern: str) -> Column:
        return F.get(
            F.filter(_extract_all(page, pattern, 1).cast("array<double>"), is_finite), 0
        )

    numeric_fields = {
        "member_year": as_of_year - extract_first_number(MEMBER_SINCE),
        "user_level": extract_first_number(MEMBER_LEVEL),
        **{
            name: extract_first_number(label + HISTOGRAM_COUNT)
            for name, label in HISTOGRAM_LABELS.items()
        },
    }
    return {
        "user_id": F.regexp_extract(page, MEMBER_NAME, 1),
        **{
            name: F.coalesce(number, F.lit(0.0))
            for name, number in numeric_fields.items()
        },
    }


def parse_displayed_profile_numbers(page: Column) -> Column:
    """Parse the level and five rating counts from the visible page text into a struct. Missing values are null.

    A number must immediately follow its label and may contain thousands separators.
    """
    patterns = {
        "user_level": DISPLAYED_LEVEL,
        **{name: DISPLAYED_COUNT % label for name, label in HISTOGRAM_LABELS.items()},
    }

    def parse_numbers(text: Column) -> Column:
        digits = {
            name: F.replace(_extract_first_group(text, pattern), F.lit(","))
            for name, pattern in patterns.items()
        }
        return F.struct(
            *(
                finite_or_null(number.cast("double")).alias(name)
                for name, number in digits.items()
            )
        )

    return bind_value(F.regexp_replace(page, TAG, " "), parse_numbers)
