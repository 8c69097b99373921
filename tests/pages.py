"""Builders for HTML pages in the review site's markup. All content is synthetic."""

from __future__ import annotations

RELATIVE_DATE = '<span class="ratingDate relativeDate" title="{}">a while ago</span>'
PLAIN_DATE = '<span class="ratingDate">Reviewed {}\n</span>'
MARCH_3 = RELATIVE_DATE.format("March 3, 2016")


def card(review_id, uid="AB12", rating=4, text="A quiet room.", date=MARCH_3) -> str:
    """Render a review card for a list page, omitting optional fields set to None."""
    parts = [
        f'<div id="review_{review_id}" class="card">',
        uid is not None and f'<div class="avatar profile_{uid} ">someone</div>',
        rating is not None
        and f'<span class="ui_bubble_rating bubble_{rating}0"></span>',
        date,
        text is not None
        and f'<div class="entry">\n<p class="partial_entry">\n{text}\n</p>\n</div>',
        "</div>",
    ]
    return "\n".join(part for part in parts if part)


def list_page(*cards: str, links=()) -> str:
    pagination = "".join(f'<a data-offset="{offset}">more</a>' for offset in links)
    return f"<html><body>\n{''.join(cards)}\n{pagination}</body></html>"


def detail_page(*reviews: tuple[int, str]) -> str:
    return (
        "<html>"
        + "".join(
            f'<p id="review_{review_id}">\n{text}\n</p>' for review_id, text in reviews
        )
        + "</html>"
    )


def profile_page(name="Walker-7", since=2012, level=3, counts=(5, 4, 3, 2, 1)) -> str:
    labels = ["Excellent", "Very good", "Average", "Poor", "Terrible"]
    parts = [
        name and f'<a href="/members/{name}">name</a>',
        since and f"<li>Site member since {since}</li>",
        level and f"<b>Level <i>{level}</i> Contributor</b>",
        *(f"<li>{label} <i>({count})</i></li>" for label, count in zip(labels, counts)),
    ]
    return "\n".join(part for part in parts if part)
