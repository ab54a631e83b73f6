"""Parse stored listing pages into job cards using each source's CSS selectors."""

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from jobloom import schemas
from jobloom.distribute import broadcast_if_small, get_first_row_per_key, spread
from jobloom.functions.dates import to_utc_date
from jobloom.functions.places import COUNTRY
from jobloom.functions.salary import extract_salary_phrase
from jobloom.functions.text import NOT_SPECIFIED, default_if_empty
from jobloom.operators import markup
from jobloom.operators.markup import Element, HtmlDocument, resolve_url
from jobloom.schemas import CARD_FIELDS

# Maximum length of the card text used as a fallback for missing fields. Extracted fields are never truncated.
CARD_TEXT_LENGTH = 600

# Selectors for the detail page link, in priority order.
LINK_SELECTORS = ("a[href*='job']", "a[href*='career']", "a[href]")

CARDS_TYPE = ArrayType(
    schemas.table(
        card_pos=schemas.INT,
        text=schemas.TEXT,
        link=schemas.TEXT,
        **dict.fromkeys(CARD_FIELDS, schemas.TEXT),
        selector_positions=ArrayType(schemas.INT),
    )
)
_CARDS_ARROW_TYPE = to_arrow_type(CARDS_TYPE)
_PAGE_COLUMNS = [
    "page_id",
    "source_name",
    "url",
    "fetch_error",
    "scraped_at",
    "source_rank",
    "strict_location",
]
_SELECTOR_COLUMNS = [f"{part}_selectors" for part in ("card", *CARD_FIELDS)]

# Pickle the parsing code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_pages(
    pages: DataFrame,
    profiles: DataFrame,
    choose: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Parse each page, returning a `fetched` flag, a `cards` array and a `parse_error` if parsing failed.

    `source_rank` is null for a page without a profile. Pages are parsed in place, duplicates included, to avoid
    shuffling HTML. Keeping a page's cards in one array lets later steps filter, cap and quality-check them in place too.
    `choose` optionally filters duplicate pages out of each Arrow batch before it is parsed.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _parse_batches(map(choose, batches) if choose else batches)

    joined = (
        spread(pages)
        .join(broadcast_if_small(profiles.drop("url")), "source_name", "left")
        .select(
            *_PAGE_COLUMNS,
            isnotnull("html").alias("fetched"),
            "html",
            "base_url",
            *_SELECTOR_COLUMNS,
        )
    )
    passthrough_types = schemas.get_column_types(
        joined.select(*_PAGE_COLUMNS, "fetched").schema
    )
    return joined.mapInArrow(
        parse_partition,
        schemas.table(**passthrough_types, cards=CARDS_TYPE, parse_error=schemas.TEXT),
    )


def deduplicate_pages(parsed_pages: DataFrame) -> DataFrame:
    """Keep the earliest scraped row for each `page_id`."""
    return get_first_row_per_key(parsed_pages, "page_id", "scraped_at")


def explode_cards(parsed_pages: DataFrame) -> DataFrame:
    """Explode `parse_pages` output to one row per card, with defaults for fields that no selector matched."""
    card = col("card")
    return parsed_pages.select(*_PAGE_COLUMNS, explode("cards").alias("card")).select(
        "source_rank",
        "page_id",
        "card.card_pos",
        "source_name",
        "scraped_at",
        card["text"].alias("card_text"),
        card["title"].alias("job_title"),
        get_card_company(card).alias("company_name"),
        get_card_location(card).alias("location"),
        get_card_salary(card).alias("salary"),
        card["date"].alias("date_posted"),
        coalesce(card["description"], default_if_empty(card["text"])).alias(
            "job_description"
        ),
        get_card_url(card).alias("source_url"),
        card["link"].isNotNull().alias("has_link"),
    )


def get_card_company(card: Column) -> Column:
    """Return the card's company, defaulting to `NOT_SPECIFIED`."""
    return coalesce(card["company"], lit(NOT_SPECIFIED))


def get_card_location(card: Column) -> Column:
    """Return the card's location, defaulting to `COUNTRY`."""
    return coalesce(card["location"], lit(COUNTRY))


def get_card_salary(card: Column) -> Column:
    """Return the card's salary field, falling back to a salary phrase extracted from its text."""
    return coalesce(card["salary"], extract_salary_phrase(card["text"]))


def get_card_url(card: Column) -> Column:
    """Return the card's link, falling back to the page URL."""
    return coalesce(card["link"], "url")


def selector_usage(parsed_pages: DataFrame) -> DataFrame:
    """Count the cards matched by each selector per source, day and field. Position 0 means no selector matched.

    A sudden shift towards later selectors, or to 0, indicates that the source changed its page layout.
    """
    group_cols = ["source_name", "scrape_date", "field_name"]
    return (
        parsed_pages.select(
            "source_name",
            to_utc_date("scraped_at").alias("scrape_date"),
            explode("cards").alias("card"),
        )
        .select(
            "source_name",
            "scrape_date",
            posexplode("card.selector_positions").alias("field", "selector_pos"),
        )
        .withColumn("field_name", get(lit(list(CARD_FIELDS)), "field"))
        .groupBy(*group_cols, "selector_pos")
        .agg(count("*").alias("card_count"))
        .withColumn(
            "card_share",
            col("card_count")
            / F.sum("card_count").over(Window.partitionBy(*group_cols)),
        )
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            pages = batch.slice(start, chunk_size)
            cards, errors = zip(*map(_try_parse_cards, pages.to_pylist()), strict=True)
            parsed = pages.select([*_PAGE_COLUMNS, "fetched"]).append_column(
                "cards", pa.array(cards, _CARDS_ARROW_TYPE)
            )
            yield parsed.append_column("parse_error", pa.array(errors, pa.string()))


def _try_parse_cards(page: dict) -> tuple[list[dict], str | None]:
    """Return `(cards, error)`, catching parse errors so a malformed page or profile does not fail other sources."""
    try:
        return _parse_cards(page), None
    except (ValueError, TypeError, LookupError, AttributeError) as error:
        return [], f"{type(error).__name__}: {error}"


def _parse_cards(page: dict) -> list[dict]:
    if not page["html"] or not page["card_selectors"]:
        return []
    document = HtmlDocument(page["html"])
    elements = {
        match.index: match
        for selector in page["card_selectors"]
        for match in document.select(selector)
    }
    cards = []
    for position, element in enumerate(elements.values(), start=1):
        extracted = {
            field: _extract_field(document, element, page[f"{field}_selectors"])
            for field in CARD_FIELDS
        }
        cards.append(
            {
                "card_pos": position,
                "text": document.text(element, CARD_TEXT_LENGTH),
                "link": _extract_link(document, element, page["base_url"]),
                **{field: text for field, (_, text) in extracted.items()},
                "selector_positions": [
                    selector_position for selector_position, _ in extracted.values()
                ],
            }
        )
    return cards


def _extract_field(
    document: HtmlDocument, card: Element, selectors: list[str] | None
) -> tuple[int, str | None]:
    """Return the 1-based position and text of the first selector whose first match has text, or `(0, None)`."""
    for position, selector in enumerate(selectors or (), start=1):
        if (match := document.first(selector, card)) and (text := document.text(match)):
            return position, text
    return 0, None


def _extract_link(document: HtmlDocument, card: Element, base_url: str) -> str | None:
    links = (document.first(selector, card) for selector in LINK_SELECTORS)
    hrefs = (" ".join(link.attributes["href"].split()) for link in links if link)
    return next((resolve_url(base_url, href) for href in hrefs if href), None)
