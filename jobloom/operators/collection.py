"""Convert parsed pages to raw postings: filter cards, cap postings per page and drop low-quality pages."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    when,
)

from jobloom.errors import ConfigurationError
from jobloom.functions.identity import LISTING_COLUMNS, build_posting_id
from jobloom.functions.labels import infer_provisional_labels
from jobloom.functions.screening import (
    ACCEPTED,
    QualityGate,
    is_detail_link,
    has_company_or_salary,
    verdict,
)
from jobloom.functions.text import NOT_SPECIFIED
from jobloom.operators.cards import (
    get_card_company,
    get_card_location,
    explode_cards,
    get_card_salary,
    get_card_url,
    deduplicate_pages,
)
from jobloom.schemas import PAGE_POSTINGS
from jobloom.vocabulary import Vocabulary

POSTINGS_PER_FETCH = 50
TARGET_ROWS = 12_000
DELIVERED = "delivered"


@dataclass(frozen=True)
class CollectionSettings:
    """Volume limits and quality thresholds for a collection run.

    `cap` is the maximum number of postings per page, or None for no limit. If the run has templates, each source is
    backfilled to `quota` rows with synthetic postings dated on or before `as_of`. The default quota is an even share
    of `target_rows`, rounded up.
    """

    cap: int | None = POSTINGS_PER_FETCH
    target_rows: int = TARGET_ROWS
    quota: int | None = None
    as_of: date | None = None
    gate: QualityGate = QualityGate()

    def __post_init__(self) -> None:
        if min(self.cap or 0, self.target_rows, self.quota or 0) < 0:
            raise ConfigurationError(
                "The cap, the target and the quota cannot be negative"
            )

    def quota_for(self, profiles: DataFrame) -> int:
        return (
            -(-self.target_rows // max(profiles.count(), 1))
            if self.quota is None
            else self.quota
        )


def screen_pages(
    parsed_pages: DataFrame,
    vocabulary: Vocabulary,
    cap: int | None = POSTINGS_PER_FETCH,
    gate: QualityGate = QualityGate(),
) -> DataFrame:
    """Filter, cap and quality-check each distinct page's `cards`, adding its `outcome` and the count after each step.

    The outcome is `failed`, `no_profile`, `unreadable`, `no_cards`, `all_rejected`, `low_quality` or `delivered`.
    """

    def is_accepted(card: Column) -> Column:
        return (
            verdict(
                card["title"],
                get_card_location(card),
                col("strict_location"),
                vocabulary,
            )
            == ACCEPTED
        )

    informative_cards = F.filter(
        "cards",
        lambda card: has_company_or_salary(
            get_card_company(card), get_card_salary(card)
        ),
    )
    detail_link_cards = F.filter(
        "cards", lambda card: is_detail_link(get_card_url(card))
    )
    outcome = (
        when(~col("fetched"), "failed")
        .when(isnull("source_rank"), "no_profile")
        .when(isnotnull("parse_error"), "unreadable")
        .when(col("card_count") == 0, "no_cards")
        .when(col("accepted_cards") == 0, "all_rejected")
        .when(
            ~gate.passes(
                size("cards"), size(informative_cards), size(detail_link_cards)
            ),
            "low_quality",
        )
        .otherwise(DELIVERED)
    )
    capped_cards = col("cards") if cap is None else F.slice("cards", 1, cap)
    return deduplicate_pages(
        parsed_pages.withColumns(
            {"card_count": size("cards"), "cards": F.filter("cards", is_accepted)}
        )
        .withColumns({"accepted_cards": size("cards"), "cards": capped_cards})
        .withColumns({"capped_cards": size("cards"), "outcome": outcome})
        .withColumn(
            "cards", when(col("outcome") == DELIVERED, col("cards")).otherwise(array())
        )
        .withColumn("posting_count", size("cards"))
    )


def page_postings(screened_pages: DataFrame) -> DataFrame:
    """Extract raw postings from `screen_pages` output. Collection order is `source_rank`, `page_id`, `card_pos`."""
    return (
        explode_cards(screened_pages)
        .withColumn("lowered", lower("card_text"))
        .withColumns(
            {
                "job_id": build_posting_id(*LISTING_COLUMNS),
                **infer_provisional_labels(col("lowered")),
                "job_category": lit(NOT_SPECIFIED),
                "skills": lit(None).cast("string"),
            }
        )
        .select(*PAGE_POSTINGS.names)
    )


def build_page_report(screened_pages: DataFrame) -> DataFrame:
    """Report the outcome, errors and card counts for each page in `screen_pages` output."""
    count_cols = ["card_count", "accepted_cards", "capped_cards", "posting_count"]
    return screened_pages.select(
        "page_id",
        "source_name",
        "url",
        "scraped_at",
        "outcome",
        "fetch_error",
        "parse_error",
        *count_cols,
    )


def summarize_crawl_health(page_report: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate a page report by source, including sources with no pages, to show where postings are dropped."""
    outcome = col("outcome")
    metrics = {
        "page_count": count("*"),
        "failed_pages": count_if(outcome == "failed"),
        "empty_pages": count_if(outcome.isin("no_profile", "unreadable", "no_cards")),
        "card_count": F.sum("card_count"),
        "accepted_cards": F.sum("accepted_cards"),
        "capped_cards": F.sum("capped_cards"),
        "gated_pages": count_if(outcome == "low_quality"),
        "posting_count": F.sum("posting_count"),
    }
    source_metrics = page_report.groupBy("source_name").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return source_metrics.join(profiles, "source_name", "full").select(
        "source_name",
        isnotnull("source_rank").alias("has_profile"),
        *(coalesce(name, lit(0)).alias(name) for name in metrics),
    )
