"""Tests for collecting job postings from listing pages. All inline job boards and postings are synthetic."""

import html
from collections import Counter
from datetime import UTC, datetime

import pytest

from jobloom import schemas
from jobloom.markets.cambodia import VOCABULARY
from jobloom.operators.cards import explode_cards, parse_pages
from jobloom.plans import stages
from jobloom.plans.workspace import PAGE_REPORT, Workspace
from jobloom.queries import collection
from jobloom.sources.tables import DataFolder
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    to_dicts,
    read_input_rows,
    to_sorted_tuples,
)

FETCHED_AT = datetime(2026, 3, 1, 23, 59, 59, 123456, tzinfo=UTC)
PROFILE = {
    "source_name": "Board",
    "source_rank": 1,
    "url": "https://board.example/",
    "base_url": "https://board.example/en/",
    "strict_location": False,
    "card_selectors": [".ad", "li"],
    "title_selectors": ["h3", "a"],
    "company_selectors": [".firm"],
    "location_selectors": ["i"],
    "salary_selectors": [],
    "date_selectors": ["time"],
    "description_selectors": ["p"],
}


def create_pages_df(spark, *pages):
    defaults = {
        "source_name": "Board",
        "url": "https://board.example/list",
        "scraped_at": FETCHED_AT,
    }
    rows = [page if isinstance(page, dict) else {"html": page} for page in pages]
    return create_df(
        spark,
        schemas.LISTING_PAGES,
        [defaults | {"page_id": n} | row for n, row in enumerate(rows, start=1)],
    )


def build_job_card_html(
    title="Cook", company="Acme", place="Kep", link="/job/1", description="Cooks."
):
    title, company, place, link, description = map(
        html.escape, (title, company, place, link, description)
    )
    return f'<li><h3>{title}</h3><b class="firm">{company}</b><i>{place}</i><a href="{link}">more</a><p>{description}'


@pytest.fixture
def profiles(spark):
    return create_df(spark, schemas.SOURCE_PROFILES, [PROFILE])


def test_posting_fields_round_trip_through_html(spark, profiles):
    postings = [
        (
            "Cook <b> & 'Co'",
            'The "Firm"',
            "កំពត",
            "https://board.example/job?a=1&b=2",
            "long " * 5000 + "end",
        ),
        ("会计 🙂", "A\\B", "Kep", "https://other.example/career#top", "</p><li>"),
    ]
    cards_df = explode_cards(
        parse_pages(
            create_pages_df(
                spark, "".join(build_job_card_html(*fields) for fields in postings)
            ),
            profiles,
        )
    )
    assert to_sorted_tuples(
        cards_df,
        "job_title",
        "company_name",
        "location",
        "source_url",
        "job_description",
    ) == sorted(postings)


def test_selector_order_fallbacks_and_defaults(spark, profiles):
    page = (
        "<li>Menu<div class=ad><h3> </h3><h3>Second</h3><a href=''>Link text</a><a href='x'>.</a> USD 300</div>"
        "<li class=ad><a href='/about'></a><a href='careers/2'></a><a href=' ../job/3 '></a><time datetime=x></time>"
    )
    columns = (
        "card_pos",
        "job_title",
        "company_name",
        "location",
        "salary",
        "date_posted",
        "job_description",
    )
    cards_df = explode_cards(parse_pages(create_pages_df(spark, page), profiles))
    assert to_sorted_tuples(cards_df, *columns) == [
        (
            1,
            "Link text",
            "Not specified",
            "Cambodia",
            "USD 300",
            None,
            "Second Link text . USD 300",
        ),
        (2, None, "Not specified", "Cambodia", None, None, None),
        (
            3,
            "Link text",
            "Not specified",
            "Cambodia",
            "USD 300",
            None,
            "Menu Second Link text . USD 300",
        ),
    ]
    assert to_sorted_tuples(cards_df, "card_pos", "source_url", "has_link")[:2] == [
        (1, "https://board.example/list", False),
        (2, "https://board.example/job/3", True),
    ]


def test_collect_pages_reports_every_page_and_overwrites_output(
    spark, profiles, tmp_path
):
    valid_html = build_job_card_html(title="Login") + build_job_card_html() * 60
    pages_df = create_pages_df(
        spark,
        valid_html,
        {"page_id": 1, "html": valid_html},
        {"fetch_error": "timeout"},
        {"source_name": "Stranger", "html": valid_html},
        "",
        build_job_card_html(place="Chicago") * 9,
        build_job_card_html() * 4,
        build_job_card_html(link="/c-jobs-1") * 26 + build_job_card_html() * 40,
    )
    workspace = Workspace(spark, str(tmp_path))
    for _ in range(2):
        counts = stages.collect_pages(workspace, pages_df, profiles, VOCABULARY)

    assert counts == {"pages": 7, "pages_without_postings": 6, "postings": 50}
    postings = to_sorted_tuples(
        workspace.page_postings(), "page_id", "card_pos", "scraped_at"
    )
    assert postings == [(1, position, FETCHED_AT) for position in range(2, 52)]
    assert to_sorted_tuples(
        spark.read.parquet(workspace.path(PAGE_REPORT)),
        "page_id",
        "outcome",
        "fetch_error",
    ) == [
        (1, "delivered", None),
        (3, "failed", "timeout"),
        (4, "no_profile", None),
        (5, "no_cards", None),
        (6, "all_rejected", None),
        (7, "low_quality", None),
        (8, "low_quality", None),
    ]


@pytest.fixture(scope="module")
def crawl(spark, data_dir):
    """Return each distinct stored page with its expected extracted, accepted, capped and delivered cards."""
    profiles_by_source = {
        profile["source_name"]: profile
        for profile in read_input_rows(data_dir, "source_profiles")
    }
    vocabulary = DataFolder(spark, data_dir).vocabulary()
    page_results = []
    for page in {
        page["page_id"]: page for page in read_input_rows(data_dir, "listing_pages")
    }.values():
        profile = profiles_by_source.get(page["source_name"])
        cards = list(brute_force.extract_page_cards(page, profile)) if profile else []
        accepted = [
            card
            for card in cards
            if brute_force.is_valid_card(card, profile, vocabulary)
        ]
        delivered = (
            accepted[:50]
            if brute_force.meets_page_quality_thresholds(accepted[:50])
            else []
        )
        page_results.append((page, cards, accepted, accepted[:50], delivered))
    return page_results


@pytest.mark.parametrize(
    "query",
    [
        collection.extract_cards,
        collection.extract_card_fields,
        collection.extract_card_links,
    ],
)
def test_extracted_cards_match_reference(spark, data_dir, crawl, query):
    result_df = query(spark, data_dir)
    cards = [card for _, page_cards, *_ in crawl for card in page_cards]
    assert_same_rows(
        result_df, [{name: card[name] for name in result_df.columns} for card in cards]
    )


def test_postings_match_reference(spark, data_dir, crawl):
    result_df = collection.pages_to_raw_jobs(spark, data_dir)
    postings = [
        brute_force.card_to_posting(card)
        for *_, delivered in crawl
        for card in delivered
    ]
    assert postings
    assert_same_rows(
        result_df,
        [{name: posting[name] for name in result_df.columns} for posting in postings],
    )


def test_page_outcomes_match_reference(spark, data_dir, crawl):
    columns = (
        "page_id",
        "card_count",
        "accepted_cards",
        "capped_cards",
        "posting_count",
    )
    expected = sorted(
        (page["page_id"], *map(len, cards_per_stage))
        for page, *cards_per_stage in crawl
    )
    assert (
        to_sorted_tuples(collection.page_outcomes(spark, data_dir), *columns)
        == expected
    )


def test_crawl_health_report_matches_reference(spark, data_dir, crawl):
    profiled_sources = {
        profile["source_name"]
        for profile in read_input_rows(data_dir, "source_profiles")
    }
    totals = {
        source: [0] * 8
        for source in profiled_sources | {page["source_name"] for page, *_ in crawl}
    }
    for page, cards, accepted, capped, delivered in crawl:
        fetch_failed = page["html"] is None
        is_low_quality = bool(accepted) and not delivered
        counts = (
            1,
            fetch_failed,
            not fetch_failed and not cards,
            len(cards),
            len(accepted),
            len(capped),
            is_low_quality,
            len(delivered),
        )
        totals[page["source_name"]] = [
            a + b for a, b in zip(totals[page["source_name"]], counts, strict=True)
        ]
    expected = sorted(
        (source, source in profiled_sources, *counts)
        for source, counts in totals.items()
    )
    assert to_sorted_tuples(collection.crawl_health_report(spark, data_dir)) == expected


def test_selector_usage_matches_reference(spark, data_dir, crawl):
    cards = [card for _, page_cards, *_ in crawl for card in page_cards]
    daily_card_counts = Counter(
        (card["source_name"], card["scraped_at"].date()) for card in cards
    )
    usage_counts = Counter(
        (card["source_name"], card["scraped_at"].date(), *selector_match)
        for card in cards
        for selector_match in card["selector_positions"].items()
    )
    expected = sorted(
        (*key, count, count / daily_card_counts[key[:2]])
        for key, count in usage_counts.items()
    )
    assert (
        to_sorted_tuples(to_dicts(collection.selector_usage(spark, data_dir)))
        == expected
    )
