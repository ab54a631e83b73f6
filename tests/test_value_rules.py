"""Tests for column-level rules against hand-computed expected values. All input text is synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from jobloom.functions import dates, identity, names, places, salary, screening, text
from jobloom.markets.cambodia import VOCABULARY
from jobloom.operators import cleaning
from jobloom.operators.screening import with_provisional_labels
from jobloom.vocabulary import Rule
from tests.support import evaluate_expression, raw_jobs, to_dicts


def assert_expression_results(spark, expression, cases):
    assert evaluate_expression(spark, expression, cases) == cases


def collect_cleaned_values(spark, rows, *columns):
    """Clean the rows and return `columns` in input order. Each gets a unique ID and company to avoid deduplication."""
    unique_rows = [
        {"job_id": f"{n:03d}", "company_name": f"Firm {n}"} | row
        for n, row in enumerate(rows)
    ]
    jobs = to_dicts(
        cleaning.clean_postings(raw_jobs(spark, unique_rows), VOCABULARY).orderBy(
            "job_id"
        )
    )
    return [tuple(job[name] for name in columns) for job in jobs]


def test_clean_text_collapses_all_unicode_whitespace(spark):
    spaces = "".join(filter(str.isspace, map(chr, range(0x3100))))
    zero_width = "a\N{ZERO WIDTH SPACE}b"
    cases = {
        None: "?",
        "": "?",
        spaces: "?",
        f"{spaces}a{spaces}b{spaces}": "a b",
        zero_width: zero_width,
    }
    assert_expression_results(
        spark,
        lambda column: text.clean_text(column, "?"),
        cases | {f"a{space}b": "a b" for space in spaces},
    )


def test_standardize_title(spark):
    cases = {
        "- senior hr   officer -": "Senior HR Officer",
        "ui/ux designer (b2b)": "UI/UX Designer (B2B)",
        "SME lead": "Sme Lead",
        "o'neil's E-COMMERCE 3d": "O'Neil'S E-Commerce 3D",
        "it it,ceo|cfo seo": "IT IT,CEO|CFO SEO",
        "it_desk 2it it2 hrm itក 𠀀it": "It_Desk 2It It2 Hrm Itក 𠀀It",
        "CAFÉ élève": "Café Élève",
        "会计manager គណនេយ្យ": "会计Manager គណនេយ្យ",
        "$1 \\ pay": "$1 \\ Pay",
        "--": "Not specified",
        " ": "Not Specified",
        None: "Not Specified",
    }
    assert_expression_results(spark, names.standardize_title, cases)


def test_standardize_company(spark):
    cases = {
        "Employer : Acme Co., Ltd. -": "Acme Co., Ltd.",
        "COMPANY:Employer: Acme": "Employer: Acme",
        "- Company: Acme": "Company: Acme",
        "Company:": None,
        "-": None,
        None: "Not specified",
    }
    assert_expression_results(spark, names.standardize_company, cases)


def test_standardize_location(spark):
    cases = {
        "Poipet": "Banteay Meanchey",
        "Kandal or Phnom Penh": "Kandal",
        "SIEM\n REAP": "Siem Reap",
        "Phnom Penh (remote)": "Remote, Cambodia",
        "Kep, multiple provinces": "Multiple provinces, Cambodia",
        "Philippines": "Phnom Penh",
        "Hanoi": "Cambodia",
        None: "Cambodia",
    }
    assert_expression_results(
        spark,
        lambda column: places.standardize_location(
            places.normalize_location_text(column), VOCABULARY.place
        ),
        cases,
    )


def test_match_location_breaks_ties_by_rule_order_and_treats_terms_as_literals(spark):
    rules = [
        Rule("port", "Short"),
        Rule("port east", "Long"),
        Rule("st. x", "Dotted"),
        Rule("port", "Repeat"),
    ]
    cases = {"port east": "Short", "st. x port": "Dotted", "sty x": None}
    assert_expression_results(
        spark, lambda column: places.match_location(column, rules), cases
    )
    assert_expression_results(
        spark, lambda column: places.match_location(column, []), {"port": None}
    )


def test_cleaning_resolves_job_category(spark):
    rows = [
        {"job_title": title}
        for title in ("Credit Officer", "Legal Officer", "Nurse", "Cook")
    ]
    input_categories = (" Procurement ", "Not specified", "not specified")
    rows += [
        {"job_title": "Nurse", "job_category": category}
        for category in input_categories
    ]
    rows += [{"job_title": "Nurse", "job_description": "x " * 10_000 + "Knows IT"}]
    expected = [
        "Information Technology",
        "Administration",
        "Healthcare",
        "Other",
        "Procurement",
        "Healthcare",
    ]
    expected += ["not specified", "Information Technology"]
    assert collect_cleaned_values(spark, rows, "job_category") == [
        (category,) for category in expected
    ]


def test_cleaned_labels_differ_from_provisional_labels(spark):
    rows = [
        {"job_title": "Assistant Manager", "job_description": "part-time contract"},
        {"job_title": "International Sales Manager"},
        {"job_title": "Head -", "job_description": "of freelance sales"},
        {"experience_level": "Guru", "employment_type": "Seasonal"},
        {},
    ]
    assert collect_cleaned_values(
        spark, rows, "experience_level", "employment_type"
    ) == [
        ("Entry level", "Contract"),
        ("Internship", "Full-time"),
        ("Senior level", "Freelance"),
        ("Guru", "Seasonal"),
        ("Mid level", "Full-time"),
    ]
    provisional_df = with_provisional_labels(raw_jobs(spark, rows)).orderBy(
        "ingest_seq"
    )
    assert [
        (row["experience_level"], row["employment_type"])
        for row in to_dicts(provisional_df)
    ] == [
        ("Senior level", "Part-time"),
        ("Internship", "Internship"),
        ("Not specified", "Freelance"),
        ("Not specified", "Not specified"),
        ("Not specified", "Not specified"),
    ]


def test_cleaning_parses_salary(spark):
    cases = {
        "$600 - $1,200 per month": (600, 1200, 900, "USD"),
        "USD 1.5k-2 K": (1500, 2000, 1750, "USD"),
        "$24,000 per year": (2000, 2000, 2000, "USD"),
        "KHR 2,050,000": (500, 500, 500, "KHR"),
        "៛820000": (200, 200, 200, "KHR"),
        "$230 (KHR 920,000)": (230, 920_000, 460_115, "USD"),
        "$៥០០ - ٦٠٠": (500, 600, 550, "USD"),
        "600.06 annual": (50.01, 50.01, 50.01, "USD"),
        "$50": (50, 50, 50, "USD"),
        "$49": (None, None, None, "USD"),
        "Paid in riel": (None, None, None, "KHR"),
        " ": (None, None, None, "Unknown"),
        None: (None, None, None, "Unknown"),
        "$1-2k": (2000, 2000, 2000, "USD"),
        "2,050,000 KHR": (500_000, 500_000, 500_000, "KHR"),
        "$600, 2 years experience": (50, 50, 50, "USD"),
        "500 - 650 98 days ago": (98, 650, 374, "USD"),
        "1" + "0" * 40: (1e40, 1e40, 1e40, "USD"),
        "9" * 400: (float("inf"), float("inf"), float("inf"), "USD"),
    }
    columns = ("salary_min", "salary_max", "salary_avg", "salary_currency")
    assert collect_cleaned_values(
        spark, [{"salary": salary_text} for salary_text in cases], *columns
    ) == list(cases.values())


def test_extract_salary_phrase(spark):
    cases = {
        "USD 300 or $400 - $500 Monthly": "$400 - $500 Monthly",
        "khr 9,000 or usd230+40 monthly": "usd230+40",
        "$1.5k": "$1",
        "$ ៥០០/month": "$ ៥០០/month",
        "500 USD": None,
        None: None,
    }
    assert_expression_results(spark, salary.extract_salary_phrase, cases)


def test_parse_posted_date(spark):
    texts_by_date = {
        date(2026, 3, 5): (
            "2026-03-05",
            "5-mar-2026",
            "Mar 5, 2026",
            "20260305",
            "2026-03-05t23:59:59.9z",
        ),
        date(2026, 3, 4): (
            "2026-03-05T01:00:00+07:00",
            "2026-03-05T01:30:00+0700",
            "2026-03-05T01+07",
            "03/04/2026",
        ),
        date(2026, 3, 6): (
            "2026-03-06T10:30",
            "2026-03-06 23:59Z",
            "2026-03-05T22:00-03:30",
        ),
        date(2026, 4, 13): ("13/04/2026",),
        date(2026, 3, 1): ("March\N{NO-BREAK SPACE}2026",),
        date(2026, 1, 1): ("2026",),
        date(2026, 3, 12): (
            "3 days ago",
            "1 month 3 days ago",
            "Posted ៣ Days ago",
            "000003 days",
        ),
        date(2026, 1, 14): ("2 months ago",),
        date(2026, 3, 15): ("Today", "just posted", "0 days ago"),
        date(2026, 3, 14): ("Yesterday",),
        None: (
            "30+ days ago",
            "2 weeks ago",
            "3days ago",
            "10000 days ago, today",
            "9" * 30 + " days",
            "2026-02-30",
            "31/02/2026",
            "0000",
            "12:30",
            "2026-03-05T25:00",
            "2026-03-05+07",
            "",
            None,
        ),
    }
    cases = {
        date_text: expected_date
        for expected_date, texts in texts_by_date.items()
        for date_text in texts
    }
    assert_expression_results(
        spark,
        lambda column: dates.parse_posted_date(
            dates.normalize_date_text(column), lit(date(2026, 3, 15))
        ),
        cases,
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Phnom_Penh", "America/Los_Angeles"])
def test_parse_iso_timestamp_ignores_session_time_zone(spark, with_settings, zone):
    cases = {
        "2026-03-05": datetime(2026, 3, 5, tzinfo=UTC),
        " 2026-03-08 02:30:00\n": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        "2026-03-05T01:02:03.9999999Z": datetime(2026, 3, 5, 1, 2, 3, tzinfo=UTC),
        "2026-03-05T01:00:00+07:00": datetime(2026, 3, 4, 18, tzinfo=UTC),
        "1969-12-31T23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    invalid_inputs = (
        "2026-13-40T25:61:00",
        "2026-03-05T24:00:00",
        "2026-03-05T10:00",
        "12:30:00",
        "2026",
        "now",
        "",
        None,
    )
    with with_settings({"spark.sql.session.timeZone": zone}):
        assert_expression_results(
            spark, dates.parse_iso_timestamp, cases | dict.fromkeys(invalid_inputs)
        )


def test_posting_id_ignores_case_surrounding_whitespace_and_empty_values(spark):
    ids = evaluate_expression(
        spark,
        lambda column: identity.build_posting_id(column, lit("")),
        ["A", "\ta\n", None, "a b", "a  b"],
    )
    assert ids["A"] == ids["\ta\n"] == "JOB-86f7e437faa5"
    assert ids[None] == "JOB-da39a3ee5e6b"
    assert ids["a b"] != ids["a  b"]
    blank_field_ids = evaluate_expression(
        spark, lambda column: identity.build_posting_id(lit("A"), column), ["", " "]
    )
    assert blank_field_ids[""] == "JOB-86f7e437faa5" != blank_field_ids[" "]


def test_title_screening(spark):
    cases = {
        "Cook": "accepted",
        "គណនេយ្យ": "accepted",
        "x" * 120: "accepted",
        "x" * 121: "title_length",
        "CEO": "title_length",
        None: "title_length",
        "Research Officer": "title_navigation",
        "12345": "title_script",
    }
    assert_expression_results(
        spark,
        lambda title: screening.verdict(title, lit("Kep"), lit(False), VOCABULARY),
        cases,
    )


@pytest.mark.parametrize(
    ("strict", "pursat"),
    [(False, "accepted"), (None, "accepted"), (True, "location_unlisted")],
)
def test_location_screening(spark, strict, pursat):
    cases = {
        "Chicago": "location_denied",
        "Albany, NY, Cambodia": "location_denied",
        "Takeo": "accepted",
    }
    strict_col = lit(strict).cast("boolean")
    cases["Pursat"] = pursat
    assert_expression_results(
        spark,
        lambda location: screening.verdict(
            lit("Cook"), location, strict_col, VOCABULARY
        ),
        cases,
    )


def test_quality_gate_thresholds_are_inclusive(spark):
    cases = {
        (20, 7, 10): True,
        (20, 6, 10): False,
        (20, 7, 9): False,
        (5, 5, 5): True,
        (4, 4, 4): False,
    }
    results_df = spark.range(1).select(
        *(screening.QualityGate().passes(*map(lit, counts)) for counts in cases)
    )
    assert list(results_df.first()) == list(cases.values())
