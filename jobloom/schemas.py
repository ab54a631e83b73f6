"""Explicit schemas for the input, stored and exported tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXTS = ArrayType(TEXT)
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(12, 2)
DATE = DateType()
TIMESTAMP = TimestampType()


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(
    schema: StructType, *, without: tuple[str, ...] = ()
) -> dict[str, DataType]:
    """Return a column name-to-type mapping for use with `table`, excluding the columns in `without`."""
    return {field.name: field.dataType for field in schema if field.name not in without}


# Raw ingestion schemas.

RAW_COLUMNS = (
    "job_id",
    "source_name",
    "job_title",
    "company_name",
    "location",
    "salary",
    "employment_type",
    "experience_level",
    "job_category",
    "job_description",
    "skills",
    "date_posted",
    "source_url",
    "scraped_at",
)
_RAW_COLUMN_TYPES = dict.fromkeys(RAW_COLUMNS, TEXT)

RAW_JOBS = table(ingest_seq=LONG, run_date=DATE, **_RAW_COLUMN_TYPES)
RAW_JOB_FILES = table(file_id=LONG, file_name=TEXT, run_date=DATE, csv_text=TEXT)
LISTING_PAGES = table(
    page_id=LONG,
    source_name=TEXT,
    url=TEXT,
    html=TEXT,
    fetch_error=TEXT,
    scraped_at=TIMESTAMP,
)
PAGE_POSTINGS = table(
    source_rank=INT,
    page_id=LONG,
    card_pos=INT,
    **(_RAW_COLUMN_TYPES | {"scraped_at": TIMESTAMP}),
)
BACKFILLED_POSTINGS = table(
    row_index=LONG, is_synthetic=FLAG, **get_column_types(PAGE_POSTINGS)
)

# Cleaned, staged and stored table schemas.

SALARY_COLUMNS = ("salary_min", "salary_max", "salary_avg")

CLEANED_JOBS = table(
    job_id=TEXT,
    source_name=TEXT,
    job_title=TEXT,
    job_category=TEXT,
    company_name=TEXT,
    location=TEXT,
    salary=TEXT,
    salary_min=DOUBLE,
    salary_max=DOUBLE,
    salary_avg=DOUBLE,
    salary_currency=TEXT,
    employment_type=TEXT,
    experience_level=TEXT,
    job_description=TEXT,
    skills=TEXT,
    date_posted=DATE,
    source_url=TEXT,
    scraped_at=TIMESTAMP,
)
FLAGGED_JOBS = table(**get_column_types(CLEANED_JOBS), is_synthetic=FLAG)
NAMED_PAIRS = table(job_id=TEXT, skill=TEXT)
STAGED_JOBS = table(load_seq=LONG, **get_column_types(CLEANED_JOBS))

STORED_JOBS = table(
    **(
        get_column_types(CLEANED_JOBS, without=("skills",))
        | dict.fromkeys(SALARY_COLUMNS, MONEY)
    )
)
STORED_SKILLS = table(skill_id=LONG, skill_name=TEXT)
STORED_PAIRS = table(job_id=TEXT, skill_id=LONG)
LEGACY_JOBS = table(
    **get_column_types(
        STORED_JOBS,
        without=(
            "source_name",
            "job_category",
            "salary",
            "salary_avg",
            "salary_currency",
        ),
    )
)

# Configuration table schemas.

CARD_FIELDS = ("title", "company", "location", "salary", "date", "description")

SOURCE_PROFILES = table(
    source_name=TEXT,
    source_rank=INT,
    url=TEXT,
    base_url=TEXT,
    strict_location=FLAG,
    card_selectors=TEXTS,
    **{f"{field}_selectors": TEXTS for field in CARD_FIELDS},
)
MATCH_RULES = table(
    rule_id=LONG, rule_set=TEXT, maps_to=TEXT, term=TEXT, match_mode=TEXT
)
BACKFILL_TEMPLATES = table(
    template_id=LONG,
    list_name=TEXT,
    entry=TEXT,
    job_category=TEXT,
    base_salary=TEXT,
    employment_type=TEXT,
    experience_level=TEXT,
    tools=TEXT,
)

# Dashboard export schemas.

EXPORTS = {
    "jobs": CLEANED_JOBS,
    "skills": STORED_SKILLS,
    "job_skills": table(job_id=TEXT, skill_id=LONG, skill=TEXT),
    "location_summary": table(
        location=TEXT, job_count=LONG, company_count=LONG, average_salary_usd=DOUBLE
    ),
    "source_summary": table(
        source_name=TEXT,
        job_count=LONG,
        company_count=LONG,
        category_count=LONG,
        average_salary_usd=DOUBLE,
    ),
    "category_summary": table(
        job_category=TEXT,
        job_count=LONG,
        company_count=LONG,
        location_count=LONG,
        average_salary_usd=DOUBLE,
    ),
    "skill_demand_summary": table(skill_id=LONG, skill=TEXT, job_count=LONG),
    "company_hiring_summary": table(
        company_name=TEXT,
        job_count=LONG,
        unique_locations=LONG,
        unique_categories=LONG,
        average_salary_usd=DOUBLE,
    ),
    "salary_summary": table(
        summary_type=TEXT,
        category=TEXT,
        job_count=LONG,
        salary_min_avg=DOUBLE,
        salary_max_avg=DOUBLE,
        salary_avg=DOUBLE,
    ),
}

# Runs with synthetic postings add an `is_synthetic` flag to each job and report real vs. synthetic counts per source.
FLAGGED_EXPORTS = EXPORTS | {
    "jobs": FLAGGED_JOBS,
    "placeholder_summary": table(
        source_name=TEXT, real_jobs=LONG, placeholder_jobs=LONG, real_salary_usd=DOUBLE
    ),
}
