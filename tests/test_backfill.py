import re
from datetime import date, timedelta
from fractions import Fraction
from operator import itemgetter

import pytest

from jobloom import schemas
from jobloom.errors import ConfigurationError
from jobloom.operators.backfill import generate_synthetic_postings, source_shortfall
from jobloom.queries import collection
from tests.support import (
    assert_same_rows,
    create_df,
    raw_jobs,
    to_dicts,
    run_sql,
    read_input_rows,
    to_sorted_tuples,
)

AS_OF = date(2026, 3, 15)


def expected_salary(base_salary, row_index):
    numbers = [
        int(number)
        for number in re.findall(r"\d+", (base_salary or "").replace(",", ""))
    ]
    if len(numbers) < 2:
        return base_salary
    low, high = (
        round(Fraction(number * (84 + 11 * row_index % 35), 1000)) * 10
        for number in numbers[:2]
    )
    return f"${max(low, 150):,} - ${max(high, max(low, 150) + 100):,} per month"


def assert_follows_templates(synthetic_df, shortfalls, templates):
    templates_by_list = {
        name: sorted(
            (entry for entry in templates if entry["list_name"] == name),
            key=itemgetter("template_id"),
        )
        for name in ("role", "company", "location")
    }
    actual_by_index = {row["row_index"]: row for row in to_dicts(synthetic_df)}
    expected = []
    for source in shortfalls:
        slug = "-".join(re.findall("[A-Z0-9]+", source["source_name"].upper()))
        for i in (
            source["start_index"] + offset for offset in range(source["shortfall"])
        ):
            lists_with_strides = zip(
                templates_by_list.values(), (17, 37, 29), strict=True
            )
            role, company, location = (
                entries[i * stride % len(entries)]
                for entries, stride in lists_with_strides
            )
            assert role["entry"] in actual_by_index[i].pop("job_title")
            assert (role.get("tools") or "") in actual_by_index[i].pop(
                "job_description"
            )
            expected.append(
                {
                    "row_index": i,
                    "job_id": f"SAMPLE-{slug}-{i:05d}",
                    "source_name": source["source_name"],
                    "company_name": company["entry"],
                    "location": location["entry"],
                    "salary": expected_salary(role["base_salary"], i),
                    **{
                        name: role.get(name)
                        for name in (
                            "employment_type",
                            "experience_level",
                            "job_category",
                        )
                    },
                    "date_posted": AS_OF - timedelta(i % 45),
                    "is_synthetic": True,
                }
            )
    assert synthetic_df.count() == len(actual_by_index)
    assert_same_rows(list(actual_by_index.values()), expected)


def test_backfill_start_index_follows_existing_rows_per_source(spark):
    profiles_df = create_df(
        spark,
        schemas.SOURCE_PROFILES,
        [{"source_name": name, "source_rank": 1} for name in "CBA"],
    )
    raw_df = raw_jobs(
        spark, [{"source_name": name} for name in "A" * 3 + "C" * 12 + "?"]
    )
    expected = [("A", 3, 10, 7, 4), ("B", 0, 10, 10, 11), ("C", 12, 10, 0, None)]
    assert (
        to_sorted_tuples(source_shortfall(raw_df, profiles_df, target_rows=30))
        == expected
    )


def test_backfills_stored_crawl_from_templates(spark, data_dir):
    shortfalls = to_dicts(run_sql("source_shortfall", data_dir))
    templates = read_input_rows(data_dir, "backfill_templates")
    assert_follows_templates(
        collection.backfill_from_templates(spark, data_dir), shortfalls, templates
    )


def test_backfills_large_shortfall_with_edge_case_templates(spark):
    salaries = [
        None,
        "$220+",
        "50 to 60",
        "$1,250 - $2,500 or 3",
        "៥០០-៩០០",
        "1" * 20 + " - 5",
    ]
    templates = [
        {"list_name": "role", "entry": "Cook", "base_salary": salary}
        for salary in salaries
    ]
    templates += [
        {"list_name": "company", "entry": "Acme"},
        {"list_name": "location", "entry": "Kep"},
    ]
    templates = [entry | {"template_id": -n} for n, entry in enumerate(templates)]
    shortfalls = [
        {"source_name": " R&Q jobs! ", "shortfall": 10_001, "start_index": 2**32}
    ]
    shortfalls_df = spark.createDataFrame(shortfalls)
    templates_df = create_df(spark, schemas.BACKFILL_TEMPLATES, templates)
    assert_follows_templates(
        generate_synthetic_postings(shortfalls_df, templates_df, AS_OF),
        shortfalls,
        templates,
    )

    with pytest.raises(ConfigurationError, match="company"):
        generate_synthetic_postings(
            shortfalls_df, templates_df.filter("list_name <> 'company'"), AS_OF
        )
