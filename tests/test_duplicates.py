"""Tests for deduplication, duplicate clustering and company name matching. Observations built here are synthetic."""

import random
import re
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

from jobloom import schemas
from jobloom.markets.cambodia import VOCABULARY
from jobloom.operators import duplicates
from jobloom.operators.cleaning import clean_postings
from jobloom.operators.employers import company_name_groups
from jobloom.operators.places import find_unmapped_locations
from jobloom.queries import cleaning, reports
from jobloom.vocabulary import Rule
from tests import brute_force
from tests.support import (
    create_df,
    raw_jobs,
    to_dicts,
    run_sql,
    read_input_rows,
    to_sorted_tuples,
)


def test_each_dedup_pass_only_sees_rows_kept_by_previous_pass(spark):
    columns = ("job_id", "source_name", "job_title", "source_url")
    rows = [
        ("a", "S1", "C++ Developer", "u1"),
        ("a", "S1", "Nurse", "u2"),
        ("b", "S1", "c++ developer", " u1"),
        ("c", "S2", "C# Developer", None),
        ("d", "S2", "Nurse", "u4"),
        ("e", "S2", "C# Developer", ""),
    ]
    raw_df = raw_jobs(spark, [dict(zip(columns, row, strict=True)) for row in rows])
    labeled_df = duplicates.label_duplicates(
        duplicates.prepare_observations(raw_df, VOCABULARY)
    )
    assert to_sorted_tuples(labeled_df, "ingest_seq", "outcome", "duplicate_of") == [
        (1, "kept", None),
        (2, "same_id", 1),
        (3, "same_listing", 1),
        (4, "same_posting", 1),
        (5, "kept", None),
        (6, "same_listing", 4),
    ]
    assert to_sorted_tuples(
        clean_postings(raw_df, VOCABULARY), "job_id", "job_title"
    ) == [("a", "C++ Developer"), ("d", "Nurse")]


def test_missing_columns_are_added_and_rows_without_ids_stay_distinct(spark):
    raw_df = raw_jobs(spark, [{"job_title": "Cook"}, {"job_title": "Nurse"}])
    jobs_df = clean_postings(
        raw_df.selectExpr("job_title", "run_date", "ingest_seq", "1 AS extra"),
        VOCABULARY,
    )
    assert jobs_df.columns == schemas.CLEANED_JOBS.names
    assert len(set(to_sorted_tuples(jobs_df, "job_id"))) == 2


def test_eight_day_gap_starts_new_posting_lifetime(spark):
    start = date(2026, 2, 1)
    observations = [(0, "A"), (0, "A"), (7, "B"), (15, "A"), (15, "B")]
    raw_df = raw_jobs(
        spark,
        [
            {"run_date": start + timedelta(day), "source_name": source}
            for day, source in observations
        ],
    )
    lifetimes_df = duplicates.compute_posting_lifetimes(
        duplicates.prepare_observations(raw_df, VOCABULARY)
    )
    assert to_sorted_tuples(
        lifetimes_df, "spell_no", "days_open", "sighting_count", "source_count"
    ) == [(1, 8, 3, 2), (2, 1, 2, 2)]


def expected_clusters(observations):
    first_seq_by_key, edges = {}, []
    for row in observations:
        has_valid_key = not {"", "not specified"} & set(
            row["duplicate_key"].split("|")[:2]
        )
        for column in ("job_id", "duplicate_key") if has_valid_key else ("job_id",):
            edges.append(
                (
                    row["ingest_seq"],
                    first_seq_by_key.setdefault(
                        (column, row[column]), row["ingest_seq"]
                    ),
                )
            )
    clusters = brute_force.components(
        [row["ingest_seq"] for row in observations], edges
    )
    sizes = Counter(clusters.values())
    return sorted((seq, cluster, sizes[cluster]) for seq, cluster in clusters.items())


def test_clusters_match_brute_force_on_stored_observations(spark, data_dir):
    expected = expected_clusters(to_dicts(run_sql("keyed_sightings", data_dir)))
    assert to_sorted_tuples(cleaning.duplicate_clusters(spark, data_dir)) == expected


def test_clustering_is_transitive_and_ignores_placeholder_names(spark, many_partitions):
    chain = [
        {
            "job_id": f"id{(n + 1) // 2}",
            "job_title": f"Cook {n // 2}",
            "company_name": "Acme",
        }
        for n in range(200)
    ]
    placeholder_rows = [
        {"job_title": "Cook"},
        {"job_title": "会计", "company_name": "Acme"},
        {"company_name": "-"},
    ] * 2
    rows = chain + [
        row | {"job_id": f"other{n}"} for n, row in enumerate(placeholder_rows)
    ]
    random.Random(5).shuffle(rows)
    observations_df = duplicates.prepare_observations(raw_jobs(spark, rows), VOCABULARY)
    clusters = to_sorted_tuples(duplicates.duplicate_clusters(observations_df))
    assert clusters == expected_clusters(to_dicts(observations_df))
    assert Counter(size for *_, size in clusters) == {200: 200, 1: 6}


def expected_name_groups(names):
    job_counts = Counter(name for name in names if name not in (None, "Not specified"))
    normalized = {
        name: re.sub("[^a-z0-9ក-៿]+", " ", name.lower()).strip() for name in job_counts
    }

    def is_match(a, b):
        comparable = min(len(a), len(b)) >= 10 and abs(len(a) - len(b)) <= 1
        return a == b != "" or (comparable and brute_force.edit_distance(a, b) == 1)

    groups = brute_force.components(
        job_counts,
        [
            (a, b)
            for a, b in combinations(job_counts, 2)
            if is_match(normalized[a], normalized[b])
        ],
    )
    for name in sorted(job_counts):
        members = [other for other in job_counts if groups[other] == groups[name]]
        yield name, job_counts[name], min(
            members, key=lambda other: (-job_counts[other], other)
        ), sum(map(job_counts.get, members))


def test_company_name_groups_match_brute_force_on_stored_jobs(spark, data_dir):
    names = [job["company_name"] for job in read_input_rows(data_dir, "stored_jobs")]
    assert to_sorted_tuples(reports.company_name_groups(spark, data_dir)) == list(
        expected_name_groups(names)
    )


def test_company_name_groups_match_brute_force_on_random_names(spark, many_partitions):
    rng = random.Random(9)
    names = ["".join(rng.choices("aក", k=rng.randint(9, 12))) for _ in range(400)]
    names += [
        None,
        "Not specified",
        "not specified",
        "",
        "会计",
        "公司",
        "A.C.M.E",
        "a c m e",
    ]
    names += ["x" * 2000, "x" * 1999 + "y"]
    jobs_df = create_df(
        spark, schemas.STORED_JOBS, [{"company_name": name} for name in names]
    )
    assert to_sorted_tuples(company_name_groups(jobs_df)) == list(
        expected_name_groups(names)
    )


def test_location_edit_distance_counts_code_points(spark):
    rng = random.Random(2)
    rules = [
        Rule("".join(rng.choices("abé🙂", k=rng.randint(4, 6))), f"Place {n}")
        for n in range(12)
    ]
    text_counts = Counter(
        "".join(rng.choices("abé🙂", k=rng.randint(1, 8))) for _ in range(600)
    )
    expected = []
    for text, count in sorted(text_counts.items()):
        distance, rule_index = min(
            (brute_force.edit_distance(text, rule.term), n)
            for n, rule in enumerate(rules)
        )
        if not any(rule.term in text for rule in rules):
            expected.append(
                (
                    text,
                    count,
                    *(
                        (f"Place {rule_index}", distance)
                        if distance <= 2
                        else (None, None)
                    ),
                )
            )
    assert (
        to_sorted_tuples(
            find_unmapped_locations(
                raw_jobs(spark, [{"location": t} for t in text_counts.elements()]),
                rules,
            )
        )
        == expected
    )
