import random

import pytest
from jobloom.errors import ConfigurationError
from jobloom.functions.skills import find_skills, build_search_text
from jobloom.markets.cambodia import VOCABULARY
from jobloom.vocabulary import MAX_RULES, Rule, Vocabulary
from tests import brute_force
from tests.support import evaluate_expression


def find_skills_in_texts(spark, texts, rules):
    return evaluate_expression(
        spark, lambda column: find_skills(build_search_text(column), rules), texts
    )


def test_find_skills_on_known_cases(spark):
    cases = {
        "Python, SQL and Excel": ["Excel", "Python", "SQL"],
        "Photoshop": ["Graphic Design", "Adobe Photoshop"],
        "supervising PowerBI dashboards": [
            "Leadership",
            "Power BI",
            "Data Visualization",
        ],
        "power \n\N{NO-BREAK SPACE}bi": ["Power BI"],
        "project management": ["Leadership", "Project Management"],
        "Node.js": ["JavaScript"],
        "sql\N{KHMER VOWEL SIGN AA} 🙂git🙂": ["SQL", "Git"],
        "excellent MySQL sql_2 𠀀sql project  planning": [],
        None: [],
    }
    assert find_skills_in_texts(spark, cases, VOCABULARY.skill) == cases


@pytest.mark.parametrize("seed", range(4))
def test_overlapping_terms_match_brute_force_in_all_match_modes(spark, seed):
    rng = random.Random(seed)

    def generate_text(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    terms = [
        term
        for term in (generate_text("aab .&é", 4) for _ in range(40))
        if term.strip()
    ]
    rules = [
        Rule(term, f"S{rng.randrange(30)}", rng.choice(["word", "prefix", "joined"]))
        for term in terms
    ]
    texts = {generate_text("aaAbb  \n._&É1", 14) for _ in range(1500)}
    assert find_skills_in_texts(spark, texts, rules) == {
        text: brute_force.match_skills(text, rules) for text in texts
    }


def test_empty_vocabulary_matches_no_skills(spark):
    assert find_skills_in_texts(spark, ["python"], []) == {"python": []}


def test_vocabulary_round_trips_through_table(spark):
    assert (
        Vocabulary.from_table(VOCABULARY.to_table(spark).repartition(5)) == VOCABULARY
    )
    assert len(VOCABULARY.skill_names) == 35


def test_oversized_rule_table_raises_instead_of_truncating(spark):
    rules_df = spark.range(MAX_RULES + 1).selectExpr(
        "id AS rule_id",
        "'skill' AS rule_set",
        "'S' AS maps_to",
        "string(id) AS term",
        "'word' AS match_mode",
    )
    with pytest.raises(ConfigurationError):
        Vocabulary.from_table(rules_df)
