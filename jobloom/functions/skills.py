"""Vocabulary-based skill extraction from text.

Testing each term separately would scan every description once per term. Instead, the terms are compiled into one
regex that is tried at each word start, and the matches are looked up in a map. A regex returns one match
per position, so terms that could start at the same position, such as `git` and `github`, go into separate
prefix-free layers with one scan each. Real vocabularies need one or two layers.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    concat,
    concat_ws,
    element_at,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from jobloom.functions.text import (
    NON_WORD_CHAR,
    SPACE,
    WORD_CHAR,
    nested_literal,
    has_substring,
    default_if_empty,
    empty_if_null,
)
from jobloom.vocabulary import Rule

SKILL_SEPARATOR = "; "

# For layers up to this size, a substring prefilter is cheaper than the regex scan it usually avoids.
_SMALL_RULE_SET_SIZE = 12


def build_search_text(*fields: Column | str) -> Column:
    """Concatenate the fields into one lowercase string with a space before each, as `find_skills` expects."""
    return lower(concat_ws(" ", lit(""), *map(empty_if_null, fields)))


def find_skills(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the distinct skills found in the output of `build_search_text`, in vocabulary order."""
    skill_names = nested_literal(
        list(dict.fromkeys(rule.maps_to for rule in rules)), "array<string>"
    )
    if not rules:
        return skill_names
    return array_intersect(
        skill_names,
        concat(
            *(_match_layer(text, layer) for layer in _split_prefix_free_layers(rules))
        ),
    )


def format_skill_list(skills: Column | str) -> Column:
    """Join an array of skills into a delimited string; null if the array is empty."""
    return default_if_empty(array_join(skills, SKILL_SEPARATOR))


def build_terms_pattern(rules: Sequence[Rule]) -> str:
    """Build a regex that matches any rule at a word start, grouped by first character to limit backtracking."""
    suffixes_by_first_char = defaultdict(dict)
    for rule in rules:
        is_joined = rule.match_mode == "joined"
        first_char, *rest = (
            f"{SPACE}*" if is_joined and char == " " else re.escape(char)
            for char in rule.term
        )
        end_boundary = "" if rule.match_mode == "prefix" else f"(?!{WORD_CHAR})"
        suffixes_by_first_char[first_char]["".join(rest) + end_boundary] = None
    return (
        "|".join(
            f"{first_char}(?:{'|'.join(suffixes)})"
            for first_char, suffixes in suffixes_by_first_char.items()
        )
        or "(?!)"
    )


def _match_layer(text: Column, layer: Sequence[Rule]) -> Column:
    skills_by_term = defaultdict(list)
    for rule in layer:
        skills_by_term[_remove_whitespace(rule.term)].append(rule.maps_to)
    lookup = nested_literal(skills_by_term, "map<string,array<string>>")
    # Capturing inside a lookahead consumes no input, so a term is still found inside a longer phrase.
    matches = regexp_extract_all(
        text, lit(f"{NON_WORD_CHAR}(?=({build_terms_pattern(layer)}))"), 1
    )
    skills = flatten(
        transform(
            matches, lambda match: element_at(lookup, regexp_replace(match, SPACE, ""))
        )
    )
    if len(layer) > _SMALL_RULE_SET_SIZE:
        return skills
    first_words = (rule.term.partition(" ")[0] for rule in layer)
    return when(has_substring(text, first_words), skills).otherwise(array())


def _split_prefix_free_layers(rules: Sequence[Rule]) -> list[list[Rule]]:
    """Split the rules into layers in which no term is a prefix of a different term, ignoring whitespace."""
    grouped_rules = defaultdict(list)
    for rule in rules:
        grouped_rules[_remove_whitespace(rule.term), rule.term, rule.match_mode].append(
            rule
        )

    layers = defaultdict(list)
    prefixes: list[str] = []
    for (compact_term, _, _), group in sorted(grouped_rules.items()):
        prefixes = [
            prefix for prefix in prefixes if compact_term.startswith(prefix)
        ] + [compact_term]
        layers[len(prefixes)] += group
    return list(layers.values())


def _remove_whitespace(term: str) -> str:
    return "".join(term.split())
