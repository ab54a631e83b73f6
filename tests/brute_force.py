"""Naive single-process reference implementations for jobs whose expected results cannot be expressed in SQL."""

import hashlib
import html
import re
from collections import defaultdict
from urllib.parse import urljoin

from jobloom.schemas import CARD_FIELDS


def components(nodes, edges):
    """Map each node to the minimum node in its connected component, using depth-first search."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def edit_distance(a, b):
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def match_skills(text, rules):
    """Return the skills found in `text`, running one regex search per rule."""

    def search_rule(rule):
        separator = r"\s*" if rule.match_mode == "joined" else " "
        end_boundary = "" if rule.match_mode == "prefix" else r"(?!\w)"
        return re.search(
            r"(?<!\w)"
            + separator.join(map(re.escape, rule.term.split(" ")))
            + end_boundary,
            text,
            re.IGNORECASE,
        )

    matched_skills = {rule.maps_to for rule in rules if search_rule(rule)}
    return [
        skill
        for skill in dict.fromkeys(rule.maps_to for rule in rules)
        if skill in matched_skills
    ]


def parse_csv_records(text):
    """Parse CSV text character by character into a list of (fields, has_unclosed_quote) tuples."""
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    records = []
    fields = []
    field = ""
    state = "record start"
    position = 0
    while position < len(text):
        char = text[position]
        position += 1
        if state == "quoted":
            if char != '"':
                field += char
            elif text.startswith('"', position):
                field, position = field + '"', position + 1
            else:
                state = "plain"
        elif char == "\r" and text.startswith("\n", position):
            continue
        elif char == "\n":
            if state != "record start":
                records.append(([*fields, field], False))
            fields, field, state = [], "", "record start"
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "field start"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            field, state = field + char, "plain"
    if state != "record start":
        records.append(([*fields, field], state == "quoted"))
    return records


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content = []

    def children(self):
        return [item for item in self.content if isinstance(item, Node)]

    def descendants(self):
        return [
            node for child in self.children() for node in (child, *child.descendants())
        ]

    def text(self):
        return " ".join(
            " ".join(
                item if isinstance(item, str) else item.text() for item in self.content
            ).split()
        )

    def select(self, selector):
        return [node for node in self.descendants() if node.matches(selector)]

    def matches(self, selector):
        classes = self.attributes.get("class", "")
        if selector.startswith("["):
            return selector.split("'")[1] in classes
        if ":" in selector:
            tag, pseudo_class = selector.split(":")
            siblings = self.parent.children()
            position = {"first-child": 1, "last-child": len(siblings)}.get(
                pseudo_class
            ) or int(pseudo_class[10:-1])
            return self.tag == tag and siblings.index(self) + 1 == position
        tag, _, class_name = selector.partition(".")
        return tag in ("", self.tag) and (
            not class_name or class_name in classes.split()
        )


def parse_html(page):
    """Parse HTML into a node tree. Only paragraphs, list items, table cells and rows may omit their end tags."""
    implied_end_tags = {
        "li": {"p", "li"},
        "td": {"p", "td"},
        "tr": {"p", "td", "th", "tr"},
    }
    implied_end_tags |= dict.fromkeys(
        ("p", "div", "article", "ul", "table", "footer", "h2", "h3", "h4"), {"p"}
    )
    root = current = Node("", {}, None)
    page = re.sub(r"(?is)<!--.*?-->|<(script|style).*?</\1>", " ", page)
    for closing, tag, attributes, text in re.findall(
        r"<(/?)([\w!]+)([^>]*)>|([^<]+)", page
    ):
        tag = tag.lower()
        if text:
            current.content.append(html.unescape(text))
        elif closing:
            node = current
            while node and node.tag != tag:
                node = node.parent
            current = node.parent if node else current
        else:
            while current.tag in implied_end_tags.get(tag, ()):
                current = current.parent
            attribute_pairs = re.findall(r"""(\w+)=("[^"]*"|'[^']*'|\S+)""", attributes)
            node = Node(
                tag,
                {
                    name.lower(): html.unescape(value.strip("\"'"))
                    for name, value in attribute_pairs
                },
                current,
            )
            current.content.append(node)
            current = current if tag in ("br", "img", "meta", "!doctype") else node
    return root


def extract_salary_text(text):
    dollar_patterns = (r"\$", r"\$? ?", "(?: ?(?:per month|/month|monthly))?")
    for currency, upper_bound_prefix, period in (
        dollar_patterns,
        ("usd", "", ""),
        ("khr", "", ""),
    ):
        if match := re.search(
            rf"{currency} ?\d[\d,]*(?: ?[-+] ?{upper_bound_prefix}\d[\d,]*)?{period}",
            text,
            re.IGNORECASE,
        ):
            return match[0]
    return None


def extract_page_cards(page, profile):
    """Yield the extracted fields of each job card on a page."""
    root = parse_html(page["html"] or "")
    card_nodes = dict.fromkeys(
        node for selector in profile["card_selectors"] for node in root.select(selector)
    )
    for card_pos, node in enumerate(card_nodes, start=1):
        field_values = {}
        selector_positions = dict.fromkeys(CARD_FIELDS, 0)
        for field in CARD_FIELDS:
            for selector_pos, selector in enumerate(
                profile[f"{field}_selectors"], start=1
            ):
                first_match = node.select(selector)[:1]
                if field not in field_values and first_match and first_match[0].text():
                    field_values[field], selector_positions[field] = (
                        first_match[0].text(),
                        selector_pos,
                    )
        hrefs = [
            " ".join(a.attributes["href"].split())
            for a in node.select("a")
            if "href" in a.attributes
        ]
        candidate_links = (
            [h for h in hrefs if "job" in h][:1]
            + [h for h in hrefs if "career" in h][:1]
            + hrefs[:1]
        )
        link = next(filter(None, candidate_links), None)
        card_text = node.text()[:600]
        yield {
            "page_id": page["page_id"],
            "card_pos": card_pos,
            "source_name": page["source_name"],
            "card_text": card_text,
            "job_title": field_values.get("title"),
            "company_name": field_values.get("company", "Not specified"),
            "location": field_values.get("location", "Cambodia"),
            "salary": field_values.get("salary") or extract_salary_text(card_text),
            "date_posted": field_values.get("date"),
            "job_description": field_values.get("description") or card_text or None,
            "source_url": urljoin(profile["base_url"], link) if link else page["url"],
            "has_link": bool(link),
            "scraped_at": page["scraped_at"],
            "selector_positions": selector_positions,
        }


def is_valid_card(card, profile, vocabulary):
    title = card["job_title"] or ""
    location = card["location"].lower()
    nav_pattern = "login|register|privacy policy|terms|contact us|download|follow|job seeker|employer|search|home|about us"
    return bool(
        4 <= len(title) <= 120
        and not re.search(f"{nav_pattern}|useful information", title.lower())
        and re.search(r"[A-Za-zក-៿]", title)
        and not any(rule.term in location for rule in vocabulary.location_deny)
        and (
            not profile["strict_location"]
            or any(rule.term in location for rule in vocabulary.location_allow)
        )
    )


def meets_page_quality_thresholds(cards):
    informative_count = sum(
        bool(card["salary"]) or card["company_name"] != "Not specified"
        for card in cards
    )
    index_url_pattern = r"c-jobs-|/(default\.aspx|a/(job|jobwanted|adviser))$"
    detail_link_count = sum(
        not re.search(index_url_pattern, card["source_url"]) for card in cards
    )
    return (
        len(cards) >= 5
        and informative_count * 20 >= len(cards) * 7
        and detail_link_count * 2 >= len(cards)
    )


def card_to_posting(card):
    def match_label(patterns):
        matching_labels = (
            name
            for name, pattern in patterns.items()
            if re.search(pattern, card["card_text"].lower())
        )
        return next(matching_labels, "Not specified")

    key_values = (
        card[name].lower()
        for name in (
            "source_name",
            "job_title",
            "company_name",
            "location",
            "source_url",
        )
    )
    type_patterns = {
        "Part-time": "part[- ]time",
        "Contract": "contract|consultan(t|cy)",
        "Freelance": "freelance",
    }
    level_patterns = {
        "Entry level": "fresh graduate|entry level|junior",
        "Senior level": "senior|manager|head of",
    }
    return card | {
        "job_id": "JOB-" + hashlib.sha1("|".join(key_values).encode()).hexdigest()[:12],
        "employment_type": match_label({"Internship": "intern"} | type_patterns),
        "experience_level": match_label({"Internship": "intern"} | level_patterns),
        "job_category": "Not specified",
        "skills": None,
    }
